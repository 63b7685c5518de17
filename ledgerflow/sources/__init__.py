"""Readers and writers for extracts and layer tables."""

from ledgerflow.sources.files import (
    overwrite_table,
    read_extract,
    read_table_or_empty,
    scan_csv,
    scan_transactions,
)

__all__ = ["overwrite_table", "read_extract", "read_table_or_empty", "scan_csv", "scan_transactions"]
