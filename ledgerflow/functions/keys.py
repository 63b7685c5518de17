"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(c: Column | str) -> Column:
    """BIGINT key: the first 16 hex digits of SHA-256 of the UTF-8 natural key,
    read as a two's-complement signed 64-bit integer. NULL for a NULL key.

    ``conv`` with a negative target base yields the signed value, so every key
    fits in a BIGINT and none is lost to overflow.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.conv(F.substring(F.sha2(c, 256), 1, 16), 16, -10).cast("long")
