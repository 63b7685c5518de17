"""Where a job writes its tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import at_once, fresh_dir
from ledgerflow.sources.files import overwrite_table


def output_root(spark: SparkSession, output_dir: str | None, purpose: str) -> str:
    """The given output folder, or a new one under the shared checkpoint root."""
    return output_dir.rstrip("/") if output_dir else fresh_dir(spark, purpose)


def store(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table, so
    later steps read the written result instead of recomputing the plan."""
    overwrite_table(df, path, fmt)
    return df.sparkSession.read.format(fmt).load(path)


def store_all(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> list[DataFrame]:
    """``store`` for tables that do not need each other, each below ``root``."""
    return at_once(spark, *[partial(store, df, f"{root}/{name}") for name, df in tables.items()])
