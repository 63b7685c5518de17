"""File sources and sinks.

Extracts arrive as headered CSV (customers, accounts), JSON Lines
(transactions) or as columnar tables holding the same raw text. Layer tables are
stored as Parquet and replaced whole on every run, so a rerun never appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerflow.functions.json_text import parse_lines

CORRUPT_RECORD = "_corrupt_record"


def read_extract(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A raw extract stored as ``{folder}/{name}.{fmt}``."""
    return spark.read.format(fmt).load(f"{folder.rstrip('/')}/{name}.{fmt}")


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with every column read as text; nothing inferred. Quotes
    inside a quoted value are doubled, values may span lines, an unquoted empty
    value is NULL and a quoted one is empty text. A file is read by one task, so
    large extracts should come in several."""
    # The reader puts its null value in place of an unquoted empty one; left at
    # the default, quoted empty text would equal it and become NULL too.
    return spark.read.csv(path, header=True, inferSchema=False, multiLine=True, escape='"', nullValue="\0")


def scan_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Transactions from JSON Lines, with the declared fields and amounts kept
    exactly. Undeclared fields are ignored. A line that is not one JSON object
    gives a row of NULLs that keeps its text in ``_corrupt_record``; blank lines
    are skipped."""
    lines = spark.read.text(path, lineSep="\n").where(F.trim("value") != "")
    parsed = lines.select("value", parse_lines(F.col("value")))
    return parsed.select("event.*", F.when(F.col("event").isNull(), F.col("value")).alias(CORRUPT_RECORD))


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path``. Never write a plan that reads ``path``
    itself; write to a new location instead. Parquet is packed with zstd, since a run
    stores each transaction in several tables."""
    writer = df.write.format(fmt).mode("overwrite")
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def _located(spark: SparkSession, path: str):
    """The file system that ``path`` is on, and the path there."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, where = _located(spark, path)
    return fs.exists(where)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    fs, where = _located(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(where)] if fs.exists(where) else []


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, where = _located(spark, path)
    stream = fs.open(where)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    fs, where = _located(spark, path)
    stream = fs.create(where, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def delete_folder(spark: SparkSession, folder: str) -> None:
    fs, where = _located(spark, folder)
    fs.delete(where, True)


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType,
                        fmt: str = "parquet") -> DataFrame:
    """The table at ``path``, or an empty table when nothing is stored there
    yet. A table that exists but cannot be read raises: it is never mistaken
    for an empty one."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        raise RuntimeError(f"stored table at {path} is unreadable") from exc
