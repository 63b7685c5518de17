"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept, stored as Parquet in
between, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontaminate import benchmark_matches
from ledgerflow.llm.line_dedup import drop_repeated_lines
from ledgerflow.llm.packing import pack_documents, read_tokenizer
from ledgerflow.llm.quality_rules import quality_verdicts
from ledgerflow.llm.simhash import near_duplicate_groups
from ledgerflow.plans.storage import output_root, store


def with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """The document columns with another text and its length."""
    return (docs.withColumn("text", F.col(text)).withColumn("n_chars", F.length("text").cast("long"))
            .select(*columns))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Accepted documents without the lines that failed."""
    judged = quality_verdicts(docs).where("quality.kept")
    return with_text(judged, "quality.clean_text", docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; lines that many share stay in one of them."""
    return with_text(drop_repeated_lines(docs), "deduped.text", docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number per row in ``__row``, written down: rows would be
    numbered otherwise when read again by another set of executors."""
    return docs.withColumn("__row", F.monotonically_increasing_id()).checkpoint()


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, and of
    equal or missing ids the first in the table."""
    rows = numbered(docs)
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.col("__row").alias("row"))
    others = near_duplicate_groups(rows.withColumn("__order", order), id_col="__order").where("doc_id <> component_id")
    return rows.join(others.select(F.col("doc_id.row").alias("__row")), "__row", "left_anti").select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, judged row by row, whatever the ids."""
    rows = numbered(docs)
    leaks = benchmark_matches(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="__row")
    return rows.join(leaks.select(F.col("doc_id").alias("__row")).distinct(), "__row", "left_anti").select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their place in the training sequences."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = output_root(spark, None, "corpus")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{folder}/{name.lower().replace(' ', '_')}")
    return docs
