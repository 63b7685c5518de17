"""Drop lines that many documents share, keeping one copy of each.

A first pass marks every long line in two Bloom filters: cells seen once and
cells seen twice. Only lines whose cells were all seen twice can be repeated, so
only those are shuffled, for exact counting and the choice of the copy to keep.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerflow.llm.batches import per_value
from ledgerflow.llm.seen_twice import seen_twice

BLANK = b"\t\n\v\f\r "


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """A 128-bit key per line of the text, equal for lines that differ only in
    the case of A-Z or in white space at their ends; None for short lines."""
    keys = []
    for line in (text or "").encode().lower().split(b"\n"):
        line = line.strip(BLANK)
        long = len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars)
        keys.append(xxh3_128_digest(line) if long else None)
    return keys


def key_halves(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)


def repeated_lines(docs: DataFrame, *, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``doc_id, drop``: for each document that loses lines, their keys. Takes
    ``doc_id, text``. A key found in ``min_docs`` documents stays in the one with
    the largest id only."""
    lines = docs.agg(F.sum(1 + F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))))).first()[0]

    def long_lines(text: str | None) -> list[bytes]:
        return [key for key in {*line_keys(text, min_chars)} if key]

    seen = seen_twice(docs.select("text"), lambda text: key_halves(long_lines(text)), lines or 0)

    def suspects():
        repeated = seen()

        def of(text: str | None) -> list[bytes]:
            keys = long_lines(text)
            return [key for key, again in zip(keys, repeated(key_halves(keys))) if again]

        return of

    found = (docs.select("doc_id", F.explode(per_value(suspects, "array<binary>")("text")).alias("key"))
             .where("doc_id is not null").distinct().checkpoint())
    shared = (found.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
              .where(F.col("docs") >= min_docs).select("key", "keeper"))
    return (found.join(shared, "key").where("doc_id <> keeper")
            .groupBy("doc_id").agg(F.collect_list("key").alias("drop")))


def drop_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with a new column ``deduped``: a struct of the text that is
    left, its number of lines before, and the number dropped.

    A line's key ignores the case of A-Z and white space at its ends. Keys of at
    least ``min_chars`` characters found in ``min_docs`` documents or more lose
    all their lines except those of the largest id. Other lines stay as they
    are. A NULL text counts as one empty line. Documents without an id keep all
    lines and count for none; repeated rows of one id count as one document."""
    marks = repeated_lines(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
                           min_chars=min_chars, min_docs=min_docs)

    def make():
        def clean(text: str | None, drop: list[bytes] | None) -> dict:
            lines = (text or "").split("\n")
            if not drop:
                return {"text": text or "", "n_lines": len(lines), "n_dropped": 0}
            drop = set(drop)
            kept = [line for line, key in zip(lines, line_keys(text, min_chars)) if key not in drop]
            return {"text": "\n".join(kept), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)}

        return clean

    joined = docs.join(marks.select(F.col("doc_id").alias("__id"), F.col("drop").alias("__drop")),
                       F.col(id_col) == F.col("__id"), "left")
    clean = per_value(make, "text string, n_lines bigint, n_dropped bigint")(text_col, "__drop")
    return joined.withColumn("deduped", clean).drop("__id", "__drop")


def line_dedup_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What line deduplication leaves of each of the ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "deduped.n_lines", "deduped.n_dropped", F.sha2("deduped.text", 256).alias("kept_sha256"))
