"""Hard negatives for training on labelled embeddings, from blocks in Hilbert order.

Candidates are sorted along a Hilbert curve through all dimensions, which keeps
similar vectors together, and stored as Parquet in blocks, each with the smallest
and largest value it has per dimension. By interval arithmetic these limits bound
the score that any anchor can reach in a block, so an anchor only reads blocks
that can hold scores it looks for: above its best ones so far for positives,
inside the windows set by the positives for negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.vectors import unpack, whole_vectors
from ledgerflow.plans.storage import store
from ledgerflow.session import fresh_dir

BLOCK_ROWS = 1024
# Most rows of a shelf, the blocks that one task searches, and most anchors that
# meet them there.
SHELF_ROWS = 1 << 17
GROUP_ANCHORS = 1 << 16
TILE = 64
NO_LIMIT = (1 << 63) - 1


def hilbert_keys(rows: np.ndarray) -> list[bytes]:
    """Sort keys: positions on a Hilbert curve of the directions of ``rows``."""
    n, dims = rows.shape
    if not dims:
        return [b""] * n
    bits = max(2, min(16, 128 // dims))
    spread = rows / np.maximum(np.sqrt((rows.astype("f8") ** 2).mean(axis=1, keepdims=True)), 1e-9)
    cell = ((0.5 + 0.5 * spread / (0.75 + np.abs(spread))) * (1 << bits)).astype("int64").T.copy()
    # From the coarsest bit down, undo the turns and reflections of the curve.
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(dims):
            upper = cell[axis] >> bit & 1 == 1
            swap = np.where(upper, 0, (cell[0] ^ cell[axis]) & low)
            cell[0] ^= np.where(upper, low, swap)
            cell[axis] ^= swap
    cell = np.bitwise_xor.accumulate(cell, axis=0)
    turn = np.zeros(n, "int64")
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(cell[-1] >> bit & 1, (1 << bit) - 1, 0)
    cell ^= turn
    planes = np.concatenate([cell >> bit & 1 for bit in range(bits - 1, -1, -1)])
    return [key.tobytes() for key in np.packbits(planes.astype("u1"), axis=0).T]


def scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows, which must fit 64 bits."""
    peak = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
    return left.astype("f8") @ right.T.astype("f8") if peak * left.shape[1] < 1 << 53 else left @ right.T


def best(values: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest values, ties by smaller id."""
    some = np.arange(len(values))
    if len(values) > k:
        some = np.flatnonzero(values >= np.partition(values, len(values) - k)[len(values) - k])
    return some[np.lexsort((ids[some], -values[some]))[:k]]


def _blocks(dims: int, positives: int):
    """Blocks of the sorted rows. Anchors leave with their block, with a score
    that their ``positives`` best of the same label are sure to reach."""

    def block_of(rows: pa.Table, number: int) -> dict:
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        vectors, anchors = unpack(rows["vector"], dims), []
        at = np.flatnonzero(rows["is_anchor"].to_numpy())
        for i, own in zip(at, scores(vectors[at], vectors)):
            alike = own[(labels == labels[i]) & (ids != ids[i])]
            sure = np.partition(alike, -positives)[-positives] if len(alike) >= positives else -NO_LIMIT
            anchors.append({"id": ids[i], "label": labels[i], "vector": rows["vector"][int(i)].as_py(), "least": int(sure)})
        return {"shelf": TaskContext.get().partitionId(), "block": number, "low": vectors.min(axis=0),
                "high": vectors.max(axis=0), "ids": ids, "labels": labels, "vectors": rows["vector"].to_pylist(),
                "anchors": anchors}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, number, last = None, 0, None
        for batch in batches:
            ids = batch.column("id").to_numpy()
            new = np.r_[[last is None or ids[0] != last], ids[1:] != ids[:-1]] if len(ids) else np.empty(0, bool)
            last = ids[-1] if len(ids) else last
            part = pa.Table.from_batches([batch]).filter(pa.array(new))
            rest = pa.concat_tables([rest, part]) if rest else part
            while len(rest) >= BLOCK_ROWS:
                yield pa.RecordBatch.from_pylist([block_of(rest[:BLOCK_ROWS], number)], BLOCKS)
                rest, number = rest[BLOCK_ROWS:], number + 1
        if rest:
            yield pa.RecordBatch.from_pylist([block_of(rest, number)], BLOCKS)

    return run


BLOCKS = pa.schema([
    ("shelf", pa.int32()), ("block", pa.int32()), ("low", pa.list_(pa.int64())), ("high", pa.list_(pa.int64())),
    ("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())), ("vectors", pa.list_(pa.binary())),
    ("anchors", pa.list_(pa.struct([("id", pa.int64()), ("label", pa.int64()), ("vector", pa.binary()),
                                    ("least", pa.int64())])))])
BLOCK_COLUMNS = ("shelf int, block int, low array<bigint>, high array<bigint>, ids array<bigint>, labels array<bigint>, "
                 "vectors array<binary>, anchors array<struct<id:bigint,label:bigint,vector:binary,least:bigint>>")


def worth_reading(anchors: pa.Table, vectors: np.ndarray, blocks: pa.Table) -> np.ndarray:
    """Per anchor and block, whether the block can hold a score in the anchor's
    range: each dimension adds between its smallest and largest product."""
    low, high = (np.array(blocks[name].to_pylist(), "f8").reshape(len(blocks), -1).T for name in ("low", "high"))
    up, down = np.maximum(vectors, 0).astype("f8"), np.minimum(vectors, 0).astype("f8")
    least, most = up @ low + down @ high, up @ high + down @ low
    slack = 1e-9 * (np.abs(least) + np.abs(most))
    return ((most + slack >= anchors["least"].to_numpy()[:, None])
            & (least - slack <= anchors["most"].to_numpy()[:, None]))


def _choose(dims: int):
    def run(key: tuple, anchors: pa.Table, blocks: pa.Table) -> pa.Table:
        used = np.zeros(len(blocks), bool)
        if len(anchors) and len(blocks):
            used = worth_reading(anchors, unpack(anchors["vector"], dims), blocks).any(axis=0)
        chosen = blocks.select(["part", "shelf", "block"]).filter(pa.array(used))
        return chosen

    return run


def _search(dims: int, same_label: bool, k: int):
    """The ``k`` best rows of the blocks for each window of each anchor."""

    def run(key: tuple, anchors: pa.Table, blocks: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(anchors) and len(blocks):
            wanted = unpack(anchors["vector"], dims)
            reads = worth_reading(anchors, wanted, blocks)
            rows = [(np.array(ids), np.array(labels), unpack(pa.array(vectors, pa.binary()), dims)) for ids, labels, vectors in
                    zip(blocks["ids"].to_pylist(), blocks["labels"].to_pylist(), blocks["vectors"].to_pylist())]
            about = list(zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), anchors["windows"].to_pylist()))
            for at in range(0, len(about), TILE):
                used = np.flatnonzero(reads[at:at + TILE].any(axis=0))
                if not len(used):
                    continue
                ids, labels = (np.concatenate([rows[b][i] for b in used]) for i in (0, 1))
                reached = np.concatenate([scores(wanted[at:at + TILE], rows[b][2]) for b in used], axis=1)
                for (anchor, label, windows), own in zip(about[at:at + TILE], reached):
                    fits = np.flatnonzero((labels == label) & (ids != anchor) if same_label else labels != label)
                    values, others = own[fits], ids[fits]
                    for window in windows:
                        inside = np.flatnonzero((values >= window["low"]) & (values <= window["high"]))
                        top = inside[best(values[inside], others[inside], k)]
                        found += [(anchor, window["of"], other, int(score)) for other, score in
                                  zip(others[top].tolist(), values[top].tolist())]
        columns = list(zip(*found)) or [()] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "of", "found_id", "score"])

    return run


def search_blocks(anchors: DataFrame, blocks: DataFrame, dims: int, shelves: int, parts: int, *, same_label: bool,
                  k: int) -> DataFrame:
    """For each window of each anchor the ``k`` highest scores inside it:
    ``anchor_id, of, found_id, score, rank``. Every part of the anchors visits
    every shelf: first with the limits of its blocks only, then with the blocks
    that are worth reading."""
    visits = (anchors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
              .withColumn("shelf", F.explode(F.sequence(F.lit(0), F.lit(shelves - 1))))
              .withColumn("least", F.array_min("windows.low")).withColumn("most", F.array_max("windows.high")))
    limits = blocks.select("shelf", "block", "low", "high", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    chosen = (visits.drop("windows").groupBy("part", "shelf").cogroup(limits.groupBy("part", "shelf"))
              .applyInArrow(_choose(dims), "part int, shelf int, block int"))
    read = blocks.drop("anchors").join(chosen, ["shelf", "block"])
    found = (visits.groupBy("part", "shelf").cogroup(read.groupBy("part", "shelf"))
             .applyInArrow(_search(dims, same_label, k), "anchor_id bigint, of bigint, found_id bigint, score bigint"))
    order = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, *, id_col: str = "vec_id", vec_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``: for each anchor and each of its best ``positives`` rows of the
    same label, the ``negatives`` best rows of other labels that score between the
    two shares, in percent, of the positive's score.

    Scores are inner products of ``floor(256 * x)``, as integers, which must fit 64
    bits; ties go to the smaller id. Rows without an id or label and vectors that
    are NULL or hold NULL or non-finite components take no part. Ids and labels are
    integers; a row that is repeated counts once, otherwise ids must be unique.
    An anchor without positives, or whose positives score below zero, has no rows.
    Other columns are ignored."""
    spark = vectors.sparkSession
    rows, dims = whole_vectors(vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.col(vec_col).alias("__vector"))
        .where("id is not null and label is not null"), "__vector")

    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array(hilbert_keys(unpack(column, dims)), pa.binary())

    rows = rows.drop("__vector").withColumn("key", F.arrow_udf(keys, "binary")("vector")).checkpoint()
    size, anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    shelves = max(spark.sparkContext.defaultParallelism, -(-size // SHELF_ROWS))
    parts = max(1, -(-anchors // GROUP_ANCHORS))
    blocks = store(rows.repartitionByRange(shelves, "key", "id").sortWithinPartitions("key", "id").drop("key")
                   .mapInArrow(_blocks(dims, positives), BLOCK_COLUMNS), fresh_dir(spark, "blocks"))

    anchor = blocks.select(F.inline("anchors"))
    everything = F.array(F.struct(F.lit(0).cast("bigint").alias("of"), F.col("least").alias("low"),
                                  F.lit(NO_LIMIT).alias("high")))
    alike = search_blocks(anchor.withColumn("windows", everything).drop("least"), blocks, dims, shelves, parts,
                          same_label=True, k=positives).checkpoint()
    low, high = (F.expr(f"(score * {share} + {up}) div 100") for share, up in ((percent[0], 99), (percent[1], 0)))
    windows = alike.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(
        F.struct(F.col("found_id").alias("of"), low.alias("low"), high.alias("high"))).alias("windows"))
    others = search_blocks(anchor.drop("least").join(windows, "id"), blocks, dims, shelves, parts, same_label=False,
                           k=negatives)
    positive = alike.select("anchor_id", F.col("found_id").alias("of"), F.col("score").alias("positive_score"))
    return others.join(positive, ["anchor_id", "of"]).select(
        "anchor_id", F.col("of").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth of the ``embeddings``. Every seventh row
    gets the next label first, so that some labels disagree with the vectors."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)
