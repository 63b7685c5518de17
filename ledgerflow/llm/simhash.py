"""Near-duplicate groups by SimHash fingerprints within a few differing bits.

Fingerprints are linked with a hierarchical index over Gray order. The 64 bits
are cut into blocks; two fingerprints within ``d`` bits agree on all but ``d``
blocks, so the upper nodes of the index are the masked patterns of the blocks
that agree, and only fingerprints under one pattern are compared. Below such a
node, fingerprints are sorted by Gray rank, which puts codes that share bits
next to each other, and grouped into a tree whose nodes keep the bits that all
their members share. Differences between the shared bits of two nodes bound the
distance of every pair below them, so whole groups are pruned at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerflow.llm.batches import per_value
from ledgerflow.operators.graph import link_components

FANOUT = 8
NODE_LIMIT = 1024


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text as a signed 64-bit integer: a bit is set if it is set
    in over half of the shingle hashes, repeats included. Letters A-Z are
    lower-cased; words are runs without ASCII white space. Fewer words than a
    shingle count as one shingle; no word gives zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(seed)), "<u8")
    ones = np.zeros(64, "int64")
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="int64")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(nodes: np.ndarray, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of codes under the same node that differ in at
    most ``distance`` bits. ``nodes`` is sorted, and codes in Gray order within
    each node."""
    starts = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]])
    first, size = starts, np.diff(np.r_[starts, len(nodes)])
    # Each group is laid out over whole leaves, so that no tree node spans two groups.
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    spans = [(first, size)]
    while size.max() > 1:
        parents = -(-size // FANOUT)
        begin = np.r_[0, np.cumsum(parents)[:-1]]
        inner = np.arange(parents.sum()) - np.repeat(begin, parents)
        cut = np.repeat(first, parents) + inner * FANOUT
        bits, shared = levels[-1]
        any_one = np.bitwise_or.reduceat(bits, cut)
        same = np.bitwise_and.reduceat(shared, cut) & ~(any_one ^ np.bitwise_and.reduceat(bits, cut))
        levels.append((any_one & same, same))
        first, size = begin, parents
        spans.append((first, size))
    left = right = np.arange(len(starts))
    group = np.arange(len(starts))
    for level in range(len(levels) - 2, -1, -1):
        first, size = spans[level]
        bits, shared = levels[level]
        child = np.arange(FANOUT)
        inner_left = (left - spans[level + 1][0][group])[:, None] * FANOUT + child
        inner_right = (right - spans[level + 1][0][group])[:, None] * FANOUT + child
        row, i, j = np.nonzero((inner_left < size[group][:, None])[:, :, None]
                               & (inner_right < size[group][:, None])[:, None, :]
                               & (inner_left[:, :, None] <= inner_right[:, None, :]))
        group = group[row]
        left, right = first[group] + inner_left[row, i], first[group] + inner_right[row, j]
        differing = np.bitwise_count((bits[left] ^ bits[right]) & shared[left] & shared[right])
        near = differing <= distance
        group, left, right = group[near], left[near], right[near]
    apart = left != right
    return left[apart], right[apart]


def forest(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """Smallest position reachable from each of ``n`` positions over the pairs."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _node_links(distance: int):
    """Links of the fingerprints under each node, as one tree per linked set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("codes")
            codes = lists.flatten().to_numpy(zero_copy_only=False).view("<u8")
            nodes = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            order = np.lexsort((gray_rank(codes), nodes))
            codes, nodes = codes[order], nodes[order]
            ends = np.searchsorted(nodes, np.arange(len(lists)), "right")
            cuts = [0, *ends[np.flatnonzero(np.diff(ends // (2 * NODE_LIMIT), append=-1))].tolist()]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a < b:
                    root = forest(*close_pairs(nodes[a:b], codes[a:b], distance), b - a)
                    linked = np.flatnonzero(root != np.arange(b - a))
                    yield pa.record_batch([pa.array(codes[a:b][linked].view("<i8")),
                                           pa.array(codes[a:b][root[linked]].view("<i8"))], ["a", "b"])

    return run


def fingerprint_links(codes: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``a, b`` that connect every two distinct fingerprints in ``code``
    within ``distance`` bits, directly or over other links.

    Nodes with over ``NODE_LIMIT`` fingerprints, as a template with many slight
    variants makes, are not compared in one task. Their fingerprints meet over
    the codes half the distance away from each, so no group there is large."""
    if not 0 < distance <= 2:
        raise ValueError("distance must be 1 or 2: fingerprints of large nodes meet at most one bit away from each")
    blocks = 2 * distance
    width = 64 // blocks
    masks = []
    for kept in combinations(range(blocks), blocks - distance):
        mask = sum(((1 << (64 - width * b if b == blocks - 1 else width)) - 1) << (width * b) for b in kept)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    under = codes.select("code", F.posexplode(F.array(*(F.col("code").bitwiseAND(F.lit(m)) for m in masks)))
                         .alias("mask", "pattern"))
    sizes = under.groupBy("mask", "pattern").count().where("count > 1")
    shared = under.join(sizes, ["mask", "pattern"])
    links = (shared.where(F.col("count") <= NODE_LIMIT).groupBy("mask", "pattern")
             .agg(F.collect_list("code").alias("codes")).select("codes")
             .mapInArrow(_node_links(distance), "a bigint, b bigint"))
    flips = [0, *(1 << b if b < 63 else -(1 << 63) for b in range(64))]
    crowded = shared.where(F.col("count") > NODE_LIMIT).select("code").distinct()
    nearby = crowded.select("code", F.explode(F.transform(
        F.array(*map(F.lit, flips)), lambda f: F.col("code").bitwiseXOR(f))).alias("between"))
    first = nearby.groupBy("between").agg(F.min("code").alias("a"), F.count("*").alias("n")).where("n > 1")
    return links.unionByName(nearby.join(first, "between").where("a <> code").select("a", F.col("code").alias("b")))


def near_duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, code, component_id`` for every row: its SimHash and the
    smallest id that can be reached over links of at most ``distance`` bits.

    Texts without a word, NULL included, have fingerprint zero and are linked
    like any other. Repeated rows are kept; a NULL id gets the smallest other id
    of its group, or NULL. Other columns are ignored."""
    prints = docs.select(F.col(id_col).alias("doc_id"), per_value(
        lambda: lambda text: fingerprint(text, shingle), "bigint")(text_col).alias("code")).checkpoint()
    codes = prints.groupBy("code").agg(F.min("doc_id").alias("first")).checkpoint()
    linked = link_components(fingerprint_links(codes.select("code"), distance), "a", "b")
    grouped = (codes.join(linked.withColumnRenamed("node", "code"), "code", "left")
               .withColumn("component", F.coalesce("component", "code")))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.join(smallest, "component").select("code", "component_id"), "code")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash near-duplicate groups of all ``documents``."""
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
