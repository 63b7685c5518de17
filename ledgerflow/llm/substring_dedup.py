"""Remove passages that occurred before, by difference-cover anchors.

A difference cover modulo 7 holds, for any two positions, a common step of at
most 6 words that takes both onto the cover. So runs of 14 words are hashed only
where their position modulo 7 is in the cover, and any two equal passages of 20
words share such an anchor. Around anchors that occur twice, the match is
extended to whole windows of 20 words, which are compared by a 96-bit hash to
find the first of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerflow.llm.seen_twice import seen_twice
from ledgerflow.llm.spans import covered, with_spans

PERIOD = 7
COVER = np.isin(np.arange(PERIOD), (0, 1, 3))
WINDOW = 20
ANCHOR = WINDOW - PERIOD + 1
FLUSH_WINDOWS = 1_000_000
LANES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def join_hash(left: np.ndarray, right: np.ndarray, lane: int) -> np.ndarray:
    """Hash of each run made of the two given runs."""
    mixed = left * np.uint64(lane) + right
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(32)


def window_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of the 14 words and of the 20 words at each position.
    Nothing for texts of fewer than 20 words."""
    words = (text or "").encode().split()
    if len(words) < WINDOW:
        return np.empty((0, 2), "u8"), np.empty((0, 2), "u8")
    one = np.fromiter(map(xxh64_intdigest, words), "u8", len(words))
    anchors, windows = [], []
    for lane in LANES:
        two = join_hash(one[:-1], one[1:], lane)
        four = join_hash(two[:-2], two[2:], lane)
        eight = join_hash(four[:-4], four[4:], lane)
        sixteen = join_hash(eight[:-8], eight[8:], lane)
        anchors.append(join_hash(join_hash(eight[:-4], four[8:], lane)[:-2], two[12:], lane))
        windows.append(join_hash(sixteen[:-4], four[16:], lane))
    return np.stack(anchors, 1), np.stack(windows, 1)


def anchor_keys(text: str | None) -> np.ndarray:
    anchors = window_hashes(text)[0]
    return anchors[COVER[np.arange(len(anchors)) % PERIOD]]


def _candidates(seen):
    """Windows around repeated anchors. Of equal windows in one task only the
    first is sent on, with zero ``repeats``; the others are known to be repeats
    and leave as runs of that many windows. ``place`` holds the start above the
    last 32 bits of the hash, which lets shuffled rows compress better."""

    def first_of_each(parts: list[tuple]) -> pa.RecordBatch:
        hashes, docs, starts = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((starts, docs, hashes[:, 1], hashes[:, 0]))
        again = np.r_[False, (hashes[order[1:]] == hashes[order[:-1]]).all(axis=1)]
        first, late = np.sort(order[~again]), np.sort(order[again])
        begin = np.flatnonzero(np.r_[True, (np.diff(docs[late]) != 0) | (np.diff(starts[late]) != 1)][:len(late)])
        size = np.diff(np.r_[begin, len(late)])
        begin = late[begin]
        columns = [np.r_[hashes[first, 0], docs[begin].view("u8") * np.uint64(LANES[0])].view("i8"),
                   np.r_[starts[first] << 32 | (hashes[first, 1] >> np.uint64(32)).view("i8"), starts[begin] << 32],
                   np.r_[docs[first], docs[begin]],
                   np.r_[np.zeros(len(first), "i4"), size].astype("i4")]
        return pa.record_batch([pa.array(c) for c in columns], ["hash", "place", "doc_id", "repeats"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, parts, size = seen(), [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                anchors, windows = window_hashes(text.as_py())
                at = np.flatnonzero(COVER[np.arange(len(anchors)) % PERIOD])
                at = at[repeated(anchors[at])]
                if len(at):
                    starts = np.flatnonzero(covered(len(anchors) + 1, np.maximum(at - PERIOD + 1, 0), at + 1)[:len(windows)])
                    parts.append((windows[starts], np.full(len(starts), doc), starts))
                    size += len(starts)
                if size > FLUSH_WINDOWS:
                    yield first_of_each(parts)
                    parts, size = [], 0
        if parts:
            yield first_of_each(parts)

    return run


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All but the first of equal windows, from rows in order of their hash."""
    last = None
    for batch in batches:
        h1, place, doc, size = (column.to_numpy() for column in batch.columns)
        h2, start = place & 0xFFFFFFFF, (place >> 32).astype("i4")
        if len(h1):
            same = np.r_[last == (h1[0], h2[0]), (h1[1:] == h1[:-1]) & (h2[1:] == h2[:-1])] & (size == 0)
            last = (h1[-1], h2[-1])
            gone = same | (size > 0)
            yield pa.record_batch([pa.array(doc[gone]), pa.array(start[gone]),
                                   pa.array(start[gone] + np.maximum(size[gone], 1).astype("i4"))], ["doc_id", "start", "stop"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id, start, stop``: positions of windows of 20 words that start
    earlier too, in a smaller ``doc_id`` or before in the same text."""
    docs = docs.where("doc_id is not null")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    seen = seen_twice(docs.select("text"), anchor_keys, chars * 3 // PERIOD // 6)
    found = docs.mapInArrow(_candidates(seen), "hash bigint, place bigint, doc_id bigint, repeats int")
    return (found.repartition("hash")
            .sortWithinPartitions(F.col("repeats") > 0, "hash", F.col("place").bitwiseAND(0xFFFFFFFF), "doc_id", "place")
            .mapInArrow(_repeats, "doc_id bigint, start int, stop int"))


def keep_new_words(text: str, starts: np.ndarray, stops: np.ndarray) -> dict:
    words = text.encode().split()
    kept = words
    if len(starts):
        old = covered(len(words), starts, stops + WINDOW - 1)
        kept = [word for word, drop in zip(words, old.tolist()) if not drop]
    return {"text": b" ".join(kept).decode(), "n_words": len(words), "n_removed": len(words) - len(kept)}


def drop_repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a new column ``deduped``: a struct of the words left,
    joined by one space, the number of words before, and the number removed.

    A word goes if any 20 consecutive words around it occurred before, in a
    document with a smaller id or earlier in the same text. Ids must be unique
    integers; documents without one keep all words. NULL texts have no words."""
    found = repeated_windows(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")))
    return with_spans(docs, found, text_col, id_col, "deduped", keep_new_words,
                      "text string, n_words bigint, n_removed bigint")


def passage_dedup_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What passage deduplication leaves of each of the ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs).select(
        "doc_id", "deduped.n_words", "deduped.n_removed", F.sha2("deduped.text", 256).alias("kept_sha256"))
