"""Remove every byte string of a set length that occurs elsewhere, with suffix
arrays.

Windows of the set length are dealt by their anchor, the 96-byte string in them
with the smallest hash, so equal windows meet whatever surrounds them.
Neighbouring windows with the same anchor travel as one piece of text, and only
if that anchor occurs twice. Equal pieces are repeats as a whole. Where different
pieces meet, their suffixes are sorted by the linear grouping construction, which
puts equal windows next to each other.

An anchor that very many pieces share with different surroundings is made longer:
each piece is cut into the windows that reach far to its left and those that reach
far to its right, and these are dealt anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerflow.llm.seen_twice import seen_twice
from ledgerflow.llm.spans import covered, runs, with_spans
from ledgerflow.llm.substring_dedup import LANES, join_hash
from ledgerflow.llm.suffix_array import suffix_array

WINDOW = 200
ANCHOR = 96
FLUSH_BYTES = 32 << 20
GROUP_BYTES = 1 << 20
ROWS_PER_BATCH = 1 << 12

# A row without a piece is a run of windows known to be repeats.
PIECES = {"key": pa.int64(), "piece": pa.binary(), "at": pa.int32(), "doc_id": pa.int64(), "start": pa.int32(),
          "stop": pa.int32(), "again": pa.bool_()}
PIECES_SQL = "key bigint, piece binary, at int, doc_id bigint, start int, stop int, again boolean"


def piece_batch(rows: list | tuple) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), PIECES.values())], list(PIECES))


def pieces_of(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window, end of windows and anchor position of each run
    of windows with the same anchor. Of equal strings in a window the first counts."""
    if len(data) < WINDOW:
        return (np.empty(0, "u8"),) + (np.empty(0, "int64"),) * 3
    # Sums of bytes times powers, mixed at the end.
    hashes, power = np.frombuffer(data, "u1").astype("u8"), LANES[0]
    for step in (1, 2, 4, 8, 16):
        hashes = hashes[:-step] * np.uint64(power) + hashes[step:]
        power = power * power % (1 << 64)
    hashes = (hashes[:-64] * np.uint64(power) + hashes[32:-32]) * np.uint64(power) + hashes[64:]
    hashes = join_hash(hashes, hashes >> np.uint64(32), LANES[1])
    low = np.uint64(0xFFFFFFFF)
    least, width = hashes & ~low | np.arange(len(hashes), dtype="u8"), 1
    span = WINDOW - ANCHOR + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    starts = np.r_[0, np.flatnonzero(least[1:] != least[:-1]) + 1]
    anchors = (least[starts] & low).astype("int64")
    return hashes[anchors], starts, np.r_[starts[1:], len(least)], anchors


def two_halves(keys: np.ndarray) -> np.ndarray:
    return np.stack([keys, join_hash(keys, keys, LANES[1])], 1)


def piece_keys(text: str | None) -> np.ndarray:
    return two_halves(pieces_of((text or "").encode())[0])


def _pieces(seen):
    """Pieces that may hold repeats. Of equal pieces in one task only the first
    travels, marked as repeated; the others are repeats already."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, first, done, size = seen(), {}, [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = (text.as_py() or "").encode()
                found = pieces_of(data)
                some = repeated(two_halves(found[0]))
                for key, start, stop, anchor in zip(*(column[some].tolist() for column in (found[0].view("i8"), *found[1:]))):
                    piece = data[start:stop + WINDOW - 1]
                    if piece not in first:
                        first[piece] = [key, piece, anchor - start, doc, start, stop, False]
                        size += len(piece)
                        continue
                    first[piece][-1] = True
                    if done and done[-1][3] == doc and done[-1][5] == start:
                        done[-1][5] = stop
                    else:
                        done.append([doc, None, None, doc, start, stop, True])
                if size > FLUSH_BYTES or len(done) > FLUSH_BYTES // WINDOW:
                    yield piece_batch([*first.values(), *done])
                    first, done, size = {}, [], 0
        if first:
            yield piece_batch([*first.values(), *done])

    return run


def equal_windows(pieces: list[tuple[bytes, int]], size: int) -> list[list[int]]:
    """For each piece, the starts of windows that occur in another one. Pieces are
    different and come with the place of their anchor of ``size`` bytes. All
    windows hold the anchor, which therefore counts as one symbol."""
    anchors = {piece[at:at + size]: 0 for piece, at in pieces}
    anchors = {anchor: 256 + i for i, anchor in enumerate(anchors)}
    shift, width = len(pieces), WINDOW - size + 1
    text, symbols, owners, begins = "", [], [], []
    for i, (piece, at) in enumerate(pieces):
        short = piece[:at].decode("latin-1") + chr(anchors[piece[at:at + size]]) + piece[at + size:].decode("latin-1")
        begins.append(len(symbols))
        owners.extend([i] * (len(short) - width + 1) + [-1] * width)
        symbols.extend([ord(c) + shift for c in short])
        symbols.append(shift - 1 - i)
        text += short + "\0"
    found: list[set[int]] = [set() for _ in pieces]
    before, last = -1, None
    for start in suffix_array(symbols):
        if owners[start] < 0:
            continue
        window = text[start:start + width]
        if window == last:
            for at in (before, start):
                found[owners[at]].add(at - begins[owners[at]])
        before, last = start, window
    return [sorted(f) for f in found]


def repeats_among(group: dict[bytes, list], size: int) -> Iterator[tuple[int, int, int]]:
    """Repeated windows of different pieces that share an anchor hash: ``doc_id, start, stop``."""
    partly = [[]] * len(group)
    if len(group) > 1 and not all(row[-1] for row in group.values()):
        partly = equal_windows([(piece, row[2]) for piece, row in group.items()], size)
    for (_, _, _, doc, start, stop, again), own in zip(group.values(), partly):
        if again:
            yield doc, start, stop
        elif own:
            yield from ((doc, start + a, start + b) for a, b in zip(*(x.tolist() for x in runs(np.array(own, "int64")))))


def longer(size: int) -> int:
    """The next length of an anchor: every window reaches as far beyond the present
    one on its left or on its right."""
    return size + (WINDOW - size + 1) // 2


def with_longer_anchor(row: list, size: int) -> Iterator[tuple]:
    """The windows of a piece that hold its anchor with what precedes it, and the
    others, which hold it with what follows."""
    _, piece, at, doc, start, stop, again = row
    more = longer(size) - size
    cut = min(max(at - more + 1, 0), stop - start)
    for side, (a, b, anchor) in enumerate([(0, cut, at - more), (cut, stop - start, at)]):
        if a < b:
            key = xxh64_intdigest(piece[anchor:anchor + size + more], side) - (1 << 63)
            yield key, piece[a:b + WINDOW - 1], anchor - a, doc, start + a, start + b, again


def _repeats(size: int):
    """Repeated windows, from pieces in order of their anchor hash. The pieces of a
    group that outgrows ``GROUP_BYTES`` go on with longer anchors instead."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        done = lambda doc, start, stop: (None, None, None, doc, start, stop, True)
        group: dict[bytes, list] = {}
        key, held = None, 0
        for batch in batches:
            for row in map(list, zip(*(c.to_pylist() for c in batch.columns))):
                if row[1] is None:
                    yield row
                    continue
                if key != row[0]:
                    yield from (done(*span) for span in repeats_among(group, size))
                    group, key, held = {}, row[0], 0
                if held > GROUP_BYTES:
                    yield from with_longer_anchor(row, size)
                elif row[1] in group:
                    group[row[1]][-1] = True
                    yield done(*row[3:6])
                else:
                    group[row[1]] = row
                    held += len(row[1])
                    if held > GROUP_BYTES:
                        for own in group.values():
                            yield from with_longer_anchor(own, size)
                        group = {}
        yield from (done(*span) for span in repeats_among(group, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(piece_batch, batched(found(batches), ROWS_PER_BATCH))

    return run


def repeated_bytes(texts: DataFrame) -> DataFrame:
    """``doc_id, start, stop``: runs of windows that occur elsewhere too."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    seen = seen_twice(texts.select("text"), piece_keys, 2 * size // (WINDOW - ANCHOR))
    pieces, anchor, spans = texts.mapInArrow(_pieces(seen), PIECES_SQL), ANCHOR, None
    while True:
        found = (pieces.repartition("key").sortWithinPartitions("key").mapInArrow(_repeats(anchor), PIECES_SQL).checkpoint())
        own = found.where("piece is null").select("doc_id", "start", "stop")
        spans = own if spans is None else spans.unionByName(own)
        pieces, anchor = found.where("piece is not null"), longer(anchor)
        if pieces.isEmpty():
            return spans


def keep_unique_bytes(text: str, starts: np.ndarray, stops: np.ndarray) -> dict:
    data = np.frombuffer(text.encode(), "u1")
    gone = covered(len(data), starts, stops + WINDOW - 1)
    return {"data": data[~gone].tobytes(), "n_bytes": len(data), "n_removed": int(gone.sum()),
            "n_spans": int(np.count_nonzero(np.diff(gone.astype("i1"), prepend=0) == 1))}


def drop_repeated_bytes(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a new column ``deduped``: a struct of the UTF-8 bytes left,
    the number of bytes before, the number removed, and of maximal removed runs.

    A byte goes if any 200 consecutive bytes of its document that include it
    start anywhere else too, in another document or in the same one. Ids must be
    unique integers; documents without one keep all bytes and are compared with
    none. A NULL text counts as empty."""
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    return with_spans(docs, repeated_bytes(texts), text_col, id_col, "deduped", keep_unique_bytes,
                      "data binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def byte_dedup_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What byte deduplication leaves of each of the ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_bytes(docs).select("doc_id", "deduped.n_bytes", "deduped.n_removed", "deduped.n_spans",
                                            F.sha2("deduped.data", 256).alias("kept_sha256"))
