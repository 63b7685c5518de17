"""Which keys occur more than once in a whole table, found without a shuffle of
the keys.

Two Bloom filters hold the cells that keys fill once and twice. Every task
reports its filled cells, two bytes each; they are merged by segments of the
filters, and the second filter goes to all tasks. A key whose cells were not all
filled twice is unique. The rest may be repeated and needs an exact check. The
filters have a fixed largest size: beyond it more unique keys pass, and the
exact check sees more of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENT_CELLS = 1 << 16
MAX_SEGMENTS = 1 << 13
CELLS_PER_KEY = 4


def cells_of(keys: np.ndarray, segments: int) -> np.ndarray:
    """The two filter cells of each key, given as two 64-bit halves."""
    return (keys % np.uint64(segments * SEGMENT_CELLS)).astype("int64")


def _seen(keys_of: Callable[[str | None], np.ndarray], segments: int):
    """Per task: the cells that its texts fill once and twice, by segment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = twice = np.empty(0, "int64")
        for batch in batches:
            keys = [keys_of(text.as_py()) for text in batch.column(0)]
            cells, count = np.unique(cells_of(np.concatenate([np.empty((0, 2), "u8"), *keys]), segments), return_counts=True)
            twice = np.union1d(twice, np.union1d(cells[count > 1], np.intersect1d(once, cells, True)))
            once = np.union1d(once, cells)
        edges = np.arange(0, segments + 1) * SEGMENT_CELLS
        ones, twos = np.searchsorted(once, edges), np.searchsorted(twice, edges)
        filled = np.flatnonzero(np.diff(ones))
        cut = lambda cells, at: [cells[at[i]:at[i + 1]].astype("<u2").tobytes() for i in filled]
        yield pa.record_batch([pa.array(filled, pa.int64()), pa.array(cut(once, ones), pa.binary()),
                               pa.array(cut(twice, twos), pa.binary())], ["segment", "once", "twice"])

    return run


def _merge(parts: pd.DataFrame) -> pd.DataFrame:
    """Cells of one segment filled twice, within one task or by two."""
    count = np.zeros(SEGMENT_CELLS, "int64")
    for cells in [*parts["once"], *parts["twice"]]:
        count[np.frombuffer(cells, "<u2")] += 1
    return pd.DataFrame({"segment": parts["segment"][:1], "twice": [np.packbits(count > 1).tobytes()]})


def seen_twice(texts: DataFrame, keys_of: Callable[[str | None], np.ndarray],
               n_keys: int) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """A function for use in tasks. Called there, it gives a test that takes keys
    and returns, for each, whether it may occur twice. ``texts`` has one column;
    ``keys_of`` gives a text's keys as rows of two unsigned 64-bit halves;
    ``n_keys`` is about how many there are."""
    segments = max(1, min(MAX_SEGMENTS, -(-CELLS_PER_KEY * n_keys // SEGMENT_CELLS)))
    merged = (texts.mapInArrow(_seen(keys_of, segments), "segment bigint, once binary, twice binary")
              .groupBy("segment").applyInPandas(_merge, "segment bigint, twice binary"))
    size = SEGMENT_CELLS // 8
    twice = bytearray(segments * size)
    for row in merged.collect():
        twice[row.segment * size:(row.segment + 1) * size] = row.twice
    shared = texts.sparkSession.sparkContext.broadcast(bytes(twice))

    def test() -> Callable[[np.ndarray], np.ndarray]:
        filled = np.frombuffer(shared.value, "u1")

        def repeated(keys: np.ndarray) -> np.ndarray:
            cells = cells_of(keys, segments)
            return (filled[cells >> 3] >> (7 - (cells & 7)) & 1).all(axis=1)

        return repeated

    return test
