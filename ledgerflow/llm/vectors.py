"""Embeddings as whole numbers, packed for shuffles and exact arithmetic."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256.0
LARGEST = 2.0 ** 60


def _pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each vector's numbers in two bytes each, or in eight if one needs them;
    the first byte tells which. NULL for a vector with a gap."""
    for column in batches:
        values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        ends = np.cumsum(np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype("int64"))
        whole = np.clip(np.floor(SCALE * values), -LARGEST, LARGEST)
        gaps = np.r_[0, np.cumsum(~np.isfinite(values))]
        wide = np.r_[0, np.cumsum(~(np.abs(whole) < 1 << 15))]
        with np.errstate(invalid="ignore"):
            short, long = whole.astype("<i2").tobytes(), None if wide[-1] == gaps[-1] else whole.astype("<i8").tobytes()
        out = []
        for valid, a, b in zip(column.is_valid().to_pylist(), np.r_[0, ends[:-1]].tolist(), ends.tolist()):
            if not valid or gaps[a] < gaps[b]:
                out.append(None)
            else:
                out.append(b"\2" + short[2 * a:2 * b] if wide[a] == wide[b] else b"\x08" + long[8 * a:8 * b])
        yield pa.array(out, pa.binary())


def whole_vectors(df: DataFrame, vec_col: str, into: str = "vector") -> tuple[DataFrame, int]:
    """``df`` with ``floor(256 * x)`` of every component packed into the binary
    column ``into``, and the number of dimensions. Rows whose vector is NULL or
    holds a NULL or non-finite component are dropped. Shorter vectors count as
    filled up with zeros."""
    dims = df.agg(F.max(F.size(vec_col))).first()[0] or 0
    vector = F.col(vec_col).cast("array<double>")
    missing = F.lit(max(dims, 0)) - F.size(vector)
    filled = F.when(missing > 0, F.concat(vector, F.array_repeat(F.lit(0.0), missing))).otherwise(vector)
    pack = F.arrow_udf(_pack, "binary").asNondeterministic()
    return df.withColumn(into, pack(filled)).where(F.col(into).isNotNull()), max(dims, 0)


def unpack(packed: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """The packed vectors as rows of 64-bit integers."""
    out = np.zeros((len(packed), dims), "int64")
    for row, data in zip(out, packed.to_pylist()):
        row[:] = np.frombuffer(data, f"<i{data[0]}", offset=1)
    return out
