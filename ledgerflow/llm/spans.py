"""Spans found in documents, and their use on the texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string


def covered(n: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of ``n`` positions lie in any of the spans."""
    steps = np.zeros(n + 1, "int64")
    np.add.at(steps, starts, 1)
    np.add.at(steps, stops, -1)
    return np.cumsum(steps[:-1]) > 0


def runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs in ascending positions."""
    breaks = np.flatnonzero(np.diff(positions) != 1)
    return (positions[np.r_[0, breaks + 1]], positions[np.r_[breaks, len(positions) - 1]] + 1) if len(positions) else (
        positions, positions)


def with_spans(docs: DataFrame, spans: DataFrame, text_col: str, id_col: str, into: str,
               use: Callable[[str, np.ndarray, np.ndarray], Any], returns: str) -> DataFrame:
    """``docs`` with the column ``into``: ``use(text, starts, stops)`` over the
    ``doc_id, start, stop`` rows that ``spans`` has for each document."""
    kind = _parse_datatype_string(returns)
    arrow = to_arrow_type(kind)

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        none = np.empty(0, "int64")
        for texts, found in batches:
            out = []
            for text, own in zip(texts, found):
                packed = own.values.to_numpy() if own.is_valid else none
                out.append(use(text.as_py() or "", packed >> 32, packed & 0xFFFFFFFF))
            yield pa.array(out, arrow)

    apply: Callable[..., Column] = F.arrow_udf(run, kind).asNondeterministic()
    # Both ends in one number: a quarter of the size of a struct when shuffled.
    packed = F.shiftleft(F.col("start").cast("bigint"), 32).bitwiseOR(F.col("stop").cast("bigint"))
    lists = spans.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_list(packed).alias("__spans"))
    return (docs.join(lists, F.col(id_col) == F.col("__id"), "left")
            .withColumn(into, apply(text_col, "__spans")).drop("__id", "__spans"))
