"""Arrow-batched functions over a text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, _parse_datatype_string


def per_value(make: Callable[[], Callable[..., Any]], returns: str):
    """A column function that applies ``make()(value, ...)`` to each row.
    ``make`` runs once per task, so models and automata are built there. Values
    are taken from the Arrow batch one at a time: beside the batch itself only
    one row's text is held as Python objects. Marked non-deterministic so that
    the optimizer never repeats the work for a later filter."""
    kind: DataType = _parse_datatype_string(returns)
    arrow = to_arrow_type(kind)

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        work = make()
        for columns in batches:
            yield pa.array((work(*(v.as_py() for v in row)) for row in zip(*columns)), arrow)

    def run_one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for column in batches:
            yield pa.array((work(v.as_py()) for v in column), arrow)

    many, one = F.arrow_udf(run, kind).asNondeterministic(), F.arrow_udf(run_one, kind).asNondeterministic()
    return lambda *columns: one(*columns) if len(columns) == 1 else many(*columns)
