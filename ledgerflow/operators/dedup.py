"""Deduplication by key.

The survivor of a key is chosen by an aggregation (``min`` over a sort-key
struct), not a window. An aggregation combines map-side, so a key repeated
millions of times is reduced inside each task before the shuffle and no single
task ever holds a whole hot group; a window would sort that group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_BEST = "__best"
_ROWS = "__rows"
REPEAT_SLOTS = 1 << 26


def _struct_of(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def first_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    keep_null_keys: bool = True,
    with_count: bool = False,
) -> DataFrame:
    """One row per non-NULL ``key``: the row that sorts first by ``order``.

    ``order`` is a list of sort-key columns compared left to right (see
    ``text_sort_key``). Rows with a NULL key are not duplicates of each other;
    they are passed through unchanged when ``keep_null_keys`` is set, around
    the aggregation so that they never form one giant group. ``with_count``
    adds ``__rows``, the number of rows the key had.
    """
    cols = df.columns
    order_fields = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    keyed = df.where(F.col(key).isNotNull())
    agg = [F.min(F.struct(*order_fields, _struct_of(cols).alias("row"))).alias(_BEST)]
    if with_count:
        agg.append(F.count(F.lit(1)).alias(_ROWS))
    best = keyed.groupBy(key).agg(*agg)
    out_cols = [F.col(f"{_BEST}.row.{c}").alias(c) for c in cols]
    if with_count:
        out_cols.append(F.col(_ROWS))
    survivors = best.select(*out_cols)
    if not keep_null_keys:
        return survivors
    nulls = df.where(F.col(key).isNull())
    if with_count:
        nulls = nulls.withColumn(_ROWS, F.lit(1).cast("long"))
    return survivors.unionByName(nulls)


def first_by_text(df: DataFrame, key: str, columns: Sequence[str] | None = None,
                  keep_null_keys: bool = True, with_count: bool = False) -> DataFrame:
    """``first_per_key`` ordered by the columns' text, in the given order
    (nested fields as ``struct.field``), NULLs last.

    Top-level text columns are carried only inside the sort key and read back
    from it, so the aggregation buffer and the shuffle hold each value once.
    """
    paths = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    carried = [p for p in paths if isinstance(types.get(p), T.StringType)]
    order: list[Column] = []
    for p in paths:
        if p in carried:
            order.extend([F.col(p).isNull(), F.col(p)])
        else:
            text = F.col(p).cast("string")
            order.extend([text.isNull(), text])
    rest = [c for c in df.columns if c not in carried]
    order_fields = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    keyed = df.where(F.col(key).isNotNull())
    agg = [F.min(F.struct(*order_fields, _struct_of(rest).alias("row"))).alias(_BEST)]
    if with_count:
        agg.append(F.count(F.lit(1)).alias(_ROWS))
    best = keyed.groupBy(key).agg(*agg)
    position = {p: 2 * i + 1 for i, p in enumerate(paths)}
    out_cols = [
        (F.col(f"{_BEST}.__o{position[c]}") if c in carried else F.col(f"{_BEST}.row.{c}")).alias(c)
        for c in df.columns
    ]
    if with_count:
        out_cols.append(F.col(_ROWS))
    survivors = best.select(*out_cols)
    if not keep_null_keys:
        return survivors
    nulls = df.where(F.col(key).isNull())
    if with_count:
        nulls = nulls.withColumn(_ROWS, F.lit(1).cast("long"))
    return survivors.unionByName(nulls)


def _slot(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(REPEAT_SLOTS))


def key_slots(df: DataFrame, key: str, at_least: int = 1) -> DataFrame:
    """The hash slots of the keys that occur ``at_least`` so often, 64 to a row. Only
    hashes of the keys are shuffled, and the result has a fixed largest size."""
    counted = df.where(F.col(key).isNotNull()).groupBy(F.xxhash64(key).alias("h")).agg(F.count("*").alias("n"))
    slot = F.pmod("h", F.lit(REPEAT_SLOTS))
    return (counted.where(F.col("n") >= at_least)
            .select(F.floor(slot / 64).alias("__word"), (slot % 64).cast("int").alias("bit"))
            .groupBy("__word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("__bits")))


def repeated_slots(df: DataFrame, key: str) -> DataFrame:
    """``key_slots`` of the keys that occur more than once."""
    return key_slots(df, key, at_least=2)


def rows_in_slots(df: DataFrame, key: str, slots: DataFrame, inside: bool = True) -> DataFrame:
    """Rows whose key lies in ``slots`` or, with ``inside`` unset, all others. The
    keys that ``slots`` were made of always lie inside, and so may a few more; a NULL
    key never does. ``df`` is not shuffled."""
    hit = (F.floor(_slot(key) / 64) == F.col("__word")) & (F.getbit("__bits", (_slot(key) % 64).cast("int")) == 1)
    return df.join(F.broadcast(slots), F.col(key).isNotNull() & hit, "left_semi" if inside else "left_anti")


def first_of_repeated(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The rows of ``first_by_text``, for tables where most keys occur once: only
    rows whose key may be repeated are shuffled. ``df`` is read three times, so it
    should be a stored table."""
    slots = repeated_slots(df, key)
    return first_by_text(rows_in_slots(df, key, slots), key, columns, keep_null_keys=False).unionByName(
        rows_in_slots(df, key, slots, inside=False))


def set_aside_rows(df: DataFrame, key: str, survivors: DataFrame) -> DataFrame:
    """Every row of a repeated key except its survivor.

    Rows are counted per (key, whole row) with map-side combining, compared with
    the survivor (NULLs equal), and re-expanded: a distinct row seen ``n`` times
    yields ``n`` rows, or ``n - 1`` when it is the survivor. The result is
    exactly ``df`` minus ``survivors``; no row pairs are formed. Rows whose key is
    known to be unique are left out before the shuffle.
    """
    cols = df.columns
    slots = repeated_slots(df, key)
    df, survivors = rows_in_slots(df, key, slots), rows_in_slots(survivors, key, slots)
    counted = (
        df.where(F.col(key).isNotNull())
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    surv = survivors.where(F.col(key).isNotNull()).select(
        F.col(key).alias("__k"), _struct_of(cols).alias("__survivor")
    )
    joined = counted.join(surv, counted[key] == surv["__k"], "inner")
    is_survivor = _struct_of(cols).eqNullSafe(F.col("__survivor"))
    copies = F.col("__n") - F.when(is_survivor, 1).otherwise(0)
    return (
        joined.where(copies > 0)
        .select(*cols, F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias("__i"))
        .drop("__i")
    )


def pick_one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct key, all columns from a single one of its rows.

    Deterministic (the row that sorts first by text), so every plan that
    rebuilds a dimension picks the same row. NULL keys are dropped.
    """
    return first_by_text(df, key, keep_null_keys=False)
