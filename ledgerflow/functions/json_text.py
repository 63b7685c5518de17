"""Exact reading of transactions from JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schemas import TRANSACTION

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END = "__end"
WITH_END = T.StructType([*TRANSACTION.fields, T.StructField(END, T.StringType())])


def _exact_amount(line: Column, amount: Column) -> Column:
    """The amount as written. The parser turns numbers with a fraction into
    floating point, which shows an exponent for large and small ones; those few are
    read again as exact values. A number written with an exponent gives NULL."""
    again = F.try_variant_get(F.try_parse_json(line), "$.amount", "variant")
    exact = F.when(F.schema_of_variant(again) != "DOUBLE", F.try_variant_get(again, "$", "string"))
    return F.when(amount.contains("E") | line.rlike(r'"amount"\s*:\s*-?[\d.]+[eE]'), exact).otherwise(amount)


def transaction_of(line: Column) -> Column:
    """The declared transaction fields of the line as a struct, or NULL unless it
    is exactly one JSON object. Amounts are exact. A value of another kind gives
    NULL; of a repeated name the last value counts.

    The parser stops behind the first value, so the line is parsed as the first of
    two array elements. The second holds a digest of the line, which no line can
    contain; anything behind the object would push it from its place."""
    end = F.xxhash64(line).cast("string")
    pair = F.from_json(F.concat(F.lit("["), line, F.lit(f',{{"{END}":"'), end, F.lit('"}]')), T.ArrayType(WITH_END), STRICT)

    def of(pair: Column) -> Column:
        event = F.get(pair, F.lit(0))
        one_object = (F.size(pair) == 2) & event.isNotNull() & (F.get(pair, F.lit(1))[END] == end)
        fields = {name: event[name] for name in TRANSACTION.names}
        fields["amount"] = _exact_amount(line, event["amount"])
        return F.when(one_object, F.struct(*[value.alias(name) for name, value in fields.items()]))

    return F.get(F.transform(F.array(pair), of), F.lit(0))


def parse_lines(line: Column) -> Column:
    """``transaction_of`` as a generator of one row, ``event``. Filters on parsed
    fields stay above it, where otherwise each would parse the line again."""
    return F.inline(F.array(F.struct(transaction_of(line).alias("event"))))
