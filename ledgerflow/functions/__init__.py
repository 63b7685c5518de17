"""Column expressions: safe parsing, surrogate keys and banking rules."""

from ledgerflow.functions.banking import AGE_BANDS, age_band, age_years, signed_amount
from ledgerflow.functions.keys import surrogate_key
from ledgerflow.functions.parsing import (
    cast_int,
    cast_money,
    combine_timestamp,
    is_clock_time,
    is_iso_date,
    is_plain_decimal,
    parse_date,
    text_sort_key,
)

__all__ = [
    "AGE_BANDS", "age_band", "age_years", "signed_amount", "surrogate_key",
    "cast_int", "cast_money", "combine_timestamp", "is_clock_time", "is_iso_date",
    "is_plain_decimal", "parse_date", "text_sort_key",
]
