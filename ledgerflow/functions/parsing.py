"""Safe parsing of delivered text into typed values.

Every parser returns NULL for text it does not accept and never raises, so one
bad value cannot fail a job under ANSI mode. Acceptance is decided by a pattern
first and the Spark cast second; both run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schemas import MONEY

# A plain decimal number: optional sign, digits, optional fraction; blanks may
# surround it. No exponent, thousands separator or currency symbol.
PLAIN_DECIMAL = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"
PLAIN_INTEGER = r"^\s*[+-]?[0-9]+\s*$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(c: Column | str) -> Column:
    return _col(c).rlike(PLAIN_DECIMAL)


def cast_money(c: Column | str) -> Column:
    """decimal(18,2) rounded half up; NULL unless the text is a plain decimal."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), F.trim(c).try_cast(MONEY))


def cast_int(c: Column | str) -> Column:
    """The integer the text spells; fractions, words and empty text give NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_INTEGER), F.trim(c).try_cast("int"))


def parse_date(c: Column | str) -> Column:
    """A date only for exact ``yyyy-MM-dd`` text naming a real calendar day."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def is_iso_date(c: Column | str) -> Column:
    """True for strict, real ``yyyy-MM-dd`` dates; NULL for NULL input."""
    c = _col(c)
    return F.when(c.isNotNull(), parse_date(c).isNotNull())


def is_clock_time(c: Column | str) -> Column:
    """True for two-digit ``HH:mm:ss`` between 00:00:00 and 23:59:59."""
    return _col(c).rlike(CLOCK_TIME)


def combine_timestamp(date: Column | str, time: Column | str) -> Column:
    """UTC timestamp from date and time text; NULL if either part is bad or NULL.

    The explicit offset makes the instant independent of the session zone.
    """
    date, time = _col(date), _col(time)
    return F.when(
        date.rlike(ISO_DATE) & is_clock_time(time),
        F.concat(date, F.lit(" "), time, F.lit("+00:00")).try_cast("timestamp"),
    )


def text_sort_key(*cols: Column | str) -> list[Column]:
    """Sort key placing rows in text order of the given columns, NULLs last.

    Each column contributes (is NULL, text); comparing such structs orders rows
    exactly like ``ORDER BY c1 NULLS LAST, c2 NULLS LAST, ...`` on text.
    """
    out: list[Column] = []
    for c in cols:
        text = _col(c).cast("string")
        out.extend([text.isNull(), text])
    return out
