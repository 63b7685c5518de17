import datetime as dt
import threading
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions.json_text import parse_lines
from ledgerflow.functions.parsing import is_clock_time
from ledgerflow.functions import (
    age_band,
    age_years,
    cast_int,
    cast_money,
    combine_timestamp,
    parse_date,
    signed_amount,
    surrogate_key,
)
from ledgerflow.session import at_once


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_surrogate_keys_are_signed(spark):
    assert one_col(spark, ["A1", "A2", None], surrogate_key) == [
        1631269015986820564, -4019990865617459000, None]


def test_money_accepts_only_plain_decimals(spark):
    got = one_col(spark, ["12.50", "1.005", "abc", " 7 ", "1e3", "1,250.00", "R45.00",
                          "", "12.345", "-3.5", None], cast_money)
    assert got == [Decimal("12.50"), Decimal("1.01"), None, Decimal("7.00"), None, None,
                   None, None, Decimal("12.35"), Decimal("-3.50"), None]


def test_integers_reject_fractions_and_words(spark):
    assert one_col(spark, ["7", " 4", "10 ", "7.5", "high", "", None, "007"], cast_int) == [
        7, 4, 10, None, None, None, None, 7]


def test_dates_must_be_strict_and_real(spark):
    got = one_col(spark, ["2024-02-29", "2024-02-30", "2025-02-29", "2024-1-5",
                          "05/01/2024", " 2024-01-05", None], parse_date)
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_timestamp_needs_valid_date_and_two_digit_time(spark):
    df = spark.createDataFrame(
        [("2025-01-02", "23:59:59"), ("2025-01-02", "9:5:3"), ("2025-01-02", "25:10:00"),
         ("2025-01-02", None), ("2025-02-30", "10:00:00")], "d string, t string")
    got = [r[0] for r in df.select(combine_timestamp("d", "t")).collect()]
    assert got == [dt.datetime(2025, 1, 2, 23, 59, 59), None, None, None, None]


def test_age_bands_at_boundaries(spark):
    df = spark.createDataFrame([(a,) for a in [17, 18, 25, 26, 64, 65, None]], "a int")
    got = [r[0] for r in df.select(age_band(F.col("a"))).collect()]
    assert got == [None, "18-25", "18-25", "26-35", "56-65", "65+", None]


def test_age_is_days_over_365_25(spark):
    df = spark.createDataFrame([(dt.date(2005, 3, 1),)], "dob date")
    age = df.select(age_years("dob", F.lit(dt.date(2023, 3, 1)))).first()[0]
    assert age == 17


def test_only_debits_and_credits_move_balances(spark):
    df = spark.createDataFrame(
        [("DEBIT", Decimal("30")), ("CREDIT", Decimal("5")), ("FEE", Decimal("9")),
         ("REVERSAL", Decimal("4")), ("debit", Decimal("1")), ("DEBIT", None)],
        "t string, a decimal(18,2)")
    got = [r[0] for r in df.select(signed_amount("t", "a")).collect()]
    assert got == [Decimal("-30.00"), Decimal("5.00"), 0, 0, 0, 0]


def test_event_times_are_cast_not_parsed_by_pattern(spark):
    """A cast takes half the time. It would also take text with blanks or a line break
    at its end, which stays refused."""
    assert "yyyy" not in str(combine_timestamp("d", "t")) + str(parse_date("d"))
    days = [("2026-01-02", "10:00:00"), ("2026-02-30", "10:00:00"), ("2026-01-02\n", "10:00:00"), ("2026-01-02", "10:00:00\n"),
            ("2026-01-02", "10:00:00 "), ("2026-1-2", "10:00:00"), (None, "10:00:00")]
    rows = spark.createDataFrame(days, "d string, t string").select(F.unix_seconds(combine_timestamp("d", "t")), is_clock_time("t")).collect()
    assert [r[0] for r in rows] == [1767348000, *[None] * 6]
    assert [r[1] for r in rows] == [True, True, True, False, False, True, True]


def test_a_line_is_parsed_once(spark):
    # Made-up lines: anything but exactly one JSON object gives NULL, and a field of another kind is NULL.
    lines = ['{"amount":1.50,"location":7,"__end":"5"}', '{"amount":"2"} {}', '{"amount":"2"},{}', '[{"amount":"2"}]', "", None]
    events = spark.createDataFrame([(line,) for line in lines], "line string").select(parse_lines(F.col("line")))
    assert [r.event and (r.event.amount, r.event.location) for r in events.collect()] == [("1.5", None)] + [None] * 5
    assert events._jdf.queryExecution().analyzed().toString().count("from_json(") == 1


def test_jobs_run_at_the_same_time(spark):
    both = threading.Barrier(2, timeout=30)
    assert sorted(at_once(spark, both.wait, both.wait)) == [0, 1]
