"""Balance rules on made-up stream lines (ids and amounts are invented)."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.streaming.events import (
    apply_deltas,
    balance_deltas,
    decode_lines,
    first_deliveries,
    parsed_events,
)


def line(tid, acc, ttype, amount, t="10:00:00"):
    return json.dumps({"transaction_id": tid, "account_id": acc, "transaction_date": "2026-01-02",
                       "transaction_time": t, "transaction_type": ttype, "amount": amount,
                       "currency": "ZAR", "channel": "APP"})


def lines_df(spark, rows):
    base = dt.datetime(2026, 1, 2, 12, 0)
    data = [(i + 1, f"f{file_no}", i + 1, base + dt.timedelta(minutes=file_no), text)
            for i, (file_no, text) in enumerate(rows)]
    return spark.createDataFrame(
        data, "line_id long, file_name string, line_no int, arrived_at timestamp, line string")


def balances(spark, rows, opening):
    events = first_deliveries(parsed_events(decode_lines(lines_df(spark, rows))).where(
        F.col("account_id").isNotNull()))
    open_df = spark.createDataFrame(opening, "account_id string, balance decimal(18,2)")
    return {r["account_id"]: r for r in apply_deltas(open_df, balance_deltas(events)).collect()}


def test_redelivered_debit_counts_once(spark):
    rows = [(1, line("T1", "A", "DEBIT", 30)), (2, line("T2", "A", "CREDIT", 5)),
            (3, line("T1", "A", "DEBIT", 30))]
    assert balances(spark, rows, [("A", Decimal("100"))])["A"]["balance"] == Decimal("75.00")


def test_unknown_account_opens_at_zero_and_null_opening_stays_null(spark):
    rows = [(1, line("T1", "X", "CREDIT", 10)), (1, line("T2", "N", "CREDIT", 10))]
    got = balances(spark, rows, [("N", None)])
    assert got["X"]["balance"] == Decimal("10.00")
    assert got["N"]["balance"] is None


def test_fees_and_reversals_move_only_the_time(spark):
    rows = [(1, line("T1", "A", "FEE", 7, "11:00:00")), (1, line("T2", "A", "REVERSAL", 3))]
    got = balances(spark, rows, [("A", Decimal("50"))])["A"]
    assert got["balance"] == Decimal("50.00")
    assert got["last_ts"] == dt.datetime(2026, 1, 2, 11, 0)


def test_quoted_and_broken_amounts(spark):
    rows = [(1, line("T1", "A", "DEBIT", "12.50")), (1, line("T2", "A", "DEBIT", "n/a")),
            (1, '{"transaction_id": "T3", "amount": 1'), (1, "")]
    decoded = decode_lines(lines_df(spark, rows))
    assert decoded.where("corrupt").count() == 2
    got = {r["transaction_id"]: r["amount"] for r in parsed_events(decoded).collect()}
    assert got == {"T1": Decimal("12.50"), "T2": None}
