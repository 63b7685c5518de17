"""Reopening the live balances for the next day."""

from decimal import Decimal

from ledgerflow.plans import rollover
from ledgerflow.plans.rollover import daily_rollover, reopened_balances
from ledgerflow.session import fresh_dir
from ledgerflow.streaming.events import first_deliveries


def test_events_in_the_extract_do_not_count_again(spark):
    money = lambda x: None if x is None else Decimal(x)
    accounts = spark.createDataFrame([("a", money("100.00")), ("b", money("5.00")), ("c", None), ("d", money("7.00"))],
                                     "account_id string, current_balance decimal(18,2)")
    extracts = spark.sql("select 'a' account_id, timestamp'2026-01-03 02:00:00' extracted_at")
    # Made-up events: before, at and after the extract, and for other accounts.
    events = spark.createDataFrame(
        [("a", "2026-01-03 01:00:00", "DEBIT", money("10.00")), ("a", "2026-01-03 02:00:00", "DEBIT", money("10.00")),
         ("a", "2026-01-03 03:00:00", "DEBIT", money("1.50")), ("a", "2026-01-03 03:00:00", "FEE", money("9.00")),
         ("b", "2026-01-02 01:00:00", "CREDIT", money("2.00")), ("b", "2026-01-02 01:00:00", "CREDIT", None),
         ("c", "2026-01-02 01:00:00", "CREDIT", money("2.00")), ("new", "2026-01-02 01:00:00", "DEBIT", money("3.00")),
         (None, "2026-01-02 01:00:00", "DEBIT", money("3.00"))],
        "account_id string, at string, transaction_type string, amount decimal(18,2)").selectExpr(
            "account_id", "timestamp(at) arrived_at", "transaction_type", "amount")
    got = {r.account_id: tuple(r)[1:] for r in reopened_balances(accounts, extracts, events).collect()}
    assert got == {"a": (money("100.00"), 2, money("98.50")), "b": (money("5.00"), 2, money("7.00")), "c": (None, 1, None),
                   "d": (money("7.00"), 0, money("7.00")), "new": (money("0.00"), 1, money("-3.00"))}


def test_rerun_changes_nothing(spark, data_root):
    out = fresh_dir(spark, "rollover")
    tables = ("gold/dim_accounts", "gold/fact_transactions", "current_balances")
    read = lambda: [sorted(map(str, spark.read.parquet(f"{out}/{t}").collect())) for t in tables]
    daily_rollover(spark, f"{data_root}/odd", out)
    first = read()
    daily_rollover(spark, f"{data_root}/odd", out)
    assert first == read() and all(first)


def test_only_what_balances_need_is_deduplicated(spark, data_root, tmp_path, monkeypatch):
    seen = []
    monkeypatch.setattr(rollover, "first_deliveries", lambda events: seen.extend(events.columns) or first_deliveries(events))
    rollover.daily_rollover(spark, f"{data_root}/sf0.001", str(tmp_path))
    assert set(seen) == {"transaction_id", "arrived_at", "line_id", "account_id", "transaction_type", "amount"}
