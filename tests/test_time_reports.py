"""Reports over time, on small inputs made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from ledgerflow.plans.masterdata import account_versions
from ledgerflow.plans.reports import month_over_month
from ledgerflow.plans.travel import impossible_pairs
from ledgerflow.schemas import ACCOUNT_COLUMNS
from ledgerflow.streaming.reports import closing_balances


def at(text):
    return dt.datetime.fromisoformat(text)


def test_category_changes_cover_months_without_debits(spark):
    jan, feb, mar = (dt.date(2025, m, 1) for m in (1, 2, 3))
    monthly = spark.createDataFrame(
        [(jan, "FUEL", 2, Decimal(10)), (feb, None, 1, Decimal(0)), (mar, "FUEL", 3, Decimal(30)), (None, "FUEL", 9, Decimal(9))],
        "month date, merchant_category string, debits long, spend decimal(28,2)")
    rows = {(r.month, r.merchant_category): (r.debits, r.debits_change, r.debits_growth, r.spend_change, r.spend_growth)
            for r in month_over_month(monthly).collect()}
    assert rows == {(feb, "FUEL"): (0, -2, -1.0, Decimal(-10), -1.0), (feb, None): (1, 1, None, Decimal(0), None),
                    (mar, "FUEL"): (3, 3, None, Decimal(30), None), (mar, None): (0, -1, -1.0, Decimal(0), None)}


def test_impossible_travel_within_and_across_days(spark):
    cape_town, joburg = "-33.9249,18.4241", "-26.2041,28.0473"
    uses = [("A", "1", "2025-01-01 23:50:00", "POS", cape_town), ("A", "2", "2025-01-02 00:10:00", "ATM", joburg),
            ("A", "3", "2025-01-02 00:10:00", "POS", cape_town), ("A", "4", "2025-01-09 00:00:00", "POS", joburg),
            ("A", "5", "2025-01-02 00:05:00", "APP", joburg), ("A", "6", "2025-01-02 00:06:00", "POS", "95.0,18.0"),
            ("A", "7", None, "POS", joburg), ("B", "8", "2025-01-01 10:00:00", "POS", cape_town),
            ("B", "9", "2025-01-01 12:00:00", "POS", joburg), ("C", None, "2025-01-01 10:00:00", "POS", "x")]
    df = spark.createDataFrame([(a, i, t and at(t), c, p) for a, i, t, c, p in uses],
                               "account_id string, transaction_id string, transaction_timestamp timestamp, channel string, "
                               "coordinates string")
    (row,) = impossible_pairs(df, 900, 100).collect()
    assert (row.account_id, row.pairs, row.impossible, row.first_ts) == ("A", 3, 2, at("2025-01-02 00:10:00"))
    assert row.max_km == pytest.approx(1261, abs=5)


def test_account_versions_merge_unchanged_extracts(spark):
    def account(name, status, balance="1", when=None):
        known = {"account_id": name, "account_status": status, "current_balance": balance}
        return [known.get(c) for c in ACCOUNT_COLUMNS] + ([at(when)] if when else [])

    text = ", ".join(f"{c} string" for c in ACCOUNT_COLUMNS)
    first = spark.createDataFrame([account("A", "ACTIVE"), account("A", "ACTIVE")], text)
    later = spark.createDataFrame([
        account("A", "ACTIVE", "2", "2026-01-01"), account("A", "FROZEN", "2", "2026-01-02"),
        account("A", "ACTIVE", "2", "2026-01-03"), account("B", None, "2", "2026-01-03")], text + ", extracted_at timestamp")
    rows = account_versions(first, later).orderBy("account_id", "version").collect()
    assert [(r.account_id, r.version, r.account_status, r.valid_from, r.valid_to, r.is_current) for r in rows] == [
        ("A", 1, "ACTIVE", None, at("2026-01-02"), False), ("A", 2, "FROZEN", at("2026-01-02"), at("2026-01-03"), False),
        ("A", 3, "ACTIVE", at("2026-01-03"), None, True), ("B", 1, None, at("2026-01-03"), None, True)]


def test_closing_balances_fill_quiet_days(spark):
    opening = spark.createDataFrame([("A", Decimal(100)), ("N", None)], "account_id string, balance decimal(18,2)")
    events = spark.createDataFrame(
        [("A", "DEBIT", Decimal(10), at("2025-12-01 10:00:00")), ("A", "CREDIT", Decimal(5), at("2026-01-02 10:00:00")),
         ("A", "FEE", Decimal(3), at("2026-01-02 11:00:00")), ("A", "DEBIT", Decimal(50), at("2026-01-03 00:00:00")),
         ("Z", "DEBIT", Decimal(7), at("2026-01-01 00:00:00")), ("Y", "DEBIT", Decimal(7), at("2026-01-03 00:00:00")),
         (None, "DEBIT", Decimal(7), at("2026-01-01 00:00:00")), ("A", "DEBIT", Decimal(7), None)],
        "account_id string, transaction_type string, amount decimal(18,2), event_ts timestamp")
    rows = closing_balances(opening, events, "2026-01-01", "2026-01-02").orderBy("account_id", "day").collect()
    assert [(r.account_id, r.day.day, r.events, r.day_net, r.closing_balance) for r in rows] == [
        ("A", 1, 0, 0, 90), ("A", 2, 2, 5, 95), ("N", 1, 0, 0, None), ("N", 2, 0, 0, None),
        ("Z", 1, 1, -7, -7), ("Z", 2, 0, 0, -7)]
