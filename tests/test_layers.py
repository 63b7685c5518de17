"""Batch layers on small made-up extracts (ids and values are invented)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.quality import Rule, load_rules, rule_report
from ledgerflow.plans.context import date_literal, ts_literal
from ledgerflow.plans.layers import build_batch, duplicate_rows
from ledgerflow.schemas import TRANSACTION



def params():
    return ts_literal("2026-01-01 00:00:00"), date_literal("2026-01-01")


def tx(tid, acc="A1", date="2025-03-01", time="10:00:00", ttype="DEBIT", amount="10.00",
       currency="ZAR", channel="POS", device="D1"):
    return (tid, acc, date, time, ttype, "FOOD", None, amount, currency, channel,
            ("Gauteng", "Joburg", "1,2"), (device, "S1", False))


@pytest.fixture(scope="module")
def rules(spark, data_root):
    return load_rules(spark.read.parquet(f"{data_root}/sf0.001/quality_rules.parquet"))


@pytest.fixture(scope="module")
def extracts(spark):
    customers = spark.createDataFrame(
        [("C1", "1980-01-01", "5", "F", "Gauteng", "LOW", "MASS", "VERIFIED")],
        "customer_id string, dob string, risk_score string, gender string, province string, "
        "income_band string, segment string, kyc_status string")
    accounts = spark.createDataFrame(
        [("A1", "C1", "CHEQUE", "ACTIVE", "2020-01-01", "BASIC", "APP", None, "100.00", "2025-01-01"),
         ("A1", "C1", "CHEQUE", "ACTIVE", "2020-01-01", "BASIC", "APP", None, "100.00", "2025-01-01"),
         ("A2", "C404", "SAVINGS", "ACTIVE", "2020-01-01", "BASIC", "APP", None, "5.00", "2025-01-01")],
        "account_id string, customer_ref string, account_type string, account_status string, "
        "open_date string, product_tier string, digital_channel string, credit_limit string, "
        "current_balance string, last_activity_date string")
    transactions = spark.createDataFrame([
        tx("T1", amount="20.00"), tx("T1", amount="10.00"), tx("T1", amount="10.00"),
        tx(None, amount="1.00"), tx(None, amount="1.00"),
        tx("T2", currency="zar"), tx("T3", currency=None),
        tx("T4", amount=None, channel="FAX"),
        tx("T5", acc="A9"), tx("T6", acc="A2"),
        tx("T7", date="2024-02-30"), tx("T8", date="2024-1-5"), tx("T9", time="9:5:3"),
        tx("T10", amount="1.005"), tx("T11", amount="abc"),
    ], TRANSACTION)
    return customers, accounts, transactions


@pytest.fixture(scope="module")
def batch(extracts, rules):
    return build_batch(*extracts, rules, *params())


def flags(df):
    return {r["transaction_id"]: r["dq_flag"] for r in df.collect() if r["transaction_id"]}


def test_survivor_sorts_first_and_copies_are_set_aside(batch):
    silver = batch.silver_transactions
    t1 = silver.where(F.col("transaction_id") == "T1").collect()
    assert len(t1) == 1 and t1[0]["amount"] == Decimal("10.00")
    dups = duplicate_rows(batch.bronze_transactions, batch.survivors)
    assert sorted(r["amount"] for r in dups.collect()) == ["10.00", "20.00"]
    assert batch.bronze_transactions.count() == silver.count() + dups.count()


def test_survivor_does_not_depend_on_partitioning(extracts, rules):
    customers, accounts, transactions = extracts
    results = set()
    for n in (1, 3, 7):
        b = build_batch(customers, accounts, transactions.repartition(n), rules, *params())
        rows = b.silver_transactions.where(F.col("transaction_id") == "T1").collect()
        results.add(tuple(rows[0]))
    assert len(results) == 1


def test_null_ids_are_all_kept_as_null_required(batch):
    nulls = batch.silver_transactions.where(F.col("transaction_id").isNull()).collect()
    assert [r["dq_flag"] for r in nulls] == ["NULL_REQUIRED", "NULL_REQUIRED"]


def test_first_failing_rule_wins(batch):
    f = flags(batch.silver_transactions)
    assert f["T2"] == "CURRENCY_VARIANT"
    assert f["T3"] == "NULL_REQUIRED"
    assert f["T4"] == "NULL_REQUIRED"
    assert f["T5"] == "ORPHANED_ACCOUNT"
    assert f["T6"] is None
    assert f["T7"] == f["T8"] == f["T9"] == f["T11"] == "TYPE_MISMATCH"
    assert f["T10"] is None


def test_typing_and_currency_relabel(batch):
    rows = {r["transaction_id"]: r for r in batch.silver_transactions.collect()
            if r["transaction_id"]}
    assert rows["T10"]["amount"] == Decimal("1.01")
    assert rows["T11"]["amount"] is None
    assert rows["T7"]["transaction_date"] is None
    assert rows["T9"]["transaction_timestamp"] is None
    assert rows["T2"]["currency"] == rows["T3"]["currency"] == "ZAR"
    assert rows["T1"]["transaction_timestamp"] == dt.datetime(2025, 3, 1, 10, 0)


def test_fact_keeps_known_customers_once(batch):
    fact = batch.fact_transactions
    ids = [r["transaction_id"] for r in fact.collect()]
    assert ids.count("T1") == 1
    assert "T5" not in ids and "T6" not in ids
    orphans = {r["transaction_id"]: r["reason"] for r in batch.orphan_transactions.collect()
               if r["transaction_id"]}
    assert orphans == {"T5": "NO_ACCOUNT", "T6": "NO_CUSTOMER"}
    assert fact.count() + batch.orphan_transactions.count() == batch.silver_transactions.count()


def test_report_counts_every_failure(spark, batch, rules, data_root):
    from ledgerflow.plans.layers import account_lookup, checked_transactions
    checked = checked_transactions(batch.survivors, rules, account_lookup(batch.dim_accounts),
                                   {"dim_accounts.account_id": batch.dim_accounts})
    rules_df = spark.read.parquet(f"{data_root}/sf0.001/quality_rules.parquet")
    report = {(r["field"], r["rule_family"]): r["failed_rows"] for r in
              rule_report(rules_df, rules, {"fact_transactions": checked}).collect()}
    assert report[("amount", "null_check")] == 1
    assert report[("channel", "domain_check")] == 1


def test_domain_rule_on_another_field_uses_its_own_label(extracts):
    customers, accounts, transactions = extracts
    rule = Rule(1, "domain_check", "fact_transactions", "merchant_category", None,
                ("GROCERIES",), "CATEGORY_UNKNOWN")
    b = build_batch(customers, accounts, transactions, [rule], *params())
    assert {r["dq_flag"] for r in b.silver_transactions.collect()} == {"CATEGORY_UNKNOWN"}


def test_dimension_has_one_row_per_account(batch):
    d = batch.dim_accounts.collect()
    assert sorted(r["account_id"] for r in d) == ["A1", "A2"]
