"""The fact over time and the rules together, on rows made up for the tests."""

import datetime as dt
import pathlib
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from ledgerflow.operators.quality import Rule
from ledgerflow.plans import history, masterdata, rule_insight
from ledgerflow.sources.files import overwrite_table
from ledgerflow.streaming.events import first_deliveries

DAY = dt.date(2025, 3, 1)
FACT = "transaction_id string, transaction_type string, amount decimal(18,2), dq_flag string, transaction_date date"


def at(hour, minute=0):
    return dt.datetime(2026, 1, 5, hour, minute)


def test_transactions_take_the_version_of_their_time(spark):
    versions = spark.createDataFrame(
        [("A", 1, "c1", "CHEQUE", "ACTIVE", "GOLD", None, at(2)), ("A", 2, "c2", "CHEQUE", "FROZEN", "GOLD", at(2), at(9)),
         ("A", 3, "c2", "CHEQUE", "CLOSED", None, at(9), None), ("B", 1, "c3", "SAVINGS", None, "BASIC", None, None)],
        "account_id string, version int, customer_id string, account_type string, account_status string, "
        "product_tier string, valid_from timestamp, valid_to timestamp")
    rows = spark.createDataFrame(
        [("before", "A", at(1, 59)), ("edge", "A", at(2)), ("inside", "A", at(8)), ("last", "A", at(23)), ("none", "A", None),
         ("b", "B", at(3)), ("b", "B", at(3)), ("unknown", "C", at(3))],
        "transaction_id string, account_id string, transaction_timestamp timestamp")
    got = history.with_account_version(rows, versions)
    found = sorted((r.transaction_id, r.version, r.account_status) for r in got.collect() if r.version)
    assert found == [("b", 1, None), ("b", 1, None), ("before", 1, "ACTIVE"), ("edge", 2, "FROZEN"), ("inside", 2, "FROZEN"),
                     ("last", 3, "CLOSED")]
    assert got.count() == 8 and got.where("transaction_id = 'none' and customer_id is null").count() == 1


def test_a_merge_writes_only_the_days_that_change(spark, tmp_path):
    day = lambda n: DAY + dt.timedelta(n)
    fact = [("a", "DEBIT", 10, None, day(0)), ("b", "DEBIT", 20, "BAD", day(0)), ("c", "DEBIT", 5, None, day(1)),
            ("d", "CREDIT", 7, None, day(2)), (None, "DEBIT", 1, None, day(2)), ("e", "DEBIT", 9, None, None)]
    updates = [("a", "DEBIT", 11, None, day(0)), ("c", "DEBIT", 5, None, None), (None, "DEBIT", 2, None, day(3)),
               ("n", "DEBIT", 4, None, day(3))]
    table = lambda rows: spark.createDataFrame(
        [(i, kind, float(amount), flag, when) for i, kind, amount, flag, when in rows], FACT.replace("decimal(18,2)", "double")
    ).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    overwrite_table(table(fact), str(tmp_path), partition_by=["transaction_date"])
    files = lambda: {path: path.stat().st_mtime_ns for path in pathlib.Path(tmp_path).rglob("*.parquet")}
    start = files()
    report = {row[0]: tuple(map(int, row[1:])) for row in history.merge_days(str(tmp_path), table(updates)).collect()}
    assert report == {day(0): (2, 1, 1, 2, 10, 11), day(1): (1, 0, 1, 0, 5, 0), day(3): (0, 2, 0, 2, 0, 6),
                      None: (1, 1, 0, 2, 9, 14)}
    after = files()
    assert {path.parent.name for path in start if after.get(path) == start[path]} == {f"transaction_date={day(2)}"}
    stored = lambda: sorted(map(str, spark.read.schema(FACT).parquet(str(tmp_path)).collect()))
    rows = stored()
    assert len(rows) == 8
    history.merge_days(str(tmp_path), table(updates))
    assert files() == after and stored() == rows


def test_recovered_orphans_leave_once(spark):
    orphans = spark.createDataFrame(
        [("t1", "A", "ORPHANED_ACCOUNT", "NO_ACCOUNT"), ("t2", "B", "BAD", "NO_CUSTOMER"), ("t3", "C", None, "NO_ACCOUNT"),
         (None, None, "NULL_REQUIRED", "NO_ACCOUNT")], "transaction_id string, account_id string, dq_flag string, reason string")
    accounts = spark.createDataFrame([("A", 1, "c1"), ("B", 2, "c1"), ("D", 3, "c9")],
                                     "account_id string, account_sk long, customer_id string")
    customers = spark.createDataFrame([("c1", 7)], "customer_id string, customer_sk long")
    moved, rest = history.recover_orphans(orphans, accounts, customers)
    assert sorted((r.transaction_id, r.dq_flag, r.customer_sk) for r in moved.collect()) == [("t1", None, 7), ("t2", "BAD", 7)]
    assert rest.columns == orphans.columns and rest.count() == 2
    assert history.recover_orphans(rest, accounts, customers)[0].count() == 0


def test_sets_of_failing_rules_equal_brute_force(spark):
    fields = "abcd"
    rules = [Rule(10 - i, "null_check", "transactions", name, None, None, "X") for i, name in enumerate(fields)]
    rows = [tuple(None if n * (i + 3) % 7 < 2 else "v" for i in range(4)) for n in range(50)]
    got = {tuple(r.rule_ids): (r["rows"], r.only_these, r.expected_rows) for r in rule_insight.failing_sets(
        spark.createDataFrame(rows, "a string, b string, c string, d string"), rules).collect()}
    failed = [frozenset(10 - i for i, value in enumerate(row) if value is None) for row in rows]
    single = Counter(rule for own in failed for rule in own)
    expected = {}
    for size in (2, 3, 4):
        for rule_ids in combinations(sorted(single), size):
            if count := sum(own.issuperset(rule_ids) for own in failed):
                chance = 50.0
                for rule in rule_ids:
                    chance *= single[rule] / 50
                expected[rule_ids] = (count, failed.count(frozenset(rule_ids)), chance)
    assert {key: value[:2] for key, value in got.items()} == {key: value[:2] for key, value in expected.items()}
    assert all(abs(got[key][2] - expected[key][2]) < 1e-9 for key in expected)
    clean = spark.createDataFrame([("v",) * 4], "a string, b string, c string, d string")
    assert rule_insight.failing_sets(clean, rules).count() == 0


def test_unchanged_rules_change_no_flag(spark, data_root):
    folder = f"{data_root}/sf0.001"
    same = rule_insight.rule_change_preview(spark, folder, spark.read.parquet(f"{folder}/quality_rules.parquet"))
    assert same.where("old_flag <> new_flag").count() == 0
    relaxed = rule_insight.rule_change_preview(spark, folder)
    total = F.sum("rows")
    assert relaxed.agg(total).first() == same.agg(total).first()


def test_rows_of_other_accounts_are_left_out_first(spark):
    silver = spark.createDataFrame([(f"t{i}", f"A{i % 50}" if i % 20 else None) for i in range(200)],
                                   "transaction_id string, account_id string")
    orphans = silver.where("account_id is null or account_id in ('A3', 'A7')")
    kept = history.on_orphaned_accounts(silver, orphans)
    assert orphans.exceptAll(kept).count() == 0 and kept.count() < 50


def test_days_are_sent_to_the_rows(spark):
    made = spark.createDataFrame([(DAY,), (None,)], "transaction_date date").rdd
    days = spark.createDataFrame(made, "transaction_date date")
    joined = history._same_days(days, days.distinct(), "left_semi")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString() and joined.count() == 2


def test_streamed_rows_are_deduplicated_without_their_text(spark, data_root, monkeypatch):
    seen = []
    monkeypatch.setattr(masterdata, "first_deliveries", lambda events: seen.append(events.columns) or first_deliveries(events))
    masterdata.upsert_fact_transactions(spark, f"{data_root}/sf0.001")
    assert seen and "line" not in seen[0]


def test_tables_are_stored_with_zstd(spark, tmp_path):
    overwrite_table(spark.range(3), str(tmp_path / "t"))
    assert all(".zstd." in path.name for path in (tmp_path / "t").glob("*.parquet"))


def test_streamed_rows_are_stored_before_the_merge(spark, data_root):
    stood = history.fact_as_things_stood(spark, f"{data_root}/sf0.001")
    assert "from_json(" not in stood._jdf.queryExecution().analyzed().toString()
