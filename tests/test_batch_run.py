"""The whole daily batch over the sf0.01 extracts."""

import pytest

from ledgerflow.plans import batch_jobs
from ledgerflow.session import fresh_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_replaces_every_table(spark, data_root):
    path = f"{data_root}/sf0.01"
    out = fresh_dir(spark, "daily-test")
    first = _rows(batch_jobs.daily_batch_run(spark, path, out))
    fact_rows = spark.read.parquet(f"{out}/gold/fact_transactions").count()
    second = _rows(batch_jobs.daily_batch_run(spark, path, out))
    assert first == second == _rows(batch_jobs.gold_flag_summary(spark, path))
    assert spark.read.parquet(f"{out}/gold/fact_transactions").count() == fact_rows
    silver = spark.read.parquet(f"{out}/silver/transactions").count()
    orphans = spark.read.parquet(f"{out}/gold/orphan_transactions").count()
    assert silver == fact_rows + orphans
    report = spark.read.json(f"{out}/dq_report")
    assert report.count() == spark.read.parquet(f"{path}/quality_rules.parquet").count()


def test_layer_counts_add_up(spark, data_root):
    counts = {(r["layer"], r["table_name"]): r["rows"]
              for r in batch_jobs.layer_row_counts(spark, f"{data_root}/sf0.01").collect()}
    assert len(counts) == 10
    assert counts[("silver", "transactions")] == (
        counts[("gold", "fact_transactions")] + counts[("gold", "orphan_transactions")])
    assert counts[("bronze", "accounts")] == counts[("silver", "accounts")]
    dups = batch_jobs.duplicate_transactions(spark, f"{data_root}/sf0.01").count()
    assert counts[("bronze", "transactions")] == counts[("silver", "transactions")] + dups


def test_run_stops_on_an_incomplete_rule(spark, data_root):
    checks = {r["rule_id"]: r["valid"]
              for r in batch_jobs.rule_config_check(spark, f"{data_root}/odd").collect()}
    assert not all(checks.values())
    with pytest.raises(ValueError, match="invalid quality rules"):
        batch_jobs.daily_batch_run(spark, f"{data_root}/odd")


def test_rules_run_once_for_all_tables(spark, data_root):
    """Silver takes its flags from the stored checked rows."""
    out = fresh_dir(spark, "daily-test")
    batch_jobs.daily_batch_run(spark, f"{data_root}/sf0.001", out)
    flags = lambda table: _rows(spark.read.parquet(f"{out}/{table}").groupBy("dq_flag").count().na.fill("CLEAN"))
    assert flags("work/checked_transactions") == flags("silver/transactions")
