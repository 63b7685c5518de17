"""Period profiles against exact answers over the same transactions."""

import pathlib

from pyspark.sql import functions as F

from ledgerflow.plans import profile
from ledgerflow.plans.context import load_batch


def test_merged_days_stay_within_the_stated_error(spark, data_root, tmp_path):
    silver = load_batch(spark, f"{data_root}/sf0.01", with_customers=False).silver_transactions.cache()
    folder = str(tmp_path / "days")
    profile.store_summaries(profile.daily_summaries(silver), folder)
    for first, last in (("2025-03-01", "2025-05-31"), ("2025-07-07", "2025-07-07"), ("2024-01-01", "2026-12-31")):
        rows = silver.where(F.col("transaction_date").between(first, last)).toPandas()
        amounts = rows.amount.dropna().astype(float)
        for got in profile.period_profile(spark, folder, first, last).collect():
            own = rows[got.field]
            assert (got["rows"], got.nulls) == (len(rows), own.isna().sum())
            assert abs(got.distinct_values - own.nunique()) <= 0.05 * own.nunique()
            if got.field == "amount":
                assert (amounts < got.p50).mean() - 0.01 <= 0.5 <= (amounts <= got.p50).mean() + 0.01
                assert (amounts < got.p95).mean() - 0.01 <= 0.95 <= (amounts <= got.p95).mean() + 0.01
            else:
                assert got.p50 is None and got.p95 is None
    silver.unpersist()


def test_a_new_day_leaves_the_others_and_an_empty_period_has_all_fields(spark, data_root, tmp_path):
    silver = load_batch(spark, f"{data_root}/sf0.001", with_customers=False).silver_transactions
    day = lambda text: profile.daily_summaries(silver.where(F.col("transaction_date") == text))
    profile.store_summaries(day("2025-03-01"), str(tmp_path))
    files = {path: path.stat().st_mtime_ns for path in pathlib.Path(tmp_path).rglob("*.parquet")}
    profile.store_summaries(day("2025-03-02"), str(tmp_path))
    assert files and all(path.stat().st_mtime_ns == time for path, time in files.items())
    empty = profile.period_profile(spark, str(tmp_path), "2020-01-01", "2020-12-31").collect()
    assert sorted(row.field for row in empty) == sorted(profile.PROFILED)
    assert {tuple(row[1:]) for row in empty} == {(0, 0, 0, None, None)}
