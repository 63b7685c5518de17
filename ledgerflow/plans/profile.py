"""Profiles of the transaction fields over any period, from stored daily summaries.

A day's summary holds counts and two kinds of sketch per field. Sketches of
several days merge into one of the whole period with the same error, so a profile
of a year reads 365 small rows per field and no transaction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.context import date_literal, load_batch
from ledgerflow.plans.storage import output_root

DAY = "transaction_date"
PROFILED = ["account_id", "transaction_type", "merchant_category", "merchant_subcategory", "amount", "channel", "province",
            "city", "device_id", "session_id"]
SUMMARY = (f"field string, rows long, nulls long, distinct_sketch binary, value_sketch binary, {DAY} date")
# Standard errors: 0.8 % of the distinct count, and under 0.4 % of the rank of a quantile.
DISTINCT_SIZE, QUANTILE_SIZE = 14, 800


def daily_summaries(silver: DataFrame) -> DataFrame:
    """One row per day and field. All fields are summed up in one pass, combined
    within each task before the shuffle; rows without a date belong to no period."""
    sums = [F.count(F.lit(1)).alias("rows"),
            F.kll_sketch_agg_double(F.col("amount").cast("double"), F.lit(QUANTILE_SIZE)).alias("amounts")]
    for field in PROFILED:
        sums += [F.count_if(F.col(field).isNull()).alias(f"{field}_nulls"),
                 F.hll_sketch_agg(F.col(field).cast("string"), F.lit(DISTINCT_SIZE)).alias(f"{field}_distinct")]
    wide = silver.where(F.col(DAY).isNotNull()).groupBy(DAY).agg(*sums)
    none = F.lit(None).cast("binary")
    return wide.select(DAY, "rows", F.inline(F.array(*[F.struct(
        F.lit(field).alias("field"), F.col(f"{field}_nulls").alias("nulls"), F.col(f"{field}_distinct").alias("distinct_sketch"),
        (F.col("amounts") if field == "amount" else none).alias("value_sketch")) for field in PROFILED])))


def store_summaries(summaries: DataFrame, folder: str) -> None:
    """Add days to the stored summaries, or replace them; other days stay untouched."""
    (summaries.repartition(DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY)
     .parquet(folder))


def period_profile(spark: SparkSession, folder: str, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    """One row per field for the days from ``first_day`` to ``last_day``: exact
    counts of rows and NULLs, the estimated number of distinct values, and for the
    amount its estimated median and 95th percentile."""
    days = spark.read.schema(SUMMARY).parquet(folder).where(F.col(DAY).between(date_literal(first_day), date_literal(last_day)))
    merged = days.groupBy("field").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("distinct_values"),
        F.kll_merge_agg_double("value_sketch").alias("values"))
    fields = spark.createDataFrame([(field,) for field in PROFILED], "field string")
    has_values = (F.col("field") == "amount") & (F.col("rows") > F.col("nulls"))
    quantile = lambda share, name: F.when(has_values, F.kll_sketch_get_quantile_double("values", F.lit(share))).alias(name)
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return fields.join(merged, "field", "left").select(
        "field", count("rows"), count("nulls"), count("distinct_values"), quantile(0.5, "p50"), quantile(0.95, "p95"))


def period_quality_profile(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                           first_day: dt.date | str = "2025-03-01", last_day: dt.date | str = "2025-05-31") -> DataFrame:
    """Store a summary of every day of the Silver transactions, and profile a period
    from the summaries."""
    folder = f"{output_root(spark, output_dir, 'profile')}/daily_summaries"
    store_summaries(daily_summaries(load_batch(spark, input_dir, with_customers=False).silver_transactions), folder)
    return period_profile(spark, folder, first_day, last_day)
