"""The nightly reports, written from the stored layers of the daily batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans import reports
from ledgerflow.plans.batch_jobs import daily_batch_run
from ledgerflow.plans.layers import StoredLayers, stored_layers
from ledgerflow.plans.storage import output_root, store

# Each report with the column that its control total sums.
PACK = {
    "monthly_spend_by_category": (reports.monthly_spend_by_category, "spend"),
    "customer_360": (reports.customer_360, "clean_spend"),
    "account_net_flows": (reports.account_net_flows, "net_flow"),
    "daily_net_flow": (reports.daily_net_flow, "day_net"),
    "non_balance_movements": (reports.non_balance_movements, "fee_amount"),
}


def read_layers(spark: SparkSession, folder: str) -> StoredLayers:
    """The Silver and Gold tables that a finished daily batch left in ``folder``."""
    return stored_layers(*(spark.read.parquet(f"{folder}/{table}")
                           for table in ("silver/transactions", "gold/dim_accounts", "gold/dim_customers")))


def nightly_report_pack(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the daily batch, write the standard reports from its stored tables, and
    return each report's row count and control total. Reruns replace the reports."""
    root = output_root(spark, output_dir, "nightly")
    daily_batch_run(spark, input_dir, root)
    tables = read_layers(spark, root)
    checks = []
    for name, (report, measure) in PACK.items():
        stored = store(report(spark, input_dir, tables), f"{root}/reports/{name}")
        total = F.coalesce(F.sum(F.col(measure).cast("decimal(28,2)")), F.lit(0)).cast("decimal(38,2)")
        checks.append(stored.agg(F.count("*").alias("rows"), total.alias("total"))
                      .select(F.lit(name).alias("report"), "rows", "total"))
    result = checks[0]
    for check in checks[1:]:
        result = result.unionByName(check)
    return result
