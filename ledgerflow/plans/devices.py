"""Devices shared across customers and the customer groups they connect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.graph import connected_components
from ledgerflow.plans.context import load_batch


def device_use(spark: SparkSession, input_dir: str) -> DataFrame:
    """Silver rows (any flag) per (device, owning customer, account), for rows
    whose account is in the account dimension with a customer. Collapsed
    map-side, so a terminal used millions of times becomes a few rows."""
    e = load_batch(spark, input_dir, with_customers=False).enriched
    return (e.where(F.col("device_id").isNotNull() & F.col("account_sk").isNotNull()
                    & F.col("customer_id").isNotNull())
            .groupBy("device_id", "customer_id", "account_id")
            .agg(F.count(F.lit(1)).alias("n")))


def _shared(use: DataFrame) -> DataFrame:
    return (use.groupBy("device_id").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum("n").alias("transactions"))
        .where(F.col("customers") >= 2))


def device_sharing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Devices used on accounts of two or more customers."""
    return _shared(device_use(spark, input_dir)).select(
        "device_id", "customers", "accounts", F.col("transactions").cast("long"))


def device_linked_customer_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customers connected through shared devices, directly or by chains.
    One row per customer in a group of two or more; the group is named by its
    smallest customer_id."""
    use = device_use(spark, input_dir).select("customer_id", "device_id").distinct()
    shared = use.groupBy("device_id").agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("b")).where("a < b")
    # Read once for the groups and once for their devices.
    edges = use.join(shared, "device_id", "left_semi").checkpoint()
    labels = connected_components(edges, "customer_id", "device_id")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    devices = (edges.join(labels, "customer_id").select("label", "device_id").distinct()
               .groupBy("label").agg(F.count(F.lit(1)).alias("devices")))
    return (labels.join(sizes, "label").join(devices, "label", "left")
            .where(F.col("group_size") >= 2)
            .select("customer_id", F.col("label").alias("group_id"), "group_size",
                    F.coalesce("devices", F.lit(0)).cast("long").alias("devices")))
