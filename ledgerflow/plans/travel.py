"""Accounts used in person at two places too far apart for the time between."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.plans.context import load_batch
from ledgerflow.plans.layers import Batch, StoredLayers

EARTH_RADIUS_KM = 6371
IN_PERSON = ("POS", "ATM")
COORDINATES = r"^([+-]?[0-9]+(?:\.[0-9]+)?),([+-]?[0-9]+(?:\.[0-9]+)?)$"


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two structs with ``lat`` and ``lon`` in degrees."""
    lat_a, lat_b = F.radians(a["lat"]), F.radians(b["lat"])
    half = (F.pow(F.sin((lat_b - lat_a) / 2), 2)
            + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(F.radians(b["lon"] - a["lon"]) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def impossible_travel(spark: SparkSession, input_dir: str, tables: Batch | StoredLayers | None = None,
                      max_kmh: float = 900, min_km: float = 100) -> DataFrame:
    """Accounts with card use in two places that nobody can travel between in
    time, a sign of a cloned card."""
    silver = (tables or load_batch(spark, input_dir, with_customers=False)).silver_transactions
    return impossible_pairs(silver.where(F.col("dq_flag").isNull()), max_kmh, min_km)


def impossible_pairs(transactions: DataFrame, max_kmh: float, min_km: float) -> DataFrame:
    """Per account, the pairs of consecutive in-person uses that need a speed
    above ``max_kmh`` over more than ``min_km``. Uses without a time or with
    coordinates that are not two decimals in range are ignored.

    Uses are paired within each day first, so a busy account is spread over many
    tasks. One row per account and day then pairs a day's first use with the last
    use before it."""
    lat, lon = (F.regexp_extract("coordinates", COORDINATES, i).try_cast("double") for i in (1, 2))
    uses = (transactions.where(F.col("channel").isin(*IN_PERSON) & F.col("transaction_timestamp").isNotNull()
                               & F.col("coordinates").rlike(COORDINATES))
            .select("account_id", F.to_date("transaction_timestamp").alias("day"),
                    F.struct(F.col("transaction_timestamp").alias("ts"), F.col("transaction_id").alias("id"),
                             lat.alias("lat"), lon.alias("lon")).alias("use"))
            .where("abs(use.lat) <= 90 and abs(use.lon) <= 180"))

    def judged(pairs: DataFrame) -> DataFrame:
        """``km`` of each pair that is impossible, else NULL."""
        km = distance_km(F.col("before"), F.col("use"))
        hours = (F.unix_micros("use.ts") - F.unix_micros("before.ts")) / 3.6e9
        return pairs.withColumn("km", F.when((km > min_km) & (km > max_kmh * hours), km))

    def totals(*more: Column) -> list[Column]:
        return [F.count("before").alias("pairs"), F.count("km").alias("impossible"),
                F.min(F.when(F.col("km").isNotNull(), F.col("use.ts"))).alias("first_ts"),
                F.max("km").alias("max_km"), *more]

    in_day = Window.partitionBy("account_id", "day").orderBy("use")
    days = (judged(uses.withColumn("before", F.lag("use").over(in_day)))
            .groupBy("account_id", "day").agg(*totals(F.min("use").alias("use"), F.max("use").alias("last"))))
    across = Window.partitionBy("account_id").orderBy("day")
    joined = judged(days.withColumnRenamed("max_km", "day_km").withColumn("before", F.lag("last").over(across)))
    late = F.col("km").isNotNull()
    return (joined.groupBy("account_id").agg(
        (F.sum("pairs") + F.count("before")).alias("pairs"),
        (F.sum("impossible") + F.count("km")).alias("impossible"),
        F.min(F.least("first_ts", F.when(late, F.col("use.ts")))).alias("first_ts"),
        F.max(F.greatest("day_km", "km")).alias("max_km")).where("impossible > 0"))
