"""Analytical reports over the Silver and Gold tables.

Every report works at the grain it needs as early as possible: fact rows are
aggregated per account or customer (map-side combined, so a hot account costs
no more than a cold one) before any dimension is joined, and dimension joins
are between tables of dimension size.

Given ``tables``, a report reads those stored layers; otherwise it builds what it
needs from the raw extracts in ``input_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.plans.context import DEFAULT_AS_OF, date_literal, load_batch
from ledgerflow.plans.layers import CLEAN, Batch, StoredLayers
from ledgerflow.schemas import MONEY_SUM

Tables = Batch | StoredLayers
DEBIT, CREDIT, FEE, REVERSAL = "DEBIT", "CREDIT", "FEE", "REVERSAL"


def _sum_money(c: Column, zero: bool = True) -> Column:
    s = F.sum(c).cast(MONEY_SUM)
    return F.coalesce(s, F.lit(0).cast(MONEY_SUM)) if zero else s


def _fact(b: Tables) -> DataFrame:
    """Fact rows with their natural keys (account_id and the account's
    customer_id come from the same lookup that produced the surrogate keys)."""
    return b.enriched.where(F.col("customer_sk").isNotNull())


def _clean(b: Tables, *types: str) -> DataFrame:
    df = _fact(b).where(F.col("dq_flag").isNull())
    return df.where(F.col("transaction_type").isin(list(types))) if types else df


def _is(t: str) -> Column:
    return F.col("transaction_type") == F.lit(t)


def _share(df: DataFrame, part: str, *group: str) -> DataFrame:
    """``share`` = part over the group's total, on an aggregated result."""
    return df.withColumn("share", F.col(part) / F.sum(part).over(Window.partitionBy(*group)))


# ------------------------------------------------------------ account flows

def account_net_flows(spark: SparkSession, input_dir: str, tables: Tables | None = None) -> DataFrame:
    """Per account, clean debits and credits netted, with the latest time."""
    df = _clean(tables or load_batch(spark, input_dir))
    return (
        df.groupBy("account_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(_is(DEBIT)).alias("debits"),
            F.count_if(_is(CREDIT)).alias("credits"),
            _sum_money(F.when(_is(DEBIT), F.col("amount"))).alias("debit_amount"),
            _sum_money(F.when(_is(CREDIT), F.col("amount"))).alias("credit_amount"),
            F.max("transaction_timestamp").alias("last_transaction_timestamp"),
        )
        .withColumn("net_flow", (F.col("credit_amount") - F.col("debit_amount")).cast(MONEY_SUM))
        .select("account_id", "rows", "debits", "credits", "debit_amount",
                "credit_amount", "net_flow", "last_transaction_timestamp")
    )


def daily_net_flow(spark: SparkSession, input_dir: str, tables: Tables | None = None) -> DataFrame:
    """Per account and day, clean credits minus debits and the running total.
    The running window runs over the per-day aggregate, one row per day."""
    df = _clean(tables or load_batch(spark, input_dir), DEBIT, CREDIT)
    daily = df.groupBy("account_id", "transaction_date").agg(
        _sum_money(F.when(_is(CREDIT), F.col("amount")).otherwise(-F.col("amount")))
        .alias("day_net"))
    w = (Window.partitionBy("account_id").orderBy("transaction_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_net", F.sum("day_net").over(w).cast(MONEY_SUM))


def non_balance_movements(spark: SparkSession, input_dir: str, tables: Tables | None = None) -> DataFrame:
    """Per account, clean fees and reversals, which live balances ignore."""
    df = _clean(tables or load_batch(spark, input_dir), FEE, REVERSAL)
    return df.groupBy("account_id").agg(
        F.count_if(_is(FEE)).alias("fees"),
        _sum_money(F.when(_is(FEE), F.col("amount"))).alias("fee_amount"),
        F.count_if(_is(REVERSAL)).alias("reversals"),
        _sum_money(F.when(_is(REVERSAL), F.col("amount"))).alias("reversal_amount"),
    )


def top_accounts_by_volume(spark: SparkSession, input_dir: str, tables: Tables | None = None,
                           k: int = 20) -> DataFrame:
    """The k accounts with the most fact rows. The top-k is taken per partition
    and merged (no global sort); the total is a scalar subquery."""
    fact = _fact(tables or load_batch(spark, input_dir))
    per_account = fact.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("rows"),
        _sum_money(F.col("amount"), zero=False).alias("amount"),
    )
    total = fact.agg(F.count(F.lit(1))).scalar()
    top = per_account.orderBy(F.desc("rows"), F.asc("account_id")).limit(k)
    w = Window.orderBy(F.desc("rows"), F.asc("account_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "account_id", "rows", (F.col("rows") / total).alias("share"),
        F.coalesce("amount", F.lit(0).cast(MONEY_SUM)).alias("amount"),
    )


def velocity_alerts(spark: SparkSession, input_dir: str, tables: Tables | None = None, n: int = 5,
                    window_seconds: int = 600, bucket_seconds: int = 3600) -> DataFrame:
    """Accounts with at least ``n`` clean debits within ``window_seconds``.

    For each debit at time t the account's debits in [t, t + window] are
    counted. Rows are split into (account, time bucket) groups so a busy
    account is spread over many tasks; each bucket also receives copies of the
    next bucket's first ``window_seconds`` of rows so windows crossing a bucket
    edge are counted exactly.
    """
    if bucket_seconds < window_seconds:
        raise ValueError("bucket_seconds must be at least window_seconds")
    df = _clean(tables or load_batch(spark, input_dir), DEBIT).where(
        F.col("transaction_timestamp").isNotNull())
    base = df.select("account_id", F.col("transaction_timestamp").alias("ts"),
                     F.unix_seconds("transaction_timestamp").alias("t"))
    counted = count_in_windows(base, window_seconds, bucket_seconds)
    hit = F.col("in_window") >= n
    return (
        counted.groupBy("account_id").agg(
            F.max("in_window").alias("max_in_window"),
            F.min(F.when(hit, F.col("ts"))).alias("first_burst_start"),
            F.count_if(hit).alias("bursts"),
        ).where(F.col("max_in_window") >= n)
    )


def count_in_windows(rows: DataFrame, window_seconds: int, bucket_seconds: int) -> DataFrame:
    """For each row (account_id, ts, t = epoch seconds): ``in_window``, the
    account's rows with t in [t, t + window_seconds].

    Rows are grouped by (account, time bucket), so one busy account is spread
    over many tasks; each bucket also receives copies of the next bucket's first
    ``window_seconds`` of rows, so windows crossing a bucket edge count exactly.
    """
    if bucket_seconds < window_seconds:
        raise ValueError("bucket_seconds must be at least window_seconds")
    own = F.floor(F.col("t") / bucket_seconds)
    early = F.col("t") - own * bucket_seconds < window_seconds
    copies = F.array(F.struct(own.alias("bucket"), F.lit(True).alias("anchor")),
                     F.when(early, F.struct((own - 1).alias("bucket"), F.lit(False).alias("anchor"))))
    spread = (rows.withColumn("copy", F.explode(copies)).where("copy is not null")
              .select(*rows.columns, "copy.bucket", "copy.anchor"))
    w = (Window.partitionBy("account_id", "bucket").orderBy("t")
         .rangeBetween(0, window_seconds))
    return (spread.withColumn("in_window", F.count(F.lit(1)).over(w))
            .where("anchor").drop("anchor", "bucket"))


def amount_outliers(spark: SparkSession, input_dir: str, tables: Tables | None = None,
                    min_rows: int = 10,
                    z_min: float = 4.0) -> DataFrame:
    """Clean debits at least ``z_min`` sample deviations above their account's
    mean. Statistics are aggregated per account, then joined back."""
    df = _clean(tables or load_batch(spark, input_dir), DEBIT).select(
        "transaction_id", "account_id", "amount")
    stats = (df.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("amount").cast("double")).alias("account_mean"),
        F.stddev_samp(F.col("amount").cast("double")).alias("sd"))
        .where((F.col("n") >= min_rows) & (F.col("sd") > 0)))
    z = (F.col("amount").cast("double") - F.col("account_mean")) / F.col("sd")
    return (df.join(stats, "account_id")
            .select("transaction_id", "account_id", "amount", "account_mean", z.alias("z"))
            .where(F.col("z") >= z_min))


# ------------------------------------------------------------ categories

def monthly_spend_by_category(spark: SparkSession, input_dir: str, tables: Tables | None = None) -> DataFrame:
    """Clean debit spending per calendar month and merchant category."""
    df = _clean(tables or load_batch(spark, input_dir), DEBIT)
    return (
        df.groupBy(F.trunc("transaction_date", "month").alias("month"), "merchant_category")
        .agg(F.count(F.lit(1)).alias("debits"),
             _sum_money(F.col("amount")).alias("spend"),
             F.count_distinct("account_sk").alias("accounts"))
        .withColumn("avg_debit", F.col("spend").cast("double") / F.col("debits"))
    )


def channel_mix_by_province(spark: SparkSession, input_dir: str, tables: Tables | None = None) -> DataFrame:
    """Share of fact rows per channel within each transaction province."""
    df = _fact(tables or load_batch(spark, input_dir))
    counted = df.groupBy("province", "channel").agg(F.count(F.lit(1)).alias("rows"))
    return _share(counted, "rows", "province")


def fee_income_by_tier(spark: SparkSession, input_dir: str, tables: Tables | None = None) -> DataFrame:
    """Monthly clean fee income per product tier."""
    b = tables or load_batch(spark, input_dir)
    per_account = (_clean(b, FEE)
                   .groupBy("account_sk", F.trunc("transaction_date", "month").alias("month"))
                   .agg(F.count(F.lit(1)).alias("fees"), F.sum("amount").alias("income")))
    tiers = b.dim_accounts.select("account_sk", "product_tier")
    return (per_account.join(tiers, "account_sk", "left")
            .groupBy("month", "product_tier")
            .agg(F.sum("fees").alias("fees"),
                 _sum_money(F.col("income")).alias("fee_income"),
                 F.count_distinct("account_sk").alias("accounts")))


def approx_amount_quantiles_by_category(spark: SparkSession, input_dir: str, tables: Tables | None = None,
                                        accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile clean debit per category,
    from mergeable quantile sketches (rank error about 1/accuracy)."""
    df = _clean(tables or load_batch(spark, input_dir), DEBIT)
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (df.groupBy("merchant_category")
            .agg(F.count(F.lit(1)).alias("debits"), q.alias("q"))
            .select("merchant_category", "debits", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def merchant_category_drift(spark: SparkSession, input_dir: str, tables: Tables | None = None) -> DataFrame:
    """Month-over-month change in clean debits per merchant category, to spot
    merchants that were given another category."""
    df = _clean(tables or load_batch(spark, input_dir), DEBIT)
    return month_over_month(
        df.groupBy(F.trunc("transaction_date", "month").alias("month"), "merchant_category")
        .agg(F.count(F.lit(1)).alias("debits"), _sum_money(F.col("amount")).alias("spend")))


def month_over_month(monthly: DataFrame) -> DataFrame:
    """Each category's ``debits`` and ``spend`` against the calendar month before.
    ``monthly`` has one row per month and category. A category with rows in only
    one of the two months has a row as well; growth from nothing is NULL. Rows
    without a month are left out."""
    none, no_money = F.lit(0).cast("long"), F.lit(0).cast(MONEY_SUM)
    sides = F.array(
        F.struct(F.col("month"), F.col("debits"), F.col("spend"), none.alias("debits_before"),
                 no_money.alias("spend_before")),
        F.struct(F.add_months("month", 1).alias("month"), none.alias("debits"), no_money.alias("spend"),
                 F.col("debits").alias("debits_before"), F.col("spend").alias("spend_before")))
    sums = ["debits", "spend", "debits_before", "spend_before"]
    whole = Window.partitionBy()
    both = (monthly.where("month is not null").select("merchant_category", F.explode(sides).alias("s"))
            .groupBy("s.month", "merchant_category").agg(*[F.sum(f"s.{c}").alias(c) for c in sums])
            .withColumn("earliest", F.min("month").over(whole))
            .withColumn("latest", F.max(F.when(F.col("debits") > 0, F.col("month"))).over(whole))
            .where("month > earliest and month <= latest"))

    def growth(c: str) -> Column:
        before = F.col(f"{c}_before").cast("double")
        return F.when(before != 0, F.col(f"{c}_change").cast("double") / before)

    return (both.withColumn("debits_change", F.col("debits") - F.col("debits_before"))
            .withColumn("spend_change", (F.col("spend") - F.col("spend_before")).cast(MONEY_SUM))
            .select("month", "merchant_category", "debits", "debits_change",
                    growth("debits").alias("debits_growth"), F.col("spend").cast(MONEY_SUM).alias("spend"),
                    "spend_change", growth("spend").alias("spend_growth")))


# ------------------------------------------------------------ customers

def _per_customer(b: Tables) -> DataFrame:
    """Fact activity aggregated per customer_sk."""
    clean = F.col("dq_flag").isNull()
    return _fact(b).groupBy("customer_sk").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(~clean).alias("flagged"),
        _sum_money(F.when(clean & _is(DEBIT), F.col("amount"))).alias("clean_spend"),
        _sum_money(F.when(clean & _is(CREDIT), F.col("amount"))).alias("clean_credit"),
        F.max("transaction_timestamp").alias("last_transaction_timestamp"),
    )


def customer_360(spark: SparkSession, input_dir: str, tables: Tables | None = None) -> DataFrame:
    """One row per customer: accounts held, opening balances, activity, flags."""
    b = tables or load_batch(spark, input_dir)
    accounts = b.dim_accounts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("current_balance").cast(MONEY_SUM).alias("total_balance"))
    activity = _per_customer(b)
    return (
        b.dim_customers.select("customer_id", "customer_sk", "segment", "age_band")
        .join(accounts, "customer_id", "left")
        .join(activity, "customer_sk", "left")
        .select("customer_id", "segment", "age_band",
                F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
                "total_balance",
                F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
                F.coalesce("flagged", F.lit(0)).cast("long").alias("flagged"),
                F.coalesce("clean_spend", F.lit(0).cast(MONEY_SUM)).alias("clean_spend"),
                "last_transaction_timestamp")
    )


def spend_by_segment_age_band(spark: SparkSession, input_dir: str, tables: Tables | None = None,
                              as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Clean debit spending per customer segment and age band."""
    b = tables or load_batch(spark, input_dir, as_of=as_of)
    per_customer = _clean(b, DEBIT).groupBy("customer_sk").agg(
        F.count(F.lit(1)).alias("debits"), F.sum("amount").alias("spend"))
    return (per_customer.join(b.dim_customers.select("customer_sk", "segment", "age_band"),
                              "customer_sk")
            .groupBy("segment", "age_band")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("debits").alias("debits"),
                 _sum_money(F.col("spend")).alias("spend"))
            .withColumn("spend_per_customer",
                        F.col("spend").cast("double") / F.col("customers")))


def kyc_exposure(spark: SparkSession, input_dir: str, tables: Tables | None = None) -> DataFrame:
    """Transacting customers whose identity check is not VERIFIED."""
    b = tables or load_batch(spark, input_dir)
    unverified = b.dim_customers.where(
        F.coalesce(F.col("kyc_status") != F.lit("VERIFIED"), F.lit(True)))
    return (unverified.select("customer_sk", "customer_id", "kyc_status")
            .join(_per_customer(b), "customer_sk")
            .select("customer_id", "kyc_status", "transactions",
                    F.col("clean_spend").alias("debit_amount"),
                    F.col("clean_credit").alias("credit_amount")))


def high_risk_activity(spark: SparkSession, input_dir: str, tables: Tables | None = None,
                       min_risk: int = 8) -> DataFrame:
    """Clean activity of customers whose risk score is at least ``min_risk``."""
    b = tables or load_batch(spark, input_dir)
    activity = _clean(b).groupBy("customer_sk").agg(
        F.count(F.lit(1)).alias("transactions"),
        _sum_money(F.when(_is(DEBIT), F.col("amount"))).alias("debit_amount"),
        F.count_distinct("channel").alias("channels"),
        F.count_distinct("province").alias("provinces"))
    risky = b.dim_customers.where(F.col("risk_score") >= min_risk)
    return (risky.select("customer_sk", "customer_id", "risk_score")
            .join(activity, "customer_sk")
            .select("customer_id", "risk_score", "transactions", "debit_amount",
                    "channels", "provinces"))


def _place(c: Column) -> Column:
    """Province text compared without surrounding blanks or case."""
    return F.lower(F.trim(c))


def out_of_province_spend(spark: SparkSession, input_dir: str, tables: Tables | None = None) -> DataFrame:
    """Per customer, the share of clean debits made outside the home province.
    Debits are first aggregated per (customer, province), then compared."""
    b = tables or load_batch(spark, input_dir)
    per_place = (_clean(b, DEBIT).where(F.col("province").isNotNull())
                 .groupBy("customer_sk", _place(F.col("province")).alias("place"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("spend")))
    homes = b.dim_customers.where(F.col("province").isNotNull()).select(
        "customer_sk", "customer_id", F.col("province").alias("home_province"))
    away = F.col("place") != _place(F.col("home_province"))
    return (per_place.join(homes, "customer_sk")
            .groupBy("customer_id", "home_province")
            .agg(F.sum("n").alias("debits"),
                 F.sum(F.when(away, F.col("n")).otherwise(0)).alias("away"),
                 _sum_money(F.when(away, F.col("spend"))).alias("away_spend"))
            .select("customer_id", "home_province", "debits", "away",
                    (F.col("away") / F.col("debits")).alias("away_share"), "away_spend"))


# ------------------------------------------------------------ accounts

def credit_utilisation(spark: SparkSession, input_dir: str, tables: Tables | None = None) -> DataFrame:
    """How much of each credit account's limit is drawn (balances owed are
    stored negative)."""
    d = (tables or load_batch(spark, input_dir)).dim_accounts
    bal = F.col("current_balance")
    owed = F.when(bal < 0, -bal).when(bal.isNotNull(), F.lit(0)).cast("decimal(18,2)")
    return (d.where((F.col("account_type") == "CREDIT") & (F.col("credit_limit") > 0))
            .select("account_id", "credit_limit", owed.alias("owed"))
            .withColumn("utilisation", F.col("owed").cast("double")
                        / F.col("credit_limit").cast("double"))
            .withColumn("over_limit", F.col("owed") > F.col("credit_limit")))


def dormant_accounts(spark: SparkSession, input_dir: str, tables: Tables | None = None,
                     as_of: dt.date | str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """ACTIVE accounts without any fact transaction in the ``days`` before
    ``as_of``."""
    b = tables or load_batch(spark, input_dir)
    day = date_literal(as_of)
    d = F.col("transaction_date")
    activity = _fact(b).groupBy("account_sk").agg(
        F.max(F.when(d < day, d)).alias("last_transaction_date"),
        F.count_if((d >= F.date_sub(day, days)) & (d < day)).alias("recent"))
    return (b.dim_accounts.where(F.col("account_status") == "ACTIVE")
            .join(activity, "account_sk", "left")
            .where(F.coalesce(F.col("recent"), F.lit(0)) == 0)
            .select("account_id", "account_type", "last_transaction_date",
                    F.datediff(day, "last_transaction_date").cast("int").alias("days_idle")))


def account_opening_cohorts(spark: SparkSession, input_dir: str, tables: Tables | None = None) -> DataFrame:
    """Accounts per opening month and type, and how many transacted."""
    b = tables or load_batch(spark, input_dir)
    active = _fact(b).select("account_sk").distinct().withColumn("active", F.lit(1))
    return (b.dim_accounts.join(active, "account_sk", "left")
            .groupBy(F.trunc("open_date", "month").alias("open_month"), "account_type")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.count("active").alias("active"))
            .withColumn("active_share", F.col("active") / F.col("accounts")))


# ------------------------------------------------------------ Silver views

def daily_flag_rates(spark: SparkSession, input_dir: str, tables: Tables | None = None) -> DataFrame:
    """Per transaction date, Silver rows per flag and their share of the day."""
    s = (tables or load_batch(spark, input_dir, with_customers=False)).silver_transactions
    counted = s.groupBy("transaction_date",
                        F.coalesce("dq_flag", F.lit(CLEAN)).alias("dq_flag")).agg(
        F.count(F.lit(1)).alias("rows"))
    return _share(counted, "rows", "transaction_date")


def session_summaries(spark: SparkSession, input_dir: str, tables: Tables | None = None) -> DataFrame:
    """Per digital session: transactions, accounts, time span and debit value."""
    s = (tables or load_batch(spark, input_dir, with_customers=False)).silver_transactions
    return (s.where(F.col("session_id").isNotNull())
            .groupBy("session_id").agg(
                F.count(F.lit(1)).alias("transactions"),
                F.count_distinct("account_id").alias("accounts"),
                F.min("transaction_timestamp").alias("first_ts"),
                F.max("transaction_timestamp").alias("last_ts"),
                _sum_money(F.when(_is(DEBIT), F.col("amount"))).alias("debit_amount"))
            .withColumn("span_seconds", F.timestamp_diff("SECOND", "first_ts", "last_ts"))
            .select("session_id", "transactions", "accounts", "first_ts", "last_ts",
                    "span_seconds", "debit_amount"))


def approx_daily_active_accounts(spark: SparkSession, input_dir: str, tables: Tables | None = None,
                                 rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts per day (HyperLogLog++ sketches, merged
    map-side), with the exact row count."""
    s = (tables or load_batch(spark, input_dir, with_customers=False)).silver_transactions
    return (s.where(F.col("transaction_date").isNotNull() & F.col("account_id").isNotNull())
            .groupBy("transaction_date").agg(
                F.approx_count_distinct("account_id", rsd).alias("active_accounts"),
                F.count(F.lit(1)).alias("transactions")))


def approx_distinct_devices_per_account(spark: SparkSession, input_dir: str, tables: Tables | None = None,
                                        rsd: float = 0.02) -> DataFrame:
    """Approximate distinct devices per account, with the exact row count."""
    s = (tables or load_batch(spark, input_dir, with_customers=False)).silver_transactions
    return (s.where(F.col("account_id").isNotNull())
            .groupBy("account_id").agg(
                F.approx_count_distinct("device_id", rsd).alias("devices"),
                F.count(F.lit(1)).alias("exact_rows")))


def flagged_row_sample(spark: SparkSession, input_dir: str, tables: Tables | None = None,
                       n: int = 20,
                       seed: int = 7) -> DataFrame:
    """Up to ``n`` uniformly drawn Silver rows per quality flag.

    Each row's draw is a seeded 64-bit hash of its content, so the sample does
    not depend on partitioning or retries. Keeping the ``n`` smallest draws per
    flag is planned as a partial top-n inside each task before the shuffle.
    """
    s = (tables or load_batch(spark, input_dir, with_customers=False)).silver_transactions
    flagged = s.where(F.col("dq_flag").isNotNull())
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in flagged.columns])
    w = Window.partitionBy("dq_flag").orderBy(draw, *[F.col(c) for c in
                                                      ("transaction_id", "account_id")])
    return (flagged.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= n)
            .select("dq_flag", "transaction_id", "account_id", "transaction_type",
                    "amount", "currency", "channel"))


def resent_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Transaction ids delivered more than once with different content.
    Identical copies collapse map-side before ids are compared."""
    from ledgerflow.plans.context import read_extracts
    tx = read_extracts(spark, input_dir).transactions.where(
        F.col("transaction_id").isNotNull())
    versions = tx.groupBy(*tx.columns).agg(F.count(F.lit(1)).alias("__n"))
    retried = F.coalesce(F.col("metadata.retry_flag"), F.lit(False))
    return (versions.groupBy("transaction_id").agg(
        F.sum("__n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.when(retried, F.col("__n")).otherwise(0)).alias("retried"),
        (F.min("amount") != F.max("amount")).alias("amounts_differ"))
        .where(F.col("versions") > 1)
        .select("transaction_id", F.col("rows").cast("long"), F.col("versions").cast("long"),
                F.col("retried").cast("long"),
                F.coalesce("amounts_differ", F.lit(False)).alias("amounts_differ")))
