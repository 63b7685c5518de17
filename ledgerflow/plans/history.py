"""The transaction fact over time: as things stood, restated by day, and with
orphans that later extracts explain."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.dedup import key_slots, rows_in_slots
from ledgerflow.plans import layers as L
from ledgerflow.plans.batch_jobs import run_batch
from ledgerflow.plans.context import (
    ACCOUNT_UPDATES,
    DEFAULT_AS_OF,
    DEFAULT_RUN_TS,
    STREAM_LINES,
    Extracts,
    date_literal,
    read_extracts,
    ts_literal,
)
from ledgerflow.plans.masterdata import (
    account_versions,
    first_master_rows,
    latest_updates,
    streamed_transactions,
    typed_dim,
    upsert,
)
from ledgerflow.plans.storage import output_root, store
from ledgerflow.schemas import MONEY_SUM
from ledgerflow.sources.files import overwrite_table, read_extract

DAY = "transaction_date"
AS_THEY_STOOD = ["version", "customer_id", "account_type", "account_status", "product_tier"]


def _one_row_per_account(spark: SparkSession, input_dir: str) -> Extracts:
    ex = read_extracts(spark, input_dir)
    return replace(ex, accounts=first_master_rows(ex.accounts))


def _batch_and_stream(ex: Extracts, lines: DataFrame, run_ts: dt.datetime | str) -> tuple[DataFrame, DataFrame]:
    """Batch transactions and streamed ones, each with the keys of its account."""
    rules = ex.rules()
    b = L.build_batch(ex.customers, ex.accounts, ex.transactions, rules, ts_literal(run_ts), date_literal(DEFAULT_AS_OF))
    return b.enriched, streamed_transactions(lines, b.dim_accounts, b.dim_customers, rules, run_ts)


# ------------------------------------------------------------ as things stood

def with_account_version(transactions: DataFrame, versions: DataFrame) -> DataFrame:
    """``transactions`` with the columns of the account version that was valid at
    ``transaction_timestamp``; NULL where that is NULL. At the exact time of a
    change the new version applies.

    The versions of an account travel as one short list in time order, so this is
    a plain join on the account: no pairs of transactions and versions are formed,
    and adaptive execution can split a busy account."""
    lists = (versions.groupBy("account_id").agg(F.sort_array(F.collect_list(F.struct(
        "version", "valid_from", *AS_THEY_STOOD[1:]))).alias("__versions")))
    at = F.col("transaction_timestamp")
    begun = F.filter("__versions", lambda v: at.isNotNull() & (v["valid_from"].isNull() | (v["valid_from"] <= at)))
    return (transactions.join(lists, "account_id", "left").withColumn("__valid", F.try_element_at(begun, F.lit(-1)))
            .select(*transactions.columns, *[F.col(f"__valid.{name}") for name in AS_THEY_STOOD]))


def fact_as_things_stood(spark: SparkSession, input_dir: str, run_ts: dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """Batch and streamed transactions of the fact, each with its account's owner,
    type, status and tier as they stood when it happened."""
    ex = _one_row_per_account(spark, input_dir)
    batch, streamed = _batch_and_stream(ex, read_extract(spark, input_dir, STREAM_LINES), run_ts)
    known = F.col("customer_sk").isNotNull()
    # Stored, since merging reads it several times and would parse its lines each time.
    streamed = store(streamed.where(known), f"{output_root(spark, None, 'history')}/streamed")
    fact = upsert(batch.where(known), streamed, "transaction_id").select(
        "transaction_id", "account_id", "transaction_timestamp", "transaction_type", "amount", "dq_flag")
    return with_account_version(fact, account_versions(ex.accounts, read_extract(spark, input_dir, ACCOUNT_UPDATES)))


# ------------------------------------------------------------ restated by day

def _per_day(rows: DataFrame, **totals) -> DataFrame:
    return rows.groupBy(F.col(DAY)).agg(*[total.alias(name) for name, total in totals.items()])


def _spend() -> Column:
    clean = (F.col("transaction_type") == "DEBIT") & F.col("dq_flag").isNull()
    return F.coalesce(F.sum(F.when(clean, F.col("amount"))), F.lit(0)).cast(MONEY_SUM)


def _same_days(rows: DataFrame, days: DataFrame, how: str) -> DataFrame:
    """Join on the day, where no date is a day of its own. ``days`` has a row a day,
    so it goes to the rows, which are not shuffled."""
    named = F.broadcast(days.withColumnRenamed(DAY, "__day"))
    return rows.join(named, F.col(DAY).eqNullSafe(F.col("__day")), how)


def merge_days(fact_dir: str, updates: DataFrame) -> DataFrame:
    """Merge ``updates``, unique on ``transaction_id``, into the fact stored by day
    in ``fact_dir``, and return what that did to each day's figures.

    A row whose id is updated leaves its day; rows without an id are added unless
    they are there. Only days whose rows change are written, so merging the same
    updates again writes nothing."""
    spark = updates.sparkSession
    fact = spark.read.schema(updates.schema).parquet(fact_dir)
    has_id = F.col("transaction_id").isNotNull()
    updates = updates.select(*fact.columns)
    gained = updates.where(has_id).unionByName(updates.where(~has_id).exceptAll(fact.where(~has_id))).checkpoint()
    ids = gained.where(has_id).select("transaction_id")
    slots = key_slots(ids, "transaction_id")  # only rows whose id may be updated are shuffled
    lost = (rows_in_slots(fact, "transaction_id", slots).join(ids, "transaction_id", "left_semi")
            .select(*fact.columns).checkpoint())

    one = F.count(F.lit(1))
    touched = (_per_day(gained, gained=one).unionByName(_per_day(lost, lost=one), allowMissingColumns=True)
               .groupBy(DAY).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("gained", "lost")]))
    before = _per_day(_same_days(fact, touched.select(DAY), "left_semi"), rows_before=one, spend_before=_spend()).checkpoint()

    changed = gained.exceptAll(lost).unionByName(lost.exceptAll(gained)).select(DAY).distinct().checkpoint()
    stay = _same_days(fact, changed, "left_semi")
    rows = (rows_in_slots(stay, "transaction_id", slots).join(ids, "transaction_id", "left_anti").select(*fact.columns)
            .unionByName(rows_in_slots(stay, "transaction_id", slots, inside=False)).unionByName(_same_days(gained, changed, "left_semi"))).checkpoint()
    (rows.repartition(DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY)
     .parquet(fact_dir))
    # A day that lost all its rows is not among those written.
    for row in _same_days(changed, rows.select(DAY).distinct(), "left_anti").collect():
        name = row[0] or "__HIVE_DEFAULT_PARTITION__"
        overwrite_table(rows.drop(DAY).limit(0), f"{fact_dir}/{DAY}={name}")

    stored = spark.read.schema(updates.schema).parquet(fact_dir)
    after = _per_day(_same_days(stored, touched.select(DAY), "left_semi"), rows_after=one, spend_after=_spend())
    figures = _same_days(_same_days(touched, before, "left").drop("__day"), after, "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    spend = lambda name: F.coalesce(name, F.lit(0)).cast(MONEY_SUM).alias(name)
    return figures.select(DAY, count("rows_before"), count("gained"), count("lost"), count("rows_after"),
                          spend("spend_before"), spend("spend_after")).checkpoint()


def restated_days_run(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                      run_ts: dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """Store the batch fact by day, merge the streamed transactions into the days
    they change, and return the figures of those days before and after."""
    ex = _one_row_per_account(spark, input_dir)
    batch, streamed = _batch_and_stream(ex, read_extract(spark, input_dir, STREAM_LINES), run_ts)
    folder = f"{output_root(spark, output_dir, 'restated')}/gold/fact_transactions"
    overwrite_table(L.fact_transactions(batch).repartition(DAY), folder, partition_by=[DAY])
    return merge_days(folder, L.fact_transactions(streamed))


# ------------------------------------------------------------ recovered orphans

def on_orphaned_accounts(silver: DataFrame, orphans: DataFrame) -> DataFrame:
    """The Silver rows of ``orphans``, and a few more. Whether a row is an orphan
    depends on its account alone, so all others are left out before any shuffle."""
    slots = key_slots(orphans, "account_id")
    return rows_in_slots(silver, "account_id", slots).unionByName(silver.where("account_id is null"))


def recover_orphans(orphans: DataFrame, accounts: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Orphans that now reach a known account and customer, and those that still do
    not. Takes Silver rows with ``reason``. A flag that only said that the account
    is unknown is cleared on the rows that move."""
    found = L.left_join_nonnull(orphans, L.account_lookup(accounts, customers), "account_id")
    reached = F.col("customer_sk").isNotNull()
    flag = F.when(F.col("dq_flag") != "ORPHANED_ACCOUNT", F.col("dq_flag"))
    return found.where(reached).withColumn("dq_flag", flag), found.where(~reached).select(*orphans.columns)


def orphan_recovery_run(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                        run_ts: dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """Run the daily batch, merge the later account extracts, and move the orphans
    they explain into the fact. Writes the merged accounts, the fact and the orphans
    that remain below ``recovered``, and returns the moved transactions."""
    root = output_root(spark, output_dir, "recovery")
    tables = run_batch(_one_row_per_account(spark, input_dir), root, run_ts)
    silver, fact, accounts, customers = (tables[key] for key in (
        ("silver", "transactions"), ("gold", "fact_transactions"), ("gold", "dim_accounts"), ("gold", "dim_customers")))
    updates = typed_dim(latest_updates(read_extract(spark, input_dir, ACCOUNT_UPDATES)))
    merged = store(upsert(accounts, updates, "account_id"), f"{root}/recovered/dim_accounts")
    candidates = on_orphaned_accounts(silver, tables["gold", "orphan_transactions"])
    before = L.stored_layers(candidates, accounts, customers).enriched.where("customer_sk is null")
    reason = F.when(F.col("account_sk").isNull(), "NO_ACCOUNT").otherwise("NO_CUSTOMER")
    moved, remaining = recover_orphans(before.select(*silver.columns, reason.alias("reason")), merged, customers)
    moved = store(moved, f"{root}/recovered/moved_transactions")
    store(fact.unionByName(L.fact_transactions(moved)), f"{root}/recovered/fact_transactions")
    store(remaining, f"{root}/recovered/orphan_transactions")
    return moved.select("transaction_id", "account_id", "customer_id", "customer_sk", "transaction_date", "amount", "reason",
                        "dq_flag")
