"""Account master data over time: later extracts, merges and status history.

Parquet has no MERGE, so an upsert is written as what MERGE computes: the
target rows whose key is not updated, plus the (deduplicated) updates, stored
to a new location. Applying the same updates again yields the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import surrogate_key
from ledgerflow.functions.parsing import text_sort_key
from ledgerflow.operators.dedup import first_per_key
from ledgerflow.operators.quality import Rule, first_failure, rules_for
from ledgerflow.plans import layers as L
from ledgerflow.plans.context import (
    ACCOUNT_UPDATES,
    DEFAULT_RUN_TS,
    STREAM_LINES,
    load_batch,
    read_extracts,
    ts_literal,
)
from ledgerflow.plans.storage import output_root, store
from ledgerflow.schemas import ACCOUNT_COLUMNS, DIM_ACCOUNT_COLUMNS
from ledgerflow.sources.files import read_extract
from ledgerflow.streaming.events import decode_lines, first_deliveries


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Rows of ``target`` whose key is not in ``updates``, plus all ``updates``.
    ``updates`` must already be unique on ``key``. A NULL key matches nothing:
    target rows without a key are kept, and updates without one are added unless
    the target holds the same row, so applying updates twice equals once."""
    has_key = F.col(key).isNotNull()
    updates = updates.select(*target.columns)
    keys = updates.select(key).where(has_key).distinct()
    without_key = target.where(~has_key)
    return (target.where(has_key).join(keys, key, "left_anti").select(*target.columns)
            .unionByName(updates.where(has_key))
            .unionByName(without_key)
            .unionByName(updates.where(~has_key).exceptAll(without_key)))


def _newest_first(df: DataFrame) -> list[Column]:
    """Latest extract first, then the row's text order, NULLs last."""
    return [-F.unix_micros("extracted_at")] + text_sort_key(
        *[c for c in df.columns if c != "extracted_at"])


def latest_updates(updates: DataFrame) -> DataFrame:
    """The newest extract row per account (ties broken by text order)."""
    return first_per_key(updates, "account_id", _newest_first(updates), keep_null_keys=False)


def typed_dim(rows: DataFrame) -> DataFrame:
    """Extract rows typed like the account dimension."""
    typed = L.silver_accounts(rows.select(*ACCOUNT_COLUMNS))
    return typed.select(surrogate_key("account_id").alias("account_sk"), "account_id",
                        F.col("customer_ref").alias("customer_id"), *DIM_ACCOUNT_COLUMNS[3:])


def latest_account_updates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Newest extract row per account; ``is_new`` when the batch never had it."""
    ex = read_extracts(spark, input_dir)
    latest = latest_updates(read_extract(spark, input_dir, ACCOUNT_UPDATES))
    known = ex.accounts.select("account_id").distinct().withColumn("__known", F.lit(True))
    return (latest.join(known, "account_id", "left")
            .withColumn("is_new", F.col("__known").isNull()).drop("__known"))


def upsert_dim_accounts(spark: SparkSession, input_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Merge the latest extract per account into the account dimension and
    store the merged dimension at a new location."""
    target = load_batch(spark, input_dir).dim_accounts
    updates = typed_dim(latest_updates(read_extract(spark, input_dir, ACCOUNT_UPDATES)))
    merged = upsert(target, updates, "account_id")
    return store(merged, f"{output_root(spark, output_dir, 'merge')}/dim_accounts")


def account_status_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each change of account status across the daily extracts.

    One row per (account, extract time) is chosen first (an aggregation), so
    the ordered window runs over one row per extract, not over raw copies."""
    raw = read_extract(spark, input_dir, ACCOUNT_UPDATES)
    order = text_sort_key(*[c for c in raw.columns if c not in ("extracted_at",)])
    per_extract = (raw.withColumn("__k", F.struct("account_id", "extracted_at"))
                   .transform(lambda d: first_per_key(d, "__k", order, keep_null_keys=False))
                   .drop("__k"))
    dim = load_batch(spark, input_dir).dim_accounts.select(
        "account_id", F.col("account_status").alias("__dim_status"), F.lit(True).alias("__known"))
    w = Window.partitionBy("account_id").orderBy("extracted_at")
    seq = (per_extract.select("account_id", "extracted_at", "account_status")
           .join(dim, "account_id", "left")
           .withColumn("__pos", F.row_number().over(w))
           .withColumn("old_status", F.when(F.col("__pos") == 1, F.col("__dim_status"))
                       .otherwise(F.lag("account_status").over(w))))
    changed = (~F.col("old_status").eqNullSafe(F.col("account_status"))) | (
        (F.col("__pos") == 1) & F.col("__known").isNull())
    return seq.where(changed).select("account_id", "extracted_at", "old_status",
                                     F.col("account_status").alias("new_status"))


# Master data whose changes make a new version; balances and activity move daily.
TRACKED = ["customer_id", "account_type", "account_status", "open_date", "product_tier",
           "digital_channel", "credit_limit"]


def account_history(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every version of each account's master data with the period it was valid,
    written as a table."""
    history = account_versions(read_extracts(spark, input_dir).accounts,
                               read_extract(spark, input_dir, ACCOUNT_UPDATES))
    return store(history, f"{output_root(spark, output_dir, 'history')}/account_history")


def account_versions(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Versions from the first master rows and the later extracts. Of several rows
    for one account and extract, the first in text order counts. Extracts without
    a change extend the version before them; a value that changes back starts a
    new one."""
    raw = accounts.select(*ACCOUNT_COLUMNS, F.lit(None).cast("timestamp").alias("extracted_at")).unionByName(
        updates.select(*ACCOUNT_COLUMNS, "extracted_at"))
    states = first_per_key(raw.withColumn("__state", F.struct("account_id", "extracted_at")), "__state",
                           text_sort_key(*ACCOUNT_COLUMNS), keep_null_keys=False)
    typed = L.silver_accounts(states).withColumnRenamed("customer_ref", "customer_id")
    in_time = Window.partitionBy("account_id").orderBy("extracted_at")
    now = F.struct(*TRACKED)
    changes = (typed.withColumn("__same", F.lag(now).over(in_time).eqNullSafe(now)).where(~F.col("__same"))
               .withColumn("__next", F.lead("extracted_at").over(in_time)))
    return changes.select("account_id", F.row_number().over(in_time).cast("int").alias("version"), *TRACKED,
                          F.col("extracted_at").alias("valid_from"), F.col("__next").alias("valid_to"),
                          F.col("__next").isNull().alias("is_current"))


def upsert_fact_transactions(spark: SparkSession, input_dir: str,
                             output_dir: str | None = None,
                             run_ts: dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """Merge streamed transactions into the batch fact, stored at a new location."""
    b = load_batch(spark, input_dir, run_ts=run_ts)
    merged = merged_fact(b, read_extract(spark, input_dir, STREAM_LINES), b.dim_accounts,
                         read_extracts(spark, input_dir).rules(), run_ts)
    return store(merged, f"{output_root(spark, output_dir, 'merge')}/fact_transactions")


def merged_fact(b: L.Batch, lines: DataFrame, accounts: DataFrame, rules: list[Rule],
                run_ts: dt.datetime | str) -> DataFrame:
    """The batch fact with the transactions of the stream lines merged in; target
    rows with an updated id are replaced."""
    updates = streamed_transactions(lines, accounts, b.dim_customers, rules, run_ts)
    return upsert(b.fact_transactions, L.fact_transactions(updates), "transaction_id")


def streamed_transactions(lines: DataFrame, accounts: DataFrame, customers: DataFrame, rules: list[Rule],
                          run_ts: dt.datetime | str) -> DataFrame:
    """The first delivery of each streamed id (NULL ids all kept), put through the
    same rules and account and customer lookup as the batch."""
    events = decode_lines(lines).where(~F.col("corrupt")).drop("line")
    firsts = first_deliveries(events).withColumn("ingestion_timestamp", ts_literal(run_ts))
    lookup = L.account_lookup(accounts, customers)
    checked = L.checked_transactions(firsts, rules, lookup, {L.ACCOUNT_REFERENCE: accounts})
    return L.typed_transactions(checked.withColumn(
        "dq_flag", first_failure(rules_for(rules, "fact_transactions"), checked.columns)))


def first_master_rows(accounts: DataFrame) -> DataFrame:
    """One extract row per account: of several, the first in text order."""
    return first_per_key(accounts.select(*ACCOUNT_COLUMNS), "account_id", text_sort_key(*ACCOUNT_COLUMNS),
                         keep_null_keys=False)
