"""Start of the next business day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import signed_amount
from ledgerflow.plans.context import (
    ACCOUNT_UPDATES,
    DEFAULT_RUN_TS,
    STREAM_LINES,
    load_batch,
    read_extracts,
    ts_literal,
)
from ledgerflow.plans.masterdata import first_master_rows, latest_updates, merged_fact, typed_dim, upsert
from ledgerflow.plans.storage import output_root, store
from ledgerflow.schemas import MONEY
from ledgerflow.sources.files import read_extract
from ledgerflow.streaming.events import decode_lines, first_deliveries, parsed_events


def daily_rollover(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                   cutoff: dt.datetime | str = "2026-01-03 02:00:00",
                   run_ts: dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """Merge the account extracts and streamed transactions up to ``cutoff`` into
    the account dimension and the fact, and reopen the live balances. All three
    are stored; a rerun with the same cutoff writes the same tables."""
    ex, until = read_extracts(spark, input_dir), ts_literal(cutoff)
    root = output_root(spark, output_dir, "rollover")
    lines = read_extract(spark, input_dir, STREAM_LINES)

    extracts = latest_updates(read_extract(spark, input_dir, ACCOUNT_UPDATES).where(F.col("extracted_at") <= until))
    accounts = store(upsert(typed_dim(first_master_rows(ex.accounts)), typed_dim(extracts), "account_id"), f"{root}/gold/dim_accounts")
    store(merged_fact(load_batch(spark, input_dir, run_ts=run_ts), lines.where(F.col("arrived_at") <= until), accounts,
                      ex.rules(), run_ts), f"{root}/gold/fact_transactions")
    events = first_deliveries(parsed_events(decode_lines(lines)).select(
        "transaction_id", "arrived_at", "line_id", "account_id", "transaction_type", "amount"))
    return store(reopened_balances(accounts, extracts, events), f"{root}/current_balances")


def reopened_balances(accounts: DataFrame, extracts: DataFrame, events: DataFrame) -> DataFrame:
    """Balances opening from ``accounts`` plus the events that arrived after each
    account's extract, which already includes the earlier ones. Accounts without
    an extract count all their events; unknown accounts open at 0. Events are
    summed per account and arrival before they meet the extracts, so a busy
    account joins with one row per arrived file."""
    per_file = events.where("account_id is not null").groupBy("account_id", "arrived_at").agg(
        F.count("*").alias("events"), F.sum(signed_amount("transaction_type", "amount")).alias("delta"))
    later = F.col("extracted_at").isNull() | (F.col("arrived_at") > F.col("extracted_at"))
    moved = (per_file.join(extracts.select("account_id", "extracted_at"), "account_id", "left").groupBy("account_id")
             .agg(F.sum(F.when(later, F.col("events")).otherwise(0)).alias("later_events"),
                  F.sum(F.when(later, F.col("delta")).otherwise(0)).alias("delta")))
    opening = accounts.select("account_id", F.col("current_balance").alias("balance"), F.lit(True).alias("known"))
    both = opening.join(moved, "account_id", "full").withColumn(
        "opening_balance", F.when(F.col("known"), F.col("balance")).otherwise(0).cast(MONEY))
    return both.select("account_id", "opening_balance", F.coalesce("later_events", F.lit(0)).alias("later_events"),
                       (F.col("opening_balance") + F.coalesce("delta", F.lit(0))).cast(MONEY).alias("current_balance"))
