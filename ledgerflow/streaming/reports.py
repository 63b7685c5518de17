"""Reports over the stream's line records, computed in one batch pass.

These are the reference answers and audits of the streaming job: the same
parsing and first-delivery rules, applied to all lines at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import cast_money, signed_amount
from ledgerflow.operators.dedup import pick_one_per_key
from ledgerflow.operators.quality import first_failure, rules_for
from ledgerflow.plans import layers as L
from ledgerflow.plans.context import (
    ACCOUNT_UPDATES,
    STREAM_LINES,
    date_literal,
    load_batch,
    read_extracts,
    ts_literal,
)
from ledgerflow.plans.storage import output_root, store
from ledgerflow.schemas import MONEY_SUM
from ledgerflow.session import use_utc
from ledgerflow.sources.files import read_extract
from ledgerflow.streaming.events import (
    apply_deltas,
    balance_deltas,
    corrupt_lines,
    decode_lines,
    first_deliveries,
    parsed_events,
)

LATE_AFTER_SECONDS = 3600
FRESHNESS_SECONDS = 300


def _lines(spark: SparkSession, input_dir: str) -> DataFrame:
    use_utc(spark)
    return read_extract(spark, input_dir, STREAM_LINES)


def _parsed(spark: SparkSession, input_dir: str) -> DataFrame:
    return parsed_events(decode_lines(_lines(spark, input_dir)))


def opening_balances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Opening balance per account from the account dimension."""
    accounts = L.dim_accounts(L.silver_accounts(read_extracts(spark, input_dir).accounts))
    return accounts.select("account_id", F.col("current_balance").alias("balance"))


def parse_stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every valid line parsed with the declared event schema and typed."""
    return _parsed(spark, input_dir).drop("line_no", "line")


def stream_corrupt_lines(spark: SparkSession, input_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Lines that are not one complete JSON object, written as a quarantine table."""
    bad = corrupt_lines(decode_lines(_lines(spark, input_dir)))
    return store(bad, f"{output_root(spark, output_dir, 'stream')}/quarantine")


def stream_deduped_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct streamed transactions, each from its first delivery."""
    return first_deliveries(_parsed(spark, input_dir)).select(
        "line_id", "file_name", "transaction_id", "account_id", "transaction_type",
        "amount", "channel", "province", "event_ts")


def replayed_balances(spark: SparkSession, input_dir: str,
                      run_ts: dt.datetime | str | None = None) -> DataFrame:
    """Live balances recomputed from all stream lines in one pass."""
    events = first_deliveries(
        _parsed(spark, input_dir).where(F.col("account_id").isNotNull()))
    bal = apply_deltas(opening_balances(spark, input_dir), balance_deltas(events))
    updated = ts_literal(run_ts) if run_ts else F.current_timestamp()
    return bal.select("account_id", F.col("balance").alias("current_balance"),
                      F.col("last_ts").alias("last_transaction_timestamp"),
                      updated.alias("updated_at"))


def balance_as_of(spark: SparkSession, input_dir: str,
                  as_of_ts: dt.datetime | str = "2026-01-03 00:00:00") -> DataFrame:
    """Balances as they stood at ``as_of_ts`` of event time."""
    events = first_deliveries(
        _parsed(spark, input_dir).where(F.col("account_id").isNotNull()))
    counted = events.where(F.col("event_ts") <= ts_literal(as_of_ts))
    bal = apply_deltas(opening_balances(spark, input_dir), balance_deltas(counted))
    return bal.select("account_id", "balance", F.col("last_ts").alias("last_event_ts"), "events")


def daily_closing_balances(spark: SparkSession, input_dir: str,
                           first_day: dt.date | str = "2025-12-31",
                           last_day: dt.date | str = "2026-01-03") -> DataFrame:
    """End-of-day balance of every account for each day of a period."""
    accounts = pick_one_per_key(read_extracts(spark, input_dir).accounts, "account_id")
    opening = accounts.select("account_id", cast_money("current_balance").alias("balance"))
    return closing_balances(opening, first_deliveries(_parsed(spark, input_dir)), first_day, last_day)


def closing_balances(opening: DataFrame, events: DataFrame, first_day: dt.date | str,
                     last_day: dt.date | str) -> DataFrame:
    """One row per account and day, days without events included. Events count on
    the day they happened, however late they arrived; those before the period are
    in its first balance. Accounts without an opening row open at 0; one whose
    opening balance is NULL has no closing balance."""
    first, last = date_literal(first_day), date_literal(last_day)
    before = F.date_sub(first, 1)
    daily = (events.where("account_id is not null and event_ts is not null")
             .withColumn("day", F.greatest(F.to_date("event_ts"), before)).where(F.col("day") <= last)
             .groupBy("account_id", "day")
             .agg(F.count("*").alias("events"),
                  F.sum(signed_amount("transaction_type", "amount")).cast(MONEY_SUM).alias("day_net")))
    moved = daily.groupBy("account_id").agg(F.map_from_entries(F.collect_list(
        F.struct("day", F.struct("events", "day_net")))).alias("moves"))
    zero = F.lit(0).cast(MONEY_SUM)
    days = (opening.withColumn("known", F.lit(True)).join(moved, "account_id", "full")
            .select("account_id", F.when(F.col("known"), F.col("balance")).otherwise(zero).alias("opening"), "moves",
                    F.explode(F.sequence(before, last)).alias("day"))
            .withColumn("move", F.try_element_at("moves", F.col("day")))
            .select("account_id", "day", "opening", F.coalesce("move.events", F.lit(0)).cast("long").alias("events"),
                    F.coalesce("move.day_net", zero).alias("day_net")))
    so_far = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.withColumn("closing_balance", (F.col("opening") + F.sum("day_net").over(so_far)).cast("decimal(18,2)"))
            .where(F.col("day") >= first).drop("opening"))


def stream_account_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Accounts with streamed events that no account extract has, for onboarding."""
    events = first_deliveries(_parsed(spark, input_dir)).where("account_id is not null")
    known = read_extracts(spark, input_dir).accounts.select("account_id").unionByName(
        read_extract(spark, input_dir, ACCOUNT_UPDATES).select("account_id"))
    return (events.groupBy("account_id").agg(F.count("*").alias("events"), F.min("event_ts").alias("first_event_ts"),
                                             F.max("event_ts").alias("last_event_ts"))
            .join(known, "account_id", "left_anti"))


def stream_overdraft_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Non-credit accounts whose live balance is below zero."""
    bal = replayed_balances(spark, input_dir)
    acc = load_batch(spark, input_dir).dim_accounts.select("account_id", "account_type")
    return (bal.join(acc, "account_id")
            .where((F.col("current_balance") < 0)
                   & F.coalesce(F.col("account_type") != F.lit("CREDIT"), F.lit(True)))
            .select("account_id", "account_type", "current_balance",
                    "last_transaction_timestamp"))


def stream_freshness_sla(spark: SparkSession, input_dir: str,
                         target_seconds: int = FRESHNESS_SECONDS) -> DataFrame:
    """Per arriving file, events within and beyond the freshness target."""
    p = _parsed(spark, input_dir)
    lag = F.unix_seconds("arrived_at") - F.unix_seconds("event_ts")
    return (p.withColumn("lag", lag)
            .groupBy("file_name", "arrived_at").agg(
                F.count(F.lit(1)).alias("events"),
                F.count_if(F.col("lag") <= target_seconds).alias("within_sla"),
                F.count_if(F.col("lag") > target_seconds).alias("breaches"),
                F.count_if(F.col("event_ts").isNull()).alias("unknown"),
                F.max("lag").alias("max_lag_seconds")))


def stream_file_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ledger per file: lines, parsed, quarantined, new and redelivered events.

    An event is new on the line where its id first appears in arrival order
    (arrived_at, file name, line number); that first line per id comes from an
    aggregation, so no window spans all of an id's deliveries."""
    d = decode_lines(_lines(spark, input_dir))
    firsts = (d.where(~F.col("corrupt") & F.col("transaction_id").isNotNull())
              .groupBy("transaction_id")
              .agg(F.min(F.struct("arrived_at", "file_name", "line_no")).alias("f"))
              .select("transaction_id", F.col("f.file_name").alias("__ff"),
                      F.col("f.line_no").alias("__fl")))
    marked = L.left_join_nonnull(d, firsts, "transaction_id")
    ok = ~F.col("corrupt")
    has_id = ok & F.col("transaction_id").isNotNull()
    first = (F.col("file_name") == F.col("__ff")) & (F.col("line_no") == F.col("__fl"))
    return marked.groupBy("file_name", "arrived_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("parsed"),
        F.count_if(F.col("corrupt")).alias("corrupt"),
        F.count_if(has_id & first).alias("new_events"),
        F.count_if(has_id & ~first).alias("redelivered"),
        F.count_if(ok & F.col("transaction_id").isNull()).alias("null_ids"),
    )


def stream_redeliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Transaction ids delivered on two or more lines."""
    p = _parsed(spark, input_dir).where(F.col("transaction_id").isNotNull())
    return (p.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("file_name").alias("files"),
        F.min(F.struct("arrived_at", "file_name")).alias("first"),
        F.max(F.struct("arrived_at", "file_name")).alias("last_by_time"),
        (F.min("line") == F.max("line")).alias("identical"))
        .where(F.col("deliveries") > 1)
        .select("transaction_id", "deliveries", "files",
                F.col("first.file_name").alias("first_file"),
                F.col("last_by_time.file_name").alias("last_file"), "identical"))


def stream_late_events(spark: SparkSession, input_dir: str,
                       late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Distinct events that arrived more than ``late_after`` seconds after
    they happened. They still count in balances and history."""
    e = first_deliveries(_parsed(spark, input_dir)).where(F.col("event_ts").isNotNull())
    lag = F.unix_seconds("arrived_at") - F.unix_seconds("event_ts")
    return (e.withColumn("lag_seconds", lag).where(F.col("lag_seconds") > late_after)
            .select("line_id", "transaction_id", "account_id", "event_ts",
                    "arrived_at", "lag_seconds"))


def stream_channel_volume_5min(spark: SparkSession, input_dir: str,
                               minutes: int = 5) -> DataFrame:
    """Event-time volume per channel in tumbling windows, late events included."""
    e = first_deliveries(_parsed(spark, input_dir)).where(F.col("event_ts").isNotNull())
    debit = F.col("transaction_type") == F.lit("DEBIT")
    credit = F.col("transaction_type") == F.lit("CREDIT")
    zero = F.lit(0).cast("decimal(28,2)")
    return (e.groupBy(F.window("event_ts", f"{minutes} minutes").start.alias("window_start"),
                      "channel")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.coalesce(F.sum(F.when(debit, F.col("amount"))).cast("decimal(28,2)"), zero)
                 .alias("debit_amount"),
                 F.coalesce(F.sum(F.when(credit, F.col("amount"))).cast("decimal(28,2)"), zero)
                 .alias("credit_amount")))


def stream_quality_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct streamed events checked by the batch quality rules on the raw
    text of their lines."""
    ex = read_extracts(spark, input_dir)
    rules = ex.rules()
    d = decode_lines(_lines(spark, input_dir)).where(~F.col("corrupt"))
    firsts = first_deliveries(d)
    b = load_batch(spark, input_dir, with_customers=False)
    lookup = L.account_lookup(b.dim_accounts)
    checked = L.checked_transactions(firsts, rules, lookup,
                                     {L.ACCOUNT_REFERENCE: b.dim_accounts})
    active = rules_for(rules, "fact_transactions")
    return checked.select("line_id", "transaction_id", "account_id",
                          first_failure(active, checked.columns).alias("dq_flag"))


def balance_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Streamed live balance against the latest account extract's balance."""
    from ledgerflow.plans.masterdata import latest_updates
    stream = replayed_balances(spark, input_dir).select(
        "account_id", F.col("current_balance").alias("stream_balance"))
    extract = latest_updates(read_extract(spark, input_dir, ACCOUNT_UPDATES)).select(
        "account_id", cast_money("current_balance").alias("extract_balance"))
    diff = (F.col("extract_balance") - F.col("stream_balance")).cast("decimal(19,2)")
    return (stream.join(extract, "account_id")
            .select("account_id", "stream_balance", "extract_balance",
                    diff.alias("difference"), (diff == 0).alias("matches")))
