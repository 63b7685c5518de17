"""Parsing arriving JSON lines into transaction events.

Every function here is a plain DataFrame transformation, so the same code
serves a batch replay of all lines and a streaming query over arriving files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import cast_money, combine_timestamp, signed_amount
from ledgerflow.functions.json_text import parse_lines
from ledgerflow.operators.dedup import first_per_key
from ledgerflow.schemas import TRANSACTION_FIELDS

LINE_META = ["line_id", "file_name", "line_no", "arrived_at"]


def decode_lines(lines: DataFrame) -> DataFrame:
    """Line metadata, the raw event fields, and ``corrupt``: true for an empty
    or blank line or one that is not exactly one JSON object. Amount keeps the
    exact text of a number or string; numbers with an exponent are no plain
    decimals and become NULL once typed."""
    kept = [*[c for c in LINE_META if c in lines.columns], "line"]
    return lines.select(*kept, parse_lines(F.col("line"))).select(
        *kept, *[F.col(f"event.{name}") for name in TRANSACTION_FIELDS], F.col("event").isNull().alias("corrupt"))


def parsed_events(decoded: DataFrame) -> DataFrame:
    """Valid lines as typed events: amount decimal(18,2) half up (NULL unless a
    plain decimal), currency relabelled ZAR, province lifted, and ``event_ts``
    from date and time (NULL if either is missing or invalid)."""
    return decoded.where(~F.col("corrupt")).select(
        "line_id", "file_name", *(["line_no"] if "line_no" in decoded.columns else []),
        "arrived_at", "transaction_id", "account_id", "transaction_date",
        "transaction_time", "transaction_type", "merchant_category",
        "merchant_subcategory", cast_money("amount").alias("amount"),
        F.lit("ZAR").alias("currency"), "channel",
        F.col("location.province").alias("province"),
        combine_timestamp("transaction_date", "transaction_time").alias("event_ts"),
        *(["line"] if "line" in decoded.columns else []),
    )


def corrupt_lines(decoded: DataFrame) -> DataFrame:
    """Quarantined lines with their text exactly as received."""
    return decoded.where(F.col("corrupt")).select(
        "line_id", "file_name", "line_no", F.col("line").alias("raw_text"))


def first_deliveries(events: DataFrame) -> DataFrame:
    """One event per transaction_id, from its first delivery (earliest
    arrival, then lowest line id); every NULL-id event is kept."""
    return first_per_key(events, "transaction_id",
                         [F.col("arrived_at"), F.col("line_id")])


def dedup_key() -> Column:
    """Key for streaming deduplication: the transaction id, or the line id for
    events without one, so NULL-id events never collapse together."""
    return F.coalesce(F.col("transaction_id"),
                      F.concat(F.lit("\u0000line:"), F.col("line_id").cast("string")))


def balance_deltas(events: DataFrame) -> DataFrame:
    """Per account: the signed sum of amounts (DEBIT minus, CREDIT plus, other
    types and NULL amounts 0), the latest event time, and the event count."""
    return events.groupBy("account_id").agg(
        F.sum(signed_amount("transaction_type", "amount")).alias("delta"),
        F.max("event_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
    )


def apply_deltas(opening: DataFrame, deltas: DataFrame) -> DataFrame:
    """Opening balance plus delta per account, over the accounts of either side.

    ``opening`` has account_id and balance (one row per account). Accounts it
    lacks open at 0; a known account with a NULL opening balance stays NULL.
    Both sides are one row per account, so the full outer join is between
    tables of account size.
    """
    o = opening.select("account_id", F.col("balance").alias("__open"),
                       F.lit(True).alias("__known"),
                       *([F.col("last_ts").alias("__open_ts")] if "last_ts" in opening.columns else []))
    j = o.join(deltas, "account_id", "full")
    balance = F.when(F.col("__known"), F.col("__open") + F.coalesce(F.col("delta"), F.lit(0))) \
        .otherwise(F.col("delta"))
    last = F.greatest(F.col("__open_ts"), F.col("last_ts")) if "__open_ts" in j.columns \
        else F.col("last_ts")
    return j.select(
        "account_id",
        balance.cast("decimal(18,2)").alias("balance"),
        last.alias("last_ts"),
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
    )
