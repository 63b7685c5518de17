"""Loading the raw extracts of a run and the run's parameters."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.quality import Rule, load_rules
from ledgerflow.plans.layers import Batch, build_batch
from ledgerflow.session import split_hot_keys, use_utc
from ledgerflow.sources.files import read_extract

# Default run parameters: processing time of the batch and the date ages are
# measured at.
DEFAULT_RUN_TS = dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_AS_OF = dt.date(2026, 1, 1)

CUSTOMERS = "bank_customers"
ACCOUNTS = "bank_accounts"
TRANSACTIONS = "txn_records"
STREAM_LINES = "txn_stream_lines"
ACCOUNT_UPDATES = "account_updates"
RULES = "quality_rules"


def ts_literal(value: dt.datetime | str) -> Column:
    """A UTC timestamp literal from a datetime or ``yyyy-MM-dd HH:mm:ss`` text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.astimezone(dt.timezone.utc)).cast("timestamp")


def date_literal(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


@dataclass
class Extracts:
    """The raw inputs of a run."""
    spark: SparkSession
    customers: DataFrame
    accounts: DataFrame
    transactions: DataFrame
    rules_table: DataFrame

    def rules(self) -> list[Rule]:
        return load_rules(self.rules_table)


def read_extracts(spark: SparkSession, input_dir: str) -> Extracts:
    use_utc(spark)
    split_hot_keys(spark)
    return Extracts(
        spark=spark,
        customers=read_extract(spark, input_dir, CUSTOMERS),
        accounts=read_extract(spark, input_dir, ACCOUNTS),
        transactions=read_extract(spark, input_dir, TRANSACTIONS),
        rules_table=read_extract(spark, input_dir, RULES),
    )


def load_batch(spark: SparkSession, input_dir: str,
               run_ts: dt.datetime | str = DEFAULT_RUN_TS,
               as_of: dt.date | str = DEFAULT_AS_OF,
               with_customers: bool = True) -> Batch:
    """All Bronze, Silver and Gold tables of a run over ``input_dir``, lazily."""
    ex = read_extracts(spark, input_dir)
    return build_batch(ex.customers, ex.accounts, ex.transactions, ex.rules(),
                       ts_literal(run_ts), date_literal(as_of), with_customers)
