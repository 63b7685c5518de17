"""Bronze, Silver and Gold tables of the daily batch.

Bronze keeps the delivered rows unchanged plus an ingestion time. Silver types
the text and, for transactions, deduplicates and labels every row with its
first quality failure. Gold is a star schema: two dimensions with signed 64-bit
surrogate keys and a fact of the transactions that reach a known customer.

Transactions are joined to accounts exactly once. The account dimension is
first joined to the customer dimension (both dimension-sized) into one lookup
keyed by account_id, so the large fact is shuffled for a single join; that join
yields the referential check, the account key and the customer key together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import (
    age_band,
    age_years,
    cast_int,
    cast_money,
    combine_timestamp,
    parse_date,
    surrogate_key,
)
from ledgerflow.operators.dedup import first_of_repeated, pick_one_per_key, set_aside_rows
from ledgerflow.operators.quality import (
    REFERENTIAL_CHECK,
    Rule,
    first_failure,
    left_join_nonnull,
    mark_references,
    reference_column,
    rules_for,
)
from ledgerflow.schemas import (
    DIM_ACCOUNT_COLUMNS,
    DIM_CUSTOMER_COLUMNS,
    FACT_COLUMNS,
    SILVER_TRANSACTION_COLUMNS,
    TRANSACTION,
)

DUPLICATE_FLAG = "DUPLICATE_DEDUPED"
CLEAN = "CLEAN"
ACCOUNT_REFERENCE = "dim_accounts.account_id"


def stamp(df: DataFrame, run_ts: Column, name: str = "ingestion_timestamp") -> DataFrame:
    """Add the processing time of this run."""
    return df.withColumn(name, run_ts)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared fields in declared order and types; absent fields
    become typed NULLs and undeclared ones are dropped."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


# ---------------------------------------------------------------- Bronze

def bronze_transactions(raw: DataFrame, run_ts: Column) -> DataFrame:
    """Transactions with the declared event schema (amount as text)."""
    return stamp(conform(raw, TRANSACTION), run_ts)


def bronze_table(raw: DataFrame, run_ts: Column) -> DataFrame:
    """Any extract unchanged plus ``ingestion_timestamp``."""
    return stamp(raw, run_ts)


# ---------------------------------------------------------------- Silver

def silver_accounts(bronze: DataFrame) -> DataFrame:
    """Money and date columns typed; text passed through; repeats kept."""
    return bronze.withColumns({
        "credit_limit": cast_money("credit_limit"),
        "current_balance": cast_money("current_balance"),
        "open_date": parse_date("open_date"),
        "last_activity_date": parse_date("last_activity_date"),
    })


def silver_customers(bronze: DataFrame, as_of: Column) -> DataFrame:
    """``risk_score`` and ``dob`` typed and an ``age_band`` added; the age itself
    is not kept. Repeats kept."""
    typed = bronze.withColumns({
        "dob": parse_date("dob"),
        "risk_score": cast_int("risk_score"),
    })
    cols = [c for c in typed.columns if c != "ingestion_timestamp"]
    out = typed.select(*cols, age_band(age_years("dob", as_of)).alias("age_band"),
                       *(["ingestion_timestamp"] if "ingestion_timestamp" in typed.columns else []))
    return out


def deduplicate_transactions(bronze: DataFrame) -> DataFrame:
    """One row per transaction_id: the row whose raw columns sort first as text
    in column order, NULLs last (nested fields in declared order). NULL-id rows
    are all kept."""
    return first_of_repeated(bronze, "transaction_id", _raw_order(bronze))


def duplicate_rows(bronze: DataFrame, survivors: DataFrame) -> DataFrame:
    """The rows deduplication set aside, flagged ``DUPLICATE_DEDUPED``."""
    return set_aside_rows(bronze, "transaction_id", survivors).withColumn(
        "dq_flag", F.lit(DUPLICATE_FLAG)
    )


def _raw_order(df: DataFrame) -> list[str]:
    """Raw columns in table order, nested fields expanded in declared order."""
    order: list[str] = []
    for field in df.schema.fields:
        if field.name == "ingestion_timestamp":
            continue
        if hasattr(field.dataType, "fields"):
            order.extend(f"{field.name}.{f.name}" for f in field.dataType.fields)
        else:
            order.append(field.name)
    return order


def typed_transactions(df: DataFrame) -> DataFrame:
    """Type the flagged raw rows: money, date, event time, currency label and
    the nested location and device fields lifted to columns."""
    return df.select(
        "transaction_id",
        "account_id",
        parse_date("transaction_date").alias("transaction_date"),
        "transaction_time",
        "transaction_type",
        "merchant_category",
        "merchant_subcategory",
        cast_money("amount").alias("amount"),
        F.lit("ZAR").alias("currency"),
        "channel",
        "ingestion_timestamp",
        "dq_flag",
        F.col("location.province").alias("province"),
        F.col("location.city").alias("city"),
        F.col("location.coordinates").alias("coordinates"),
        F.col("metadata.device_id").alias("device_id"),
        F.col("metadata.session_id").alias("session_id"),
        F.col("metadata.retry_flag").alias("retry_flag"),
        combine_timestamp("transaction_date", "transaction_time").alias("transaction_timestamp"),
        *[c for c in ("account_sk", "customer_id", "customer_sk") if c in df.columns],
    )


def enrich_transactions(
    survivors: DataFrame,
    rules: Sequence[Rule],
    lookup: DataFrame,
    references: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Silver transactions plus the account lookup columns.

    ``lookup`` (see ``account_lookup``) is joined once on account_id. Its match
    answers the ``dim_accounts.account_id`` reference rule; other reference
    rules get their own key join. Rules run on the raw text, first failure
    wins, and only then are the values typed.
    """
    active = rules_for(rules, "fact_transactions")
    joined = checked_transactions(survivors, rules, lookup, references)
    flagged = joined.withColumn("dq_flag", first_failure(active, joined.columns))
    return typed_transactions(flagged)


def checked_transactions(
    survivors: DataFrame,
    rules: Sequence[Rule],
    lookup: DataFrame,
    references: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Deduplicated raw rows with the account lookup joined and every reference
    rule's found/not-found column added: the rows the rules are evaluated on."""
    active = rules_for(rules, "fact_transactions", "transactions")
    joined = left_join_nonnull(survivors, lookup, "account_id")
    for rule in active:
        if rule.family == REFERENTIAL_CHECK and rule.expected == ACCOUNT_REFERENCE \
                and rule.field == "account_id":
            joined = joined.withColumn(reference_column(rule),
                                       F.coalesce(F.col("__account_found"), F.lit(False)))
    return mark_references(joined, active, references or {})


def silver_transactions(enriched: DataFrame) -> DataFrame:
    return enriched.select(*SILVER_TRANSACTION_COLUMNS)


# ---------------------------------------------------------------- Gold

def dim_accounts(silver: DataFrame) -> DataFrame:
    """One row per account_id, all columns from one of its rows."""
    one = pick_one_per_key(silver.drop("ingestion_timestamp"), "account_id")
    return one.select(
        surrogate_key("account_id").alias("account_sk"),
        "account_id",
        F.col("customer_ref").alias("customer_id"),
        *DIM_ACCOUNT_COLUMNS[3:],
    )


def dim_customers(silver: DataFrame) -> DataFrame:
    """One row per customer_id; date of birth left out."""
    one = pick_one_per_key(silver.drop("ingestion_timestamp"), "customer_id")
    return one.select(surrogate_key("customer_id").alias("customer_sk"),
                      *DIM_CUSTOMER_COLUMNS[1:])


def account_lookup(accounts: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """account_id -> account_sk, owning customer_id and, when that customer is
    in ``customers``, its customer_sk. Built from dimension-sized tables."""
    acc = accounts.select("account_id", "account_sk", "customer_id",
                          F.lit(True).alias("__account_found"))
    if customers is None:
        return acc.withColumn("customer_sk", F.lit(None).cast("long"))
    cust = customers.select("customer_id", "customer_sk")
    return left_join_nonnull(acc, cust, "customer_id")


def fact_transactions(enriched: DataFrame) -> DataFrame:
    """Silver rows reaching a known account and customer, with surrogate keys."""
    return (
        enriched.where(F.col("customer_sk").isNotNull())
        .withColumn("transaction_sk", surrogate_key("transaction_id"))
        .select(*FACT_COLUMNS)
    )


def orphan_transactions(enriched: DataFrame) -> DataFrame:
    """Silver rows left out of the fact, with the reason."""
    return (
        enriched.where(F.col("customer_sk").isNull())
        .select(
            "transaction_id",
            "account_id",
            "customer_id",
            F.when(F.col("account_sk").isNull(), F.lit("NO_ACCOUNT"))
            .otherwise(F.lit("NO_CUSTOMER")).alias("reason"),
            "dq_flag",
        )
    )


def flag_summary(df: DataFrame) -> DataFrame:
    """Rows per ``dq_flag``, NULL shown as CLEAN."""
    return (
        df.groupBy(F.coalesce("dq_flag", F.lit(CLEAN)).alias("dq_flag"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


@dataclass
class Batch:
    """Every table of one daily batch run, as lazy DataFrames."""
    bronze_customers: DataFrame
    bronze_accounts: DataFrame
    bronze_transactions: DataFrame
    silver_accounts: DataFrame
    silver_customers: DataFrame
    survivors: DataFrame
    enriched: DataFrame
    silver_transactions: DataFrame
    dim_accounts: DataFrame
    dim_customers: DataFrame
    fact_transactions: DataFrame
    orphan_transactions: DataFrame


@dataclass
class StoredLayers:
    """The tables that reports read, from a finished run."""
    enriched: DataFrame
    silver_transactions: DataFrame
    dim_accounts: DataFrame
    dim_customers: DataFrame


def stored_layers(silver: DataFrame, accounts: DataFrame, customers: DataFrame) -> StoredLayers:
    """Stored Silver transactions with the keys of their account and customer."""
    enriched = left_join_nonnull(silver, account_lookup(accounts, customers), "account_id")
    return StoredLayers(enriched, silver, accounts, customers)


def build_batch(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    rules: Sequence[Rule],
    run_ts: Column,
    as_of: Column,
    with_customers: bool = True,
) -> Batch:
    """Compose the whole daily batch from the three raw extracts."""
    b_cust = bronze_table(customers, run_ts)
    b_acc = bronze_table(accounts, run_ts)
    b_tx = bronze_transactions(transactions, run_ts)
    s_acc = silver_accounts(b_acc)
    s_cust = silver_customers(b_cust, as_of)
    d_acc = dim_accounts(s_acc)
    d_cust = dim_customers(s_cust)
    survivors = deduplicate_transactions(b_tx)
    lookup = account_lookup(d_acc, d_cust if with_customers else None)
    enriched = enrich_transactions(survivors, rules, lookup,
                                   {ACCOUNT_REFERENCE: d_acc})
    return Batch(
        bronze_customers=b_cust,
        bronze_accounts=b_acc,
        bronze_transactions=b_tx,
        silver_accounts=s_acc,
        silver_customers=s_cust,
        survivors=survivors,
        enriched=enriched,
        silver_transactions=silver_transactions(enriched),
        dim_accounts=d_acc,
        dim_customers=d_cust,
        fact_transactions=fact_transactions(enriched),
        orphan_transactions=orphan_transactions(enriched),
    )
