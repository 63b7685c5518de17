"""Daily batch jobs: each takes the session and the folder of raw extracts.

Jobs whose purpose is a stored table write it (Parquet, replaced whole) under
``output_dir`` (by default a new folder under the session's shared checkpoint
root) and return the stored table.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import surrogate_key
from ledgerflow.operators import quality as q
from ledgerflow.plans import layers as L
from ledgerflow.plans.context import (
    ACCOUNTS,
    CUSTOMERS,
    DEFAULT_AS_OF,
    DEFAULT_RUN_TS,
    TRANSACTIONS,
    Extracts,
    date_literal,
    load_batch,
    read_extracts,
    ts_literal,
)
from ledgerflow.plans.storage import output_root, store, store_all
from ledgerflow.schemas import SILVER_TRANSACTION_COLUMNS
from ledgerflow.session import at_once

log = logging.getLogger(__name__)

# Which raw table each rule target of the rule table stands for.
RAW_TARGETS = {"transactions": TRANSACTIONS, "accounts": ACCOUNTS, "customers": CUSTOMERS}


def _rows(df: DataFrame, **labels: str) -> DataFrame:
    """A one-row count of ``df`` carrying the given label columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "rows"
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _share_of_total(df: DataFrame, part: str = "rows", *group: str) -> DataFrame:
    """Add ``share``: the row count over its group's total. Applied to an
    already aggregated, small result."""
    w = Window.partitionBy(*group) if group else Window.partitionBy()
    return df.withColumn("share", F.col(part) / F.sum(part).over(w))


# ------------------------------------------------------------------ Bronze

def bronze_ingest(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                  run_ts: dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """Land customers, accounts and transactions unchanged with an ingestion
    time; return the row count of each Bronze table."""
    ex = read_extracts(spark, input_dir)
    ts = ts_literal(run_ts)
    root = output_root(spark, output_dir, "bronze")
    tables = {
        "customers": L.bronze_table(ex.customers, ts),
        "accounts": L.bronze_table(ex.accounts, ts),
        "transactions": L.bronze_transactions(ex.transactions, ts),
    }
    stored = {name: store(df, f"{root}/bronze/{name}") for name, df in tables.items()}
    return _union([_rows(df, table_name=name) for name, df in stored.items()])


# ------------------------------------------------------------------ Silver

def silver_accounts(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                    run_ts: dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """Typed account rows, repeats kept; written as Silver accounts."""
    ex = read_extracts(spark, input_dir)
    df = L.silver_accounts(L.bronze_table(ex.accounts, ts_literal(run_ts)))
    return store(df, f"{output_root(spark, output_dir, 'silver')}/silver/accounts")


def silver_customers(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                     run_ts: dt.datetime | str = DEFAULT_RUN_TS,
                     as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Typed customer rows with an age band, repeats kept; written as Silver."""
    ex = read_extracts(spark, input_dir)
    df = L.silver_customers(L.bronze_table(ex.customers, ts_literal(run_ts)),
                            date_literal(as_of))
    return store(df, f"{output_root(spark, output_dir, 'silver')}/silver/customers")


def silver_transactions(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                        run_ts: dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """Deduplicated, flagged and typed transactions; written as Silver."""
    b = load_batch(spark, input_dir, run_ts=run_ts, with_customers=False)
    return store(b.silver_transactions,
                 f"{output_root(spark, output_dir, 'silver')}/silver/transactions")


def duplicate_transactions(spark: SparkSession, input_dir: str,
                           run_ts: dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """The rows deduplication set aside, flagged DUPLICATE_DEDUPED."""
    b = load_batch(spark, input_dir, run_ts=run_ts, with_customers=False)
    dups = L.duplicate_rows(b.bronze_transactions, b.survivors)
    return dups.select(
        "transaction_id", "account_id", "transaction_date", "transaction_time",
        "amount", F.col("metadata.retry_flag").alias("retry_flag"), "dq_flag",
    )


# ------------------------------------------------------------------ Gold

def dim_accounts(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    b = load_batch(spark, input_dir)
    return store(b.dim_accounts, f"{output_root(spark, output_dir, 'gold')}/gold/dim_accounts")


def dim_customers(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                  as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    b = load_batch(spark, input_dir, as_of=as_of)
    return store(b.dim_customers, f"{output_root(spark, output_dir, 'gold')}/gold/dim_customers")


def fact_transactions(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                      run_ts: dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    b = load_batch(spark, input_dir, run_ts=run_ts)
    return store(b.fact_transactions,
                 f"{output_root(spark, output_dir, 'gold')}/gold/fact_transactions")


def orphan_transactions(spark: SparkSession, input_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Silver rows left out of the fact, written as a table; the count is logged."""
    b = load_batch(spark, input_dir)
    stored = store(b.orphan_transactions,
                   f"{output_root(spark, output_dir, 'gold')}/gold/orphan_transactions")
    log.info("orphan transactions: %d", stored.count())
    return stored


def gold_flag_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fact rows per quality flag, NULL shown as CLEAN."""
    return L.flag_summary(load_batch(spark, input_dir).fact_transactions)


def silver_flag_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Silver rows and set-aside duplicates per flag, with their share of all
    raw transactions. The duplicates are counted as raw rows minus Silver rows,
    which needs no second pass over them."""
    b = load_batch(spark, input_dir, with_customers=False)
    silver = b.silver_transactions.select("dq_flag")
    dups = _duplicate_count(b)
    counts = L.flag_summary(silver).unionByName(dups).where(F.col("rows") > 0)
    return _share_of_total(counts).select("dq_flag", "rows", "share")


def _duplicate_count(b: L.Batch) -> DataFrame:
    raw = _rows(b.bronze_transactions, k="raw")
    kept = _rows(b.silver_transactions, k="kept")
    both = raw.unionByName(kept).agg(
        (F.sum(F.when(F.col("k") == "raw", F.col("rows")))
         - F.sum(F.when(F.col("k") == "kept", F.col("rows")))).alias("rows")
    )
    return both.select(F.lit(L.DUPLICATE_FLAG).alias("dq_flag"), F.col("rows").cast("long"))


def layer_row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Row counts of every Bronze, Silver and Gold table of one run. Silver,
    fact and orphan transactions are counted in one pass over the enriched rows."""
    b = load_batch(spark, input_dir)
    tx = b.enriched.agg(
        F.count(F.lit(1)).alias("silver"),
        F.count_if(F.col("customer_sk").isNotNull()).alias("fact"),
        F.count_if(F.col("customer_sk").isNull()).alias("orphan"),
    )
    tx_rows = tx.select(F.explode(F.array(
        F.struct(F.lit("silver").alias("layer"), F.lit("transactions").alias("table_name"),
                 F.col("silver").alias("rows")),
        F.struct(F.lit("gold").alias("layer"), F.lit("fact_transactions").alias("table_name"),
                 F.col("fact").alias("rows")),
        F.struct(F.lit("gold").alias("layer"), F.lit("orphan_transactions").alias("table_name"),
                 F.col("orphan").alias("rows")),
    )).alias("r")).select("r.*")
    return _union([
        _rows(b.bronze_customers, layer="bronze", table_name="customers"),
        _rows(b.bronze_accounts, layer="bronze", table_name="accounts"),
        _rows(b.bronze_transactions, layer="bronze", table_name="transactions"),
        _rows(b.silver_accounts, layer="silver", table_name="accounts"),
        _rows(b.silver_customers, layer="silver", table_name="customers"),
        _rows(b.dim_accounts, layer="gold", table_name="dim_accounts"),
        _rows(b.dim_customers, layer="gold", table_name="dim_customers"),
        tx_rows.select("layer", "table_name", F.col("rows").cast("long")),
    ])


# ------------------------------------------------------------------ Quality

def _report(spark: SparkSession, input_dir: str) -> DataFrame:
    ex = read_extracts(spark, input_dir)
    rules = ex.rules()
    b = load_batch(spark, input_dir, with_customers=False)
    lookup = L.account_lookup(b.dim_accounts)
    checked = L.checked_transactions(b.survivors, rules, lookup,
                                     {L.ACCOUNT_REFERENCE: b.dim_accounts})
    return q.rule_report(ex.rules_table, rules, {
        "fact_transactions": checked,
        "transactions": checked,
        "accounts": ex.accounts,
        "customers": ex.customers,
    })


def dq_report(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Failures per configured rule, every failure counted; written as JSON."""
    report = _report(spark, input_dir)
    path = f"{output_root(spark, output_dir, 'quality')}/dq_report"
    report.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(report.schema).json(path)


def rule_config_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate the configured rules: known family, existing field, usable settings."""
    ex = read_extracts(spark, input_dir)
    return q.check_rule_config(ex.rules_table, target_columns(ex))


def target_columns(ex) -> dict[str, list[str]]:
    return {
        "fact_transactions": SILVER_TRANSACTION_COLUMNS,
        "transactions": ex.transactions.columns,
        "accounts": ex.accounts.columns,
        "customers": ex.customers.columns,
    }


def date_format_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every distinct non-ISO text in the configured date fields, per source."""
    ex = read_extracts(spark, input_dir)
    frames = {"transactions": ex.transactions, "accounts": ex.accounts,
              "customers": ex.customers}
    parts = []
    for rule in ex.rules():
        if rule.family != q.DATE_FORMAT_CHECK or rule.target_table not in frames:
            continue
        src = frames[rule.target_table]
        parts.append(
            src.where(q.failure(rule, src.columns))
            .groupBy(F.col(rule.field).alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(RAW_TARGETS[rule.target_table]).alias("source_table"),
                    F.lit(rule.field).alias("field"), "raw_value", "rows")
        )
    return _union(parts).groupBy("source_table", "field", "raw_value").agg(
        F.sum("rows").cast("long").alias("rows"))


def dangling_customer_refs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Accounts whose customer reference is NULL or names no customer."""
    ex = read_extracts(spark, input_dir)
    customers = ex.customers.select(F.col("customer_id").alias("customer_ref")).distinct()
    acc = ex.accounts.select("account_id", "customer_ref")
    unknown = acc.where(F.col("customer_ref").isNotNull()).join(
        customers, "customer_ref", "left_anti")
    missing = acc.where(F.col("customer_ref").isNull())
    bad = unknown.unionByName(missing)
    return (
        bad.groupBy("account_id")
        .agg(F.min(F.struct(F.col("customer_ref").isNull().alias("n"),
                            F.col("customer_ref").alias("ref"))).alias("m"))
        .select("account_id", F.col("m.ref").alias("customer_ref"),
                F.when(F.col("m.ref").isNull(), F.lit("NULL_REF"))
                .otherwise(F.lit("UNKNOWN_CUSTOMER")).alias("reason"))
    )


def surrogate_key_map(spark: SparkSession, input_dir: str) -> DataFrame:
    """Natural to surrogate key for every id, flagging keys shared by two ids."""
    ex = read_extracts(spark, input_dir)
    ids = _union([
        ex.accounts.select(F.lit("account").alias("kind"), F.col("account_id").alias("natural_key")),
        ex.customers.select(F.lit("customer").alias("kind"), F.col("customer_id").alias("natural_key")),
        ex.transactions.select(F.lit("transaction").alias("kind"),
                               F.col("transaction_id").alias("natural_key")),
    ]).where(F.col("natural_key").isNotNull()).distinct()
    keyed = ids.withColumn("surrogate_key", surrogate_key("natural_key"))
    w = Window.partitionBy("kind", "surrogate_key")
    return keyed.withColumn("collides", F.count(F.lit(1)).over(w) > 1)


def domain_value_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every raw spelling of each domain-checked field, its count, and whether
    the rules accept it. One scan: the fields are unpivoted, then counted."""
    ex = read_extracts(spark, input_dir)
    domain = [r for r in ex.rules() if r.family == q.DOMAIN_CHECK]
    fields = list(dict.fromkeys(r.field for r in domain))
    unpivoted = ex.transactions.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value")) for f in fields
    ])).alias("v")).select("v.*")
    counted = unpivoted.groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    allowed = F.lit(None).cast("boolean")
    for r in domain:
        allowed = F.when(F.col("field") == r.field,
                         F.col("raw_value").isin(list(r.allowed or ()))).otherwise(allowed)
    return counted.withColumn(
        "allowed", F.when(F.col("raw_value").isNotNull(), allowed))


def _conflicts(df: DataFrame, id_col: str, source: str) -> DataFrame:
    """Ids whose rows are not all identical. Two aggregations: identical rows
    collapse map-side first, so a hot id is never gathered whole; a column
    differs when its non-NULL minimum and maximum differ, or it mixes NULL and
    non-NULL."""
    cols = df.columns
    versions = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    others = [c for c in cols if c != id_col]
    aggs = [F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("versions")]
    for c in others:
        aggs += [F.min(c).alias(f"__min_{c}"), F.max(c).alias(f"__max_{c}"),
                 F.count(c).alias(f"__cnt_{c}")]
    per_id = versions.groupBy(id_col).agg(*aggs).where(F.col("versions") > 1)
    differs = [
        F.when((F.col(f"__min_{c}") != F.col(f"__max_{c}"))
               | ((F.col(f"__cnt_{c}") > 0) & (F.col(f"__cnt_{c}") < F.col("versions"))),
               F.lit(c))
        for c in others
    ]
    return per_id.select(
        F.lit(source).alias("source"),
        F.col(id_col).alias("id"),
        F.col("rows").cast("long"),
        F.col("versions").cast("long"),
        F.filter(F.array(*differs), lambda x: x.isNotNull()).alias("columns_differing"),
    )


def conflicting_master_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customer and account ids delivered more than once with different values."""
    ex = read_extracts(spark, input_dir)
    return _conflicts(ex.customers, "customer_id", "customers").unionByName(
        _conflicts(ex.accounts, "account_id", "accounts"))


# ------------------------------------------------------------------ Whole run

def daily_batch_run(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                    run_ts: dt.datetime | str = DEFAULT_RUN_TS,
                    as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The daily batch: validate the rules, write Bronze, Silver and Gold (with
    orphans and the JSON quality report), log the row counts, and return the
    Gold flag summary. Each table is replaced whole, so a rerun appends nothing.
    Each layer is built from the layer below as stored, so no plan is recomputed
    from the raw files."""
    tables = run_batch(read_extracts(spark, input_dir), output_root(spark, output_dir, "daily"), run_ts, as_of)
    counts = _union([_rows(df, layer=layer, table_name=name) for (layer, name), df in tables.items()])
    for row in counts.collect():
        log.info("%s %s: %d rows", row["layer"], row["table_name"], row["rows"])
    return L.flag_summary(tables["gold", "fact_transactions"])


def run_batch(ex: Extracts, root: str, run_ts: dt.datetime | str = DEFAULT_RUN_TS,
              as_of: dt.date | str = DEFAULT_AS_OF) -> dict[tuple[str, str], DataFrame]:
    """Validate the rules, then ``write_layers``."""
    q.require_valid_rules(q.check_rule_config(ex.rules_table, target_columns(ex)))
    return write_layers(ex, root, run_ts, as_of)


def write_layers(ex: Extracts, root: str, run_ts: dt.datetime | str = DEFAULT_RUN_TS,
                 as_of: dt.date | str = DEFAULT_AS_OF) -> dict[tuple[str, str], DataFrame]:
    """Write every layer and the quality report below ``root``; return the stored
    tables by layer and name."""
    rules = ex.rules()
    ts, day = ts_literal(run_ts), date_literal(as_of)

    def master_data() -> list[DataFrame]:
        bronze = store_all(ex.spark, {"bronze/customers": L.bronze_table(ex.customers, ts),
                                      "bronze/accounts": L.bronze_table(ex.accounts, ts)}, root)
        silver = store_all(ex.spark, {"silver/customers": L.silver_customers(bronze[0], day),
                                      "silver/accounts": L.silver_accounts(bronze[1])}, root)
        gold = store_all(ex.spark, {"gold/dim_customers": L.dim_customers(silver[0]),
                                    "gold/dim_accounts": L.dim_accounts(silver[1])}, root)
        return bronze + silver + gold

    (b_cust, b_acc, s_cust, s_acc, d_cust, d_acc), b_tx = at_once(
        ex.spark, master_data, lambda: store(L.bronze_transactions(ex.transactions, ts), f"{root}/bronze/transactions"))

    survivors = L.deduplicate_transactions(b_tx)
    lookup = L.account_lookup(d_acc, d_cust)
    checked = L.checked_transactions(survivors, rules, lookup, {L.ACCOUNT_REFERENCE: d_acc})
    active = q.rules_for(rules, "fact_transactions")
    # Stored with its flag, so that the rules run once and not for each table.
    flagged = store(checked.withColumn("dq_flag", q.first_failure(active, checked.columns)),
                    f"{root}/work/checked_transactions")
    checked = flagged.select(*checked.columns)
    enriched = L.typed_transactions(flagged)

    report = q.rule_report(ex.rules_table, rules, {
        "fact_transactions": checked, "transactions": checked,
        "accounts": ex.accounts, "customers": ex.customers,
    })
    (s_tx, fact, orphans), _ = at_once(
        ex.spark,
        lambda: store_all(ex.spark, {"silver/transactions": L.silver_transactions(enriched),
                                     "gold/fact_transactions": L.fact_transactions(enriched),
                                     "gold/orphan_transactions": L.orphan_transactions(enriched)}, root),
        lambda: report.coalesce(1).write.mode("overwrite").json(f"{root}/dq_report"))

    return {
        ("bronze", "customers"): b_cust, ("bronze", "accounts"): b_acc, ("bronze", "transactions"): b_tx,
        ("silver", "accounts"): s_acc, ("silver", "customers"): s_cust, ("silver", "transactions"): s_tx,
        ("gold", "dim_accounts"): d_acc, ("gold", "dim_customers"): d_cust,
        ("gold", "fact_transactions"): fact, ("gold", "orphan_transactions"): orphans,
    }
