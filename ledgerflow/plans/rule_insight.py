"""What the quality rules say together, and what changed rules would say."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import cast_money
from ledgerflow.operators import quality as q
from ledgerflow.plans import layers as L
from ledgerflow.plans.batch_jobs import target_columns
from ledgerflow.plans.context import load_batch, read_extracts
from ledgerflow.schemas import MONEY_SUM


def _checked(spark: SparkSession, input_dir: str, rules: list[q.Rule]) -> DataFrame:
    """Deduplicated raw transactions, ready for the rules."""
    b = load_batch(spark, input_dir, with_customers=False)
    return L.checked_transactions(b.survivors, rules, L.account_lookup(b.dim_accounts), {L.ACCOUNT_REFERENCE: b.dim_accounts})


def failing_sets(rows: DataFrame, rules: list[q.Rule]) -> DataFrame:
    """Every set of two or more rules that some row fails together: ``rule_ids``,
    ``rows`` that fail all of them, ``only_these`` that fail no other, and
    ``expected_rows`` if rules failed independently of each other.

    Rows are first counted by exactly which rules they fail. That leaves one row
    per combination that occurs, whatever the size of the table, and only those are
    spread over their subsets."""
    rules = sorted(rules, key=lambda rule: rule.rule_id)
    failed = F.filter(F.array(*[F.when(q.failure(rule, rows.columns), F.lit(rule.rule_id).cast("bigint")) for rule in rules]),
                      lambda rule: rule.isNotNull())
    exact = rows.select(failed.alias("all_failed")).groupBy("all_failed").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = exact.agg(F.sum("n")).first()[0] or 0
    single = dict(exact.select(F.explode("all_failed").alias("rule"), "n").groupBy("rule").agg(F.sum("n")).collect())
    share = F.create_map(*[F.lit(x) for rule, n in single.items() for x in (rule, n / total)]) if single else None
    subset = F.filter("all_failed", lambda rule, i: F.expr("chosen").bitwiseAND(F.call_function("shiftleft", F.lit(1), i)) != 0)
    sets = (exact.where(F.size("all_failed") > 1)
            .withColumn("chosen", F.explode(F.sequence(F.lit(1), F.expr("shiftleft(1, size(all_failed)) - 1"))))
            .withColumn("rule_ids", subset).where(F.size("rule_ids") > 1)
            .groupBy("rule_ids").agg(F.sum("n").alias("rows"), F.sum(
                F.when(F.size("rule_ids") == F.size("all_failed"), F.col("n")).otherwise(0)).alias("only_these")))
    if share is None:
        return sets.withColumn("expected_rows", F.lit(0.0))
    return sets.withColumn("expected_rows", F.aggregate("rule_ids", F.lit(float(total)), lambda acc, rule: acc * share[rule]))


def rules_failing_together(spark: SparkSession, input_dir: str) -> DataFrame:
    """Which transaction rules fail on the same rows, and whether more often than
    chance would have it."""
    rules = q.rules_for(read_extracts(spark, input_dir).rules(), "fact_transactions", "transactions")
    return failing_sets(_checked(spark, input_dir, rules), rules)


def relaxed_rules(rules: DataFrame) -> DataFrame:
    """The rules with the channel BRANCH and the currency texts R and zar allowed,
    and the transaction time required."""
    more = F.when(F.col("field") == "channel", F.array(F.lit("BRANCH"))).when(
        F.col("field") == "currency", F.array(F.lit("R"), F.lit("zar")))
    changed = F.when((F.col("rule_family") == q.DOMAIN_CHECK) & more.isNotNull(), F.array_union("allowed", more))
    time = rules.agg((F.max("rule_id") + 1).alias("rule_id")).select(
        "rule_id", F.lit(q.NULL_CHECK).alias("rule_family"), F.lit("fact_transactions").alias("target_table"),
        F.lit("transaction_time").alias("field"), F.lit("NULL_REQUIRED").alias("dq_flag"))
    return rules.withColumn("allowed", F.coalesce(changed, "allowed")).unionByName(time, allowMissingColumns=True)


def rule_change_preview(spark: SparkSession, input_dir: str, new_rules: DataFrame | None = None) -> DataFrame:
    """Transactions and their value by the flag they have now and the one that
    ``new_rules`` would give them (``relaxed_rules`` if not set). The new rules are
    validated first; nothing is written."""
    ex = read_extracts(spark, input_dir)
    table = relaxed_rules(ex.rules_table) if new_rules is None else new_rules
    q.require_valid_rules(q.check_rule_config(table, target_columns(ex)))
    old, new = (q.rules_for(rules, "fact_transactions") for rules in (ex.rules(), q.load_rules(table)))
    rows = _checked(spark, input_dir, [*old, *new])
    flag = lambda rules: F.coalesce(q.first_failure(rules, rows.columns), F.lit(L.CLEAN))
    return (rows.select(flag(old).alias("old_flag"), flag(new).alias("new_flag"), cast_money("amount").alias("amount"))
            .groupBy("old_flag", "new_flag").agg(
                F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("amount")))
