"""Data-quality rules.

Rules are data: rows of a rule table (id, family, target table, field, expected
type or reference, allowed values, flag). A rule labels a row and never removes
it. Each family becomes a failure predicate over the raw text, and a row's flag
is the first failing rule: one ``coalesce`` of ``CASE`` expressions evaluated in
a single projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import combine_timestamp, is_plain_decimal, parse_date

NULL_CHECK = "null_check"
TYPE_CHECK = "type_check"
DOMAIN_CHECK = "domain_check"
DATE_FORMAT_CHECK = "date_format_check"
REFERENTIAL_CHECK = "referential_check"
# Rule families in the order a row's first failure is looked for.
FAMILIES = (NULL_CHECK, TYPE_CHECK, DOMAIN_CHECK, DATE_FORMAT_CHECK, REFERENTIAL_CHECK)
TYPE_NAMES = ("decimal", "date", "timestamp")

# Fields that exist only after typing, built from two raw text fields.
TIMESTAMP_PARTS = {"transaction_timestamp": ("transaction_date", "transaction_time")}

# Fields that Silver lifts out of a nested raw field.
NESTED_FIELDS = {"province": "location.province"}


@dataclass(frozen=True)
class Rule:
    rule_id: int
    family: str
    target_table: str
    field: str
    expected: str | None
    allowed: tuple[str, ...] | None
    flag: str


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read the rule table into plan-building objects, ordered by rule_id."""
    out = [
        Rule(
            rule_id=int(r["rule_id"]),
            family=r["rule_family"],
            target_table=r["target_table"],
            field=r["field"],
            expected=r["expected"],
            allowed=tuple(r["allowed"]) if r["allowed"] is not None else None,
            flag=r["dq_flag"],
        )
        for r in rules.select(
            "rule_id", "rule_family", "target_table", "field", "expected",
            "allowed", "dq_flag",
        ).collect()
    ]
    return sorted(out, key=lambda r: r.rule_id)


def rules_for(rules: Sequence[Rule], *targets: str) -> list[Rule]:
    """Rules aimed at the given tables, in first-failure order."""
    rank = {f: i for i, f in enumerate(FAMILIES)}
    chosen = [r for r in rules if r.target_table in targets]
    return sorted(chosen, key=lambda r: (rank.get(r.family, len(FAMILIES)), r.rule_id))


def reference_column(rule: Rule) -> str:
    """Name of the boolean column telling whether ``rule.field`` was found in
    the referenced table; the caller adds it with ``mark_references``."""
    return f"__ref_{rule.field}"


def failure(rule: Rule, columns: Sequence[str] = ()) -> Column:
    """Predicate that is true when a row fails ``rule`` (never NULL)."""
    fam = rule.family
    if fam == TYPE_CHECK and rule.field in TIMESTAMP_PARTS and rule.field not in columns:
        d, t = (F.col(c) for c in TIMESTAMP_PARTS[rule.field])
        return d.isNotNull() & t.isNotNull() & combine_timestamp(d, t).isNull()
    nested = NESTED_FIELDS.get(rule.field)
    lifted = nested and rule.field not in columns and nested.partition(".")[0] in columns
    c = F.col(nested if lifted else rule.field)
    if fam == NULL_CHECK:
        return c.isNull()
    if fam == TYPE_CHECK:
        if rule.expected == "decimal":
            return c.isNotNull() & ~is_plain_decimal(c)
        if rule.expected == "date":
            return c.isNotNull() & parse_date(c).isNull()
        if rule.expected == "timestamp":
            return c.isNotNull() & F.try_to_timestamp(
                F.concat(c, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX")
            ).isNull()
        raise ValueError(f"rule {rule.rule_id}: unknown type {rule.expected!r}")
    if fam == DOMAIN_CHECK:
        return c.isNotNull() & ~c.isin(list(rule.allowed or ()))
    if fam == DATE_FORMAT_CHECK:
        return c.isNotNull() & parse_date(c).isNull()
    if fam == REFERENTIAL_CHECK:
        return c.isNotNull() & ~F.coalesce(F.col(reference_column(rule)), F.lit(False))
    raise ValueError(f"rule {rule.rule_id}: unknown family {fam!r}")


def first_failure(rules: Sequence[Rule], columns: Sequence[str] = (),
                  existing: Column | None = None) -> Column:
    """The flag of the first failing rule, or NULL. An existing flag wins."""
    parts = [F.when(failure(r, columns), F.lit(r.flag)) for r in rules]
    if existing is not None:
        parts.insert(0, existing)
    if not parts:
        return F.lit(None).cast("string")
    return F.coalesce(*parts) if len(parts) > 1 else parts[0]


def mark_references(df: DataFrame, rules: Sequence[Rule],
                    references: Mapping[str, DataFrame]) -> DataFrame:
    """Add the found/not-found column of each referential rule.

    ``references`` maps ``table.column`` to a DataFrame holding that column. The
    keys are made distinct (map-side combined) and left-joined; rows with a
    NULL field skip the join so NULLs never pile into one shuffle partition.
    """
    for rule in rules:
        if rule.family != REFERENTIAL_CHECK:
            continue
        col_name = reference_column(rule)
        if col_name in df.columns:
            continue
        if rule.expected not in references:
            raise KeyError(f"rule {rule.rule_id}: no table for {rule.expected!r}")
        ref_col = rule.expected.split(".", 1)[1]
        keys = (references[rule.expected]
                .select(F.col(ref_col).alias(rule.field))
                .where(F.col(rule.field).isNotNull())
                .distinct()
                .withColumn(col_name, F.lit(True)))
        df = left_join_nonnull(df, keys, rule.field)
    return df


def left_join_nonnull(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING (key), with NULL-key rows routed around
    the shuffle (they cannot match) so they never form one hot partition."""
    matched = left.where(F.col(key).isNotNull()).join(right, key, "left")
    nulls = left.where(F.col(key).isNull())
    return matched.unionByName(nulls, allowMissingColumns=True)


def rule_report(rules_df: DataFrame, rules: Sequence[Rule],
                targets: Mapping[str, DataFrame]) -> DataFrame:
    """Failures per rule, counting every failure rather than the first.

    ``targets`` maps each rule's target table to the rows it is evaluated on.
    Each target is scanned once: one aggregation computes the row count and one
    ``count_if`` per rule, and the results are unpivoted to one row per rule.
    """
    parts = []
    for target, df in targets.items():
        chosen = [r for r in rules if r.target_table == target]
        if not chosen:
            continue
        aggs = [F.count(F.lit(1)).alias("total_rows")] + [
            F.count_if(failure(r, df.columns)).alias(f"r{r.rule_id}") for r in chosen
        ]
        wide = df.agg(*aggs)
        stacked = wide.select(
            F.col("total_rows"),
            F.explode(F.array(*[
                F.struct(F.lit(r.rule_id).cast("long").alias("rule_id"),
                         F.col(f"r{r.rule_id}").alias("failed_rows"))
                for r in chosen
            ])).alias("s"),
        ).select("s.rule_id", "s.failed_rows", "total_rows")
        parts.append(stacked)
    if not parts:
        raise ValueError("no rule targets a given table")
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return (
        rules_df.select(
            F.col("rule_id").cast("long"), "rule_family", "target_table", "field", "dq_flag"
        )
        .join(counts, "rule_id", "left")
        .select(
            "rule_id", "rule_family", "target_table", "field", "dq_flag",
            F.coalesce("failed_rows", F.lit(0)).cast("long").alias("failed_rows"),
            F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
            F.when(F.col("total_rows") > 0,
                   F.col("failed_rows") / F.col("total_rows")).alias("failed_share"),
        )
    )


def check_rule_config(rules_df: DataFrame,
                      target_columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Validate each configured rule without running it: known family, field
    present in its target table, and the settings its family needs."""
    field_exists = F.lit(False)
    for target, cols in target_columns.items():
        field_exists = F.when(
            F.col("target_table") == target,
            F.col("field").isin(list(cols)),
        ).otherwise(field_exists)
    fam = F.col("rule_family")
    complete = (
        F.when(fam == DOMAIN_CHECK,
               F.coalesce(F.size("allowed") > 0, F.lit(False)))
        .when(fam == TYPE_CHECK,
              F.coalesce(F.col("expected").isin(list(TYPE_NAMES)), F.lit(False)))
        .when(fam == REFERENTIAL_CHECK,
              F.coalesce(F.col("expected").rlike(r"^[^.\s]+\.[^.\s]+$"), F.lit(False)))
        .otherwise(F.lit(True))
    )
    known = F.coalesce(fam.isin(list(FAMILIES)), F.lit(False))
    field_ok = F.coalesce(field_exists, F.lit(False))
    return rules_df.select(
        F.col("rule_id").cast("long").alias("rule_id"),
        known.alias("known_family"),
        field_ok.alias("field_exists"),
        complete.alias("complete"),
        (known & field_ok & complete).alias("valid"),
    )


def require_valid_rules(checks: DataFrame) -> None:
    """Stop the run when any configured rule is not valid."""
    bad = [r["rule_id"] for r in checks.where(~F.col("valid")).select("rule_id").collect()]
    if bad:
        raise ValueError(f"invalid quality rules: {sorted(bad)}")
