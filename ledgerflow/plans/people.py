"""Customers registered under more than one customer id.

Two ids are taken for one person if their records agree in birth date and in all
but at most one of the other fields, and so many customers would hardly agree in
them by chance. How likely chance is follows from how common each value is. No
pairs of customers are compared: each record gives one key for every field that
may differ, and equal keys link their records.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import parse_date
from ledgerflow.operators.dedup import pick_one_per_key
from ledgerflow.operators.graph import connected_components
from ledgerflow.plans.context import CUSTOMERS
from ledgerflow.session import use_utc
from ledgerflow.sources.files import read_extract

FIXED = ("dob",)
MAY_DIFFER = ("gender", "province", "income_band", "segment", "risk_score", "kyc_status")
MOST_BY_CHANCE = 0.001


def record_keys(people: DataFrame, fixed: Sequence[str] = FIXED, may_differ: Sequence[str] = MAY_DIFFER) -> DataFrame:
    """``customer_id, key, by_chance``: one key for each field that may differ,
    made of all the others. ``by_chance`` is how many other customers would have
    the same values if fields were independent. Missing values agree with each
    other but tell nothing; a record without a fixed value has no key."""
    fields = [*fixed, *may_differ]
    total = people.count()
    for name in fields:
        counts = people.where(F.col(name).isNotNull()).groupBy(name).agg(F.count("*").cast("double").alias("n"))
        share = F.col("n") / total
        if name in fixed:
            # Few share a birth date, and those who do may be one person: its own
            # count tells little unless it is large. Otherwise the chance that any
            # two customers agree in their date counts.
            agree = counts.agg(F.sum(F.col("n") * (F.col("n") - 1))).first()[0] or 0.0
            share = F.greatest(F.lit(agree / max(1, total * (total - 1))), (F.col("n") - 2 * F.sqrt("n")) / total)
        people = people.join(counts.select(name, share.alias(f"share_{name}")), name, "left")
    keys = []
    for left_out in may_differ:
        used = [name for name in fields if name != left_out]
        chance = reduce(mul, (F.coalesce(f"share_{name}", F.lit(1.0)) for name in used), F.lit(float(total)))
        keys.append(F.struct(F.to_json(F.struct(*used), {"ignoreNullFields": "false"}).alias("key"), chance.alias("by_chance")))
    known = reduce(lambda a, b: a & b, (F.col(name).isNotNull() for name in fixed))
    return people.where(known).select("customer_id", F.inline(F.array(*keys)))


def same_person_ids(customers: DataFrame, most_by_chance: float = MOST_BY_CHANCE) -> DataFrame:
    """``customer_id, person_id, ids, by_chance`` for every customer id that shares
    its person with others: the person's smallest id, the number of ids, and how
    many customers would agree as well by chance, at most ``most_by_chance``.

    Fields like income and segment go together, so chance is somewhat greater
    than stated. In larger tables more agreement is needed for the same
    certainty; names or identity numbers would allow for more links."""
    people = pick_one_per_key(customers, "customer_id").withColumns(
        {"dob": parse_date("dob"), "gender": F.upper(F.trim("gender"))})
    keys = record_keys(people).where(F.col("by_chance") <= most_by_chance)
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    links = keys.join(shared, "key").checkpoint()
    persons = connected_components(links, "customer_id", "key")
    sizes = persons.groupBy("label").agg(F.count("*").alias("ids"))
    chance = links.groupBy("customer_id").agg(F.min("by_chance").alias("by_chance"))
    return persons.join(sizes, "label").join(chance, "customer_id").select(
        "customer_id", F.col("label").alias("person_id"), "ids", "by_chance")


def customers_under_two_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customer ids that belong to one person, so that reports can count persons."""
    use_utc(spark)
    return same_person_ids(read_extract(spark, input_dir, CUSTOMERS))
