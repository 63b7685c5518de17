"""Connected components as rounds of DataFrame joins.

Every round pulls each node's neighbours towards the smallest of them, first
for the larger neighbours, then for the smaller ones ("large star, small
star"). Paths shorten by a constant factor per round, so a chain of a million
nodes needs a few dozen rounds, not a million. No pairs of neighbours are ever
formed: the edge list never grows, a busy node costs one grouped minimum, which
Spark combines map-side, and adaptive execution splits its rows in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()


def link_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every value in either column of ``links``;
    ``component`` is the smallest node that can be reached. Rows with a NULL
    end link nothing and are ignored; repeated rows and self-links are
    harmless. Lineage is cut with reliable checkpoints, so the session needs a
    checkpoint directory."""
    a, b = F.col(left), F.col(right)
    links = links.where(a.isNotNull() & b.isNotNull())
    stars = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    state = _fingerprint(stars)
    while state[0]:
        both = stars.where("a <> b")
        both = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.unionByName(stars.where("a = b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        stars = small.select("e.a", "e.b").distinct().checkpoint()
        before, state = state, _fingerprint(stars)
        if state == before:
            break
    return stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(left, label)`` for every left node of a bipartite edge list, such as
    customers linked by the devices they share; ``label`` is the smallest left
    node of its component. The edge list is read twice, never once a round."""
    edges = edges.select(left, right)
    first = edges.groupBy(right).agg(F.min(left).alias("__first"))
    links = edges.join(first, right).select(left, "__first")
    return (link_components(links, left, "__first")
            .select(F.col("node").alias(left), F.col("component").alias("label")))
