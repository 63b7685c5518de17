"""Operators checked against brute force on small made-up inputs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerflow.operators import dedup
from ledgerflow.operators.dedup import first_by_text, set_aside_rows
from ledgerflow.operators.graph import connected_components
from ledgerflow.plans import devices
from ledgerflow.plans.masterdata import upsert


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = sorted({(f"C{rnd.randrange(40):02d}", f"D{rnd.randrange(30):02d}") for _ in range(45)})
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for c, d in edges:
        a, b = find(c), find("dev:" + d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    by_root = {}
    for c, _ in edges:
        by_root.setdefault(find(c), set()).add(c)
    want = {c: min(members) for members in by_root.values() for c in members}
    df = spark.createDataFrame(edges, "customer_id string, device_id string")
    got = {r["customer_id"]: r["label"]
           for r in connected_components(df, "customer_id", "device_id").collect()}
    assert got == want


def test_set_aside_plus_survivors_is_the_input(spark):
    rows = [("K1", "b"), ("K1", "a"), ("K1", "a"), ("K2", "z"), (None, "n"), (None, "n")]
    df = spark.createDataFrame(rows, "k string, v string")
    survivors = first_by_text(df, "k")
    rest = set_aside_rows(df, "k", survivors)
    assert sorted(map(tuple, survivors.collect()), key=str) == sorted(
        [("K1", "a"), ("K2", "z"), (None, "n"), (None, "n")], key=str)
    assert sorted(map(tuple, rest.collect())) == [("K1", "a"), ("K1", "b")]


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([("A", 1), ("B", 2)], "k string, v int")
    updates = spark.createDataFrame([("B", 20), ("C", 30)], "k string, v int")
    once = upsert(target, updates, "k")
    twice = upsert(once, updates, "k")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [
        ("A", 1), ("B", 20), ("C", 30)]


def test_velocity_counts_match_brute_force(spark):
    from ledgerflow.plans import reports
    rnd = random.Random(3)
    base = dt.datetime(2025, 5, 1, 9, 59, 0)
    times = sorted(base + dt.timedelta(seconds=rnd.randrange(0, 5400)) for _ in range(60))
    df = spark.createDataFrame([("A", t) for t in times], "account_id string, ts timestamp")
    t = F.unix_seconds("ts")
    counted = reports.count_in_windows(df.select("account_id", "ts", t.alias("t")), 600, 900)
    got = sorted((r["ts"], r["in_window"]) for r in counted.collect())
    want = sorted((x, sum(1 for y in times if x <= y <= x + dt.timedelta(seconds=600)))
                  for x in times)
    assert got == want


def test_only_rows_of_repeated_keys_are_shuffled(spark, monkeypatch):
    rows = [(f"k{i % 400}" if i % 50 else None, str(i * 7 % 1000)) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, v string")
    tuples = lambda d: sorted(map(tuple, d.collect()), key=str)
    inside = dedup.rows_in_slots(df, "k", dedup.repeated_slots(df, "k"))
    assert inside.count() < 400
    for slots in (dedup.REPEAT_SLOTS, 64):
        monkeypatch.setattr(dedup, "REPEAT_SLOTS", slots)
        first = dedup.first_of_repeated(df, "k")
        assert tuples(first) == tuples(dedup.first_by_text(df, "k"))
        assert tuples(dedup.set_aside_rows(df, "k", first)) == tuples(df.where("k is not null").exceptAll(first))


def test_linked_groups_keep_the_shared_devices_they_found(spark, monkeypatch):
    """Customers a and b share a device, b and c another; d shares none."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        read.add(1)
        return value

    use = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "b"), ("2", "c"), ("3", "d")], "device_id string, customer_id string")
    monkeypatch.setattr(devices, "device_use", lambda *_: use.withColumn("device_id", counted("device_id")))
    groups = devices.device_linked_customer_groups(spark, "")
    before = read.value
    assert sorted(map(tuple, groups.collect())) == [("a", "a", 3, 2), ("b", "a", 3, 2), ("c", "a", 3, 2)]
    assert read.value == before > 0
