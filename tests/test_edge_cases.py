"""Unusual inputs, all made up for the tests."""

from pyspark.sql import functions as F

from ledgerflow.operators.graph import connected_components
from ledgerflow.operators.quality import Rule, first_failure
from ledgerflow.plans.masterdata import upsert
from ledgerflow.streaming.events import decode_lines, parsed_events

LINES = "line_id long, file_name string, line_no int, arrived_at timestamp, line string"


def lines_of(spark, *texts):
    return spark.createDataFrame([(i, "f", i, None, text) for i, text in enumerate(texts)], LINES)


def test_amounts_keep_every_digit(spark):
    texts = ['{"amount":12345678.90}', '{"amount":0.0051}', '{"amount":1e2}', '{"amount":"1.50"}', '{"amount":12.345}']
    rows = parsed_events(decode_lines(lines_of(spark, *texts))).orderBy("line_id").collect()
    assert [r.amount and str(r.amount) for r in rows] == ["12345678.90", "0.01", None, "1.50", "12.35"]


def test_only_whole_json_objects_are_events(spark):
    good = ['{"transaction_id":"a","note":"x","note":"y"}', '{"metadata":{"retry_flag":"true"}}', '{"metadata":"x"}', ' {"a":[1]} ']
    bad = ["{} trailing", "{}{}", "{},{}", "{'a':1}", "[1]", "", "  ", '{"a":1', None]
    rows = decode_lines(lines_of(spark, *good, *bad)).orderBy("line_id").collect()
    assert [r.corrupt for r in rows] == [False] * len(good) + [True] * len(bad)


def test_upsert_twice_equals_once(spark):
    target = spark.createDataFrame([("a", 1), (None, 2)], "id string, v int")
    updates = spark.createDataFrame([("a", 3), (None, 4), (None, 4)], "id string, v int")
    once = upsert(target, updates, "id")
    rows = sorted(map(str, once.collect()))
    assert len(rows) == 4
    assert sorted(map(str, upsert(once, updates, "id").collect())) == rows


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("customer"), F.explode(F.array("id", F.col("id") + 1)).alias("device"))
    assert connected_components(edges, "customer", "device").select("label").distinct().collect() == [(0,)]


def test_rule_on_a_field_that_silver_lifts(spark):
    raw = spark.createDataFrame([("t", ("GP",)), ("u", ("XX",))], "transaction_id string, location struct<province:string>")
    rule = Rule(1, "domain_check", "silver_transactions", "province", None, ("GP",), "BAD_PROVINCE")
    flags = raw.select(first_failure([rule], raw.columns).alias("f")).collect()
    assert [r.f for r in flags] == [None, "BAD_PROVINCE"]
