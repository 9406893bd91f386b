"""Merging revisions into a table, and validity rules per group."""

from pyspark.sql import functions as F

from tamis.operators.profile import Rule, validate_by
from tamis.operators.upsert import upsert_latest


def test_latest_update_replaces_all_rows_of_its_key(spark):
    target = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, x int")
    updates = spark.createDataFrame([("a", 10, 1, 5), ("a", 11, 2, 1), ("a", 12, 1, 9), ("c", None, 1, 1)],
                                    "k string, x int, delivery int, line int")

    def merged(table):
        return upsert_latest(table, updates, ["k"], ["delivery", "line"], ["k", "x"], ["delivery", "line"])

    once = merged(target)
    assert {tuple(r) for r in once.collect()} == {
        ("a", 11, "delivery", 2, 1), ("c", None, "delivery", 1, 1), ("b", 3, "export", None, None), (None, 4, "export", None, None)}
    again = merged(once.select("k", "x"))
    assert sorted(again.select("k", "x").collect(), key=str) == sorted(once.select("k", "x").collect(), key=str)


def test_rules_are_judged_per_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", -1), ("b", 2), ("b", None)], "k string, x int")
    got = validate_by(df, "k", [Rule("not_negative", F.col("x") < 0), Rule("small", F.col("x") > 5)]).collect()
    assert {tuple(r) for r in got} == {("a", "not_negative", 0), ("a", "small", 1), ("b", "not_negative", 1), ("b", "small", 1)}
