import random

import numpy as np
import pytest

from tamis.operators.quantiles import exact_quantiles, grouped_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0, 0.1]


@pytest.mark.parametrize("distinct_limit", [0, 10_000_000])
def test_exact_quantiles_match_numpy(spark, distinct_limit):
    rnd = random.Random(4)
    rows = []
    for i in range(3000):
        g = "a" if i % 3 else "b"
        x = rnd.gauss(0, 10) if i % 7 else float(rnd.randint(0, 3))
        y = None if i % 11 == 0 else rnd.expovariate(0.1)
        rows.append((g, x, y))
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = exact_quantiles(df, ["x", "y"], PROBS, distinct_limit=distinct_limit, buckets=16)
    for col, idx in (("x", 1), ("y", 2)):
        vals = np.array([r[idx] for r in rows if r[idx] is not None])
        n, qs = got[col]["n"], got[col]["q"]
        assert n == len(vals) and np.isclose(got[col]["std"], vals.std(ddof=1))
        assert np.allclose(qs, np.percentile(vals, [p * 100 for p in PROBS]), rtol=1e-12, atol=1e-12)
    grouped = grouped_quantiles(df.selectExpr("g", "x as v"), [0.25, 0.75], distinct_limit=distinct_limit, buckets=8).collect()
    assert {r.g for r in grouped} == {"a", "b"}
    for r in grouped:
        vals = np.array([x[1] for x in rows if x[0] == r.g])
        assert np.allclose(r.q, np.percentile(vals, [25, 75]), rtol=1e-12, atol=1e-12)


def test_exact_quantiles_heavy_ties(spark):
    rows = [(1.0,)] * 500 + [(2.0,)] * 3 + [(5.0,)] * 700
    df = spark.createDataFrame(rows, "x double")
    got = exact_quantiles(df, ["x"], [0.25, 0.4, 0.5, 0.9], distinct_limit=0, buckets=4)
    vals = np.array([r[0] for r in rows])
    assert np.allclose(got["x"]["q"], np.percentile(vals, [25, 40, 50, 90]))


def test_exact_quantiles_over_all_magnitudes(spark):
    rng = np.random.default_rng(8)
    vals = np.concatenate([10.0 ** rng.uniform(-300, 300, 40_000), -(10.0 ** rng.uniform(-300, 300, 25_000)), [0.0] * 5])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = exact_quantiles(df, ["x"], PROBS, distinct_limit=0)
    assert np.allclose(got["x"]["q"], np.percentile(vals, [p * 100 for p in PROBS]), rtol=1e-12, atol=0)


def test_many_groups_and_one_large_one(spark):
    """A hundred thousand small groups, and one with more values than the limit, which alone is narrowed."""
    df = spark.range(200_000).selectExpr("cast(id % 100000 as string) as g", "cast(id div 100000 as double) as v")
    big = spark.range(30_000).selectExpr("'big' as g", "cast((id * 7919) % 30000 as double) as v")
    got = grouped_quantiles(df.unionByName(big), [0.5], distinct_limit=10_000).selectExpr("g", "n", "q[0] as q")
    assert got.filter("g <> 'big' and n = 2 and q = 0.5").count() == 100_000
    assert got.filter("g = 'big'").first().q == 14_999.5


def test_groups_without_values(spark):
    df = spark.createDataFrame([("a", None), (None, 1.0), ("b", float("nan"))], "g string, v double")
    assert grouped_quantiles(df, [0.5]).count() == 0
