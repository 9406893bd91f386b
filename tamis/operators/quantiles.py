"""Exact linear quantiles of any number of groups, without gathering a large group's values in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation buffer. That is cheap for few
distinct values (counts, rounded shares) and unbounded for a continuous measure over a very large table. Groups with more
distinct values than a limit therefore find each order statistic by narrowing: every pass counts the values of the
current interval in buckets, keeps the bucket that holds the wanted rank with its actual least and largest value as the
next interval, and stops when an interval holds one value. The intervals of all groups are rows of one small table, so
the driver sees none of them.

Buckets have equal width once an interval's ends are within a factor of two, and equal width in the logarithm before
that, so values of any magnitude take a handful of passes. The quantile at q is linear between the order statistics at
floor(h) and ceil(h), h = (n - 1) q, as numpy's default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamis.runtime import checkpointed, join_sized

DISTINCT_LIMIT = 1_000_000
BUCKETS = 2048


def moments(value: str) -> list[Column]:
    """n, mean, std (sample; null when n = 1), min and max of a column as doubles."""
    x = F.col(value).cast("double")
    return [F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max")]


def grouped_quantiles(values: DataFrame, probs: list[float], stats: DataFrame | None = None,
                      distinct_limit: int = DISTINCT_LIMIT, buckets: int = BUCKETS) -> DataFrame:
    """(g, n, mean, std, min, max, q) of each group of a table (g, v); ``q`` are the quantiles in the order of ``probs``.

    Null groups, null values and NaN are left out. ``stats`` saves a pass where the moments per group are known.
    """
    values = values.select("g", F.col("v").cast("double").alias("v")).filter("g is not null and v is not null and not isnan(v)")
    if stats is None:
        stats = checkpointed(values.groupBy("g").agg(*moments("v")))
    groups, largest = stats.agg(F.count(F.lit(1)), F.max("n")).first()
    few, many = values, None
    if (largest or 0) > distinct_limit:
        # Only groups with many rows can have many values.
        big = join_sized(values, stats.filter(F.col("n") > distinct_limit).select("g"), "g", "left_semi", groups)
        distinct = checkpointed(big.groupBy("g").agg(F.approx_count_distinct("v", 0.05).alias("d")).filter(F.col("d") > distinct_limit))
        few = join_sized(values, distinct.select("g"), "g", "left_anti", groups)
        many = join_sized(values, distinct.select("g"), "g", "left_semi", groups)
    found = few.groupBy("g").agg(F.percentile("v", probs).alias("q"))
    if many is not None:
        found = found.unionByName(_by_narrowing(many, stats.join(distinct.select("g"), "g"), probs, buckets, groups))
    return stats.join(found, "g")


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], known: dict[str, dict] | None = None,
                    **options) -> dict[str, dict]:
    """{column: {n, mean, std, min, max, q}} for every column that holds a value; ``known`` gives their moments, if found before."""
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("g"), F.col(c).cast("double").alias("v")) for c in columns])))
    stats = known and df.sparkSession.createDataFrame(
        [(c, *[known[c][k] for k in ("n", "mean", "std", "min", "max")]) for c in columns],
        "g string, n bigint, mean double, std double, min double, max double")
    return {r["g"]: r.asDict() for r in grouped_quantiles(values, probs, stats, **options).collect()}


def _magnitude(v: Column) -> Column:
    """Signed logarithm in the order of ``v``: logarithms of positive doubles lie between -745 and 710."""
    return F.coalesce(F.signum(v) * (F.least(F.ln(F.abs(v)), F.lit(710.0)) + 746), F.lit(0.0))


def _by_narrowing(values: DataFrame, stats: DataFrame, probs: list[float], buckets: int, groups: int) -> DataFrame:
    """(g, q) of the groups of ``stats``; see the module's description."""
    def position(p: float) -> Column:
        return (F.col("n") - 1) * F.lit(p)

    ranks = F.array_distinct(F.array(*[f(position(p)) for p in probs for f in (F.floor, F.ceil)]))
    at = checkpointed(stats.select("g", F.explode(ranks).alias("rank"), F.col("min").alias("lo"), F.col("max").alias("hi"),
                                   F.lit(0).cast("long").alias("below")))
    lo, hi = F.col("lo"), F.col("hi")
    wide = ((lo <= 0) & (hi >= 0)) | ~F.coalesce(F.try_divide(lo, hi), F.lit(0.0)).between(0.5, 2)
    v, first, last = (F.when(wide, _magnitude(x)).otherwise(x) for x in (F.col("v"), lo, hi))
    # Both ends of an interval fall into different buckets, so every pass narrows it.
    bucket = F.least(F.floor((v - first) / (last - first) * buckets), F.lit(buckets - 1))
    upto = F.col("below") + F.sum("k").over(Window.partitionBy("g", "rank").orderBy("b"))
    while not at.filter("lo < hi").isEmpty():
        inside = join_sized(values, at.filter("lo < hi"), "g", "inner", groups * 2 * len(probs)).filter("v >= lo and v <= hi")
        counts = (inside.groupBy("g", "rank", "below", bucket.alias("b"))
                  .agg(F.count(F.lit(1)).alias("k"), F.min("v").alias("least"), F.max("v").alias("most")))
        narrowed = (counts.withColumn("upto", upto).filter("upto > rank and upto - k <= rank")
                    .select("g", "rank", F.col("least").alias("lo"), F.col("most").alias("hi"), F.expr("upto - k").alias("below")))
        at = checkpointed(at.filter("lo = hi").unionByName(narrowed))
    known = at.groupBy("g").agg(F.map_from_entries(F.collect_list(F.struct("rank", "lo"))).alias("values")).join(stats.select("g", "n"), "g")

    def quantile(p: float) -> Column:
        h = position(p)
        low, high = (F.element_at("values", f(h)) for f in (F.floor, F.ceil))
        return low + (high - low) * (h - F.floor(h))

    return known.select("g", F.array(*map(quantile, probs)).alias("q"))
