"""Exploratory statistics: counts, shares, group means, trends, correlations, histograms, densities,
box-plot figures and top-k rankings, computed as the tables behind the usual charts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamis.operators.quantiles import exact_quantiles, grouped_quantiles
from tamis.runtime import checkpointed, join_sized


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """(col, n) per non-null value."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def category_shares(df: DataFrame, col: str, domain: list[str]) -> DataFrame:
    """(col, position, n, share) for every category of ``domain`` (empty ones give n = 0).

    share = n / rows with a category of ``domain``; null when there are none.
    """
    spark = df.sparkSession
    counts = df.filter(F.col(col).isin(domain)).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    dom = spark.createDataFrame([(v, i + 1) for i, v in enumerate(domain)], f"{col} string, position int")
    joined = dom.join(F.broadcast(counts), col, "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return joined.select(col, "position", "n", F.try_divide(F.col("n").cast("double"), total.cast("double")).alias("share"))


def group_mean(df: DataFrame, keys: list[str], value: str, n_name: str = "n", mean_name: str | None = None) -> DataFrame:
    """(keys..., n, mean) per non-null key combination; unweighted mean of the non-null values."""
    mean_name = mean_name or f"mean_{value}"
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond).groupBy(*keys).agg(F.count(value).alias(n_name), F.avg(value).alias(mean_name))


def monthly_trend(df: DataFrame, date: str, value: str) -> DataFrame:
    """(month_start, n, mean_<value>) per calendar month holding a row; months are not filled in."""
    return (df.filter(F.col(date).isNotNull())
            .groupBy(F.trunc(F.col(date), "month").alias("month_start"))
            .agg(F.count(value).alias("n"), F.avg(value).alias(f"mean_{value}")))


def trend_baseline(trend: DataFrame, mean_col: str) -> DataFrame:
    """(months, baseline): the mean of the monthly means, each month weighing the same."""
    return trend.agg(F.count(mean_col).alias("months"), F.avg(mean_col).alias("baseline"))


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank (a distributed take-ordered)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group; Spark limits each group before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).filter(F.col(rank_name) <= k)


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """(x, y, r) for every ordered pair: Pearson r over rows where both are non-null.

    Null with fewer than two such rows or a constant column over them; symmetric, r(x, x) = 1.
    Each row is expanded into one (pair, x, y) entry per unordered pair and aggregated by pair, so the
    aggregation stays small however many columns are correlated; partial aggregation leaves one row
    per pair and partition to shuffle.
    """
    spark = df.sparkSession
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    entries = F.array(*[F.struct(F.lit(k).alias("p"), F.col(columns[i]).cast("double").alias("x"),
                                 F.col(columns[j]).cast("double").alias("y"))
                        for k, (i, j) in enumerate(pairs)])
    long = df.select(F.inline(entries)).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = long.groupBy("p").agg(F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("c"),
                                  F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"))
    names = spark.createDataFrame([(k, columns[i], columns[j]) for k, (i, j) in enumerate(pairs)],
                                  "p int, x string, y string")
    joined = names.join(F.broadcast(stats), "p", "left")
    ok = (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    r = F.when(ok, F.when(F.col("x") == F.col("y"), F.lit(1.0)).otherwise(F.try_divide(F.col("c"), F.col("sx") * F.col("sy"))))
    upper = joined.select("x", "y", r.alias("r"))
    lower = upper.filter(F.col("x") != F.col("y")).select(F.col("y").alias("x"), F.col("x").alias("y"), "r")
    return upper.unionByName(lower)


def _auto_bins(n: int, vmin: float, vmax: float, q1: float, q3: float) -> tuple[float, float, int]:
    """(first_edge, last_edge, k) of the automatic equal-width binning: the smaller of the Sturges and
    Freedman-Diaconis widths (Sturges when the IQR is 0); a zero range becomes [v - 0.5, v + 0.5]."""
    first, last = float(vmin), float(vmax)
    if first == last:
        first, last = first - 0.5, last + 0.5
    sturges = (float(vmax) - float(vmin)) / (math.log2(n) + 1.0)
    fd = 2.0 * (q3 - q1) * n ** (-1.0 / 3.0)
    width = min(fd, sturges) if fd > 0 else sturges
    k = int(math.ceil((last - first) / width)) if width else 1
    return first, last, max(k, 1)


def _edge(i: Column, first: float, last: float, k: int) -> Column:
    step = (last - first) / k
    return F.when(i == k, F.lit(last)).otherwise(i.cast("double") * F.lit(step) + F.lit(first))


def histogram(df: DataFrame, col: str) -> DataFrame:
    """(bin, lo, hi, n): equal-width bins over [min, max], bin count chosen automatically.

    Bin i holds lo <= x < hi, the last bin also x = hi; every bin appears, counts sum to n.
    """
    spark = df.sparkSession
    x = F.col(col).cast("double")
    vals = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    schema = "bin int, lo double, hi double, n bigint"
    s = exact_quantiles(vals, ["x"], [0.25, 0.75]).get("x")
    if not s:
        return spark.createDataFrame([], schema)
    first, last, k = _auto_bins(s["n"], s["min"], s["max"], s["q"][0], s["q"][1])
    norm = k / (last - first)
    idx = F.floor((F.col("x") - F.lit(first)) * F.lit(norm)).cast("int")
    idx = F.when(idx >= k, F.lit(k - 1)).otherwise(idx)
    binned = vals.withColumn("i", idx)
    binned = binned.withColumn("i", F.when(F.col("x") < _edge(F.col("i"), first, last, k), F.col("i") - 1).otherwise(F.col("i")))
    binned = binned.withColumn("i", F.when((F.col("x") >= _edge(F.col("i") + 1, first, last, k)) & (F.col("i") != k - 1),
                                           F.col("i") + 1).otherwise(F.col("i")))
    counts = binned.groupBy("i").agg(F.count(F.lit(1)).alias("n"))
    bins = spark.range(k).select(F.col("id").cast("int").alias("i"))
    return (join_sized(bins, counts, "i", "left", k)
            .select((F.col("i") + 1).cast("int").alias("bin"), _edge(F.col("i"), first, last, k).alias("lo"),
                    _edge(F.col("i") + 1, first, last, k).alias("hi"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


# In bandwidths; exp(-x * x / 2) is zero beyond it.
_KERNEL_REACH = 38.7


def density(df: DataFrame, col: str, grid: int = 200) -> DataFrame:
    """(i, x, density): Gaussian kernel density on ``grid`` points from min to max, Scott bandwidth
    h = s n^(-1/5), scaled to the histogram's count scale (n times its bin width).

    Values are first reduced to (value, count), and each distinct one is weighed only at grid points within reach: further
    away the kernel is zero in double precision. The larger the table, the narrower the kernel, and the fewer these points.
    No rows when n < 2 or the sample standard deviation is 0.
    """
    spark = df.sparkSession
    x = F.col(col).cast("double")
    vals = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    schema = "i int, x double, density double"
    s = exact_quantiles(vals, ["x"], [0.25, 0.75]).get("x")
    if not s or s["n"] < 2 or not s["std"]:
        return spark.createDataFrame([], schema)
    first, last, k = _auto_bins(s["n"], s["min"], s["max"], s["q"][0], s["q"][1])
    width = (last - first) / k
    h = s["std"] * s["n"] ** (-1.0 / 5.0)
    lo, hi = float(s["min"]), float(s["max"])
    step = (hi - lo) / (grid - 1)
    weights = vals.groupBy("x").agg(F.count(F.lit(1)).alias("w"))
    at, reach = (F.col("x") - F.lit(lo)) / F.lit(step), _KERNEL_REACH * h / step
    first, last = F.ceil(at - reach).cast("int"), F.floor(at + reach).cast("int")
    near = F.sequence(F.greatest(first, F.lit(0)), F.least(last, F.lit(grid - 1)))
    # A value between two grid points that are both out of reach has none.
    points = weights.filter(first <= last).select("x", "w", F.explode(near).alias("i"))
    point = F.lit(lo) + F.col("i").cast("double") * F.lit(step)
    sums = points.groupBy("i").agg(F.sum(F.col("w") * F.exp(-F.pow(point - F.col("x"), 2) / F.lit(2.0 * h * h))).alias("s"))
    return (join_sized(spark.range(grid).select(F.col("id").cast("int").alias("i")), sums, "i", "left", grid)
            .select("i", point.alias("x"), (F.lit(width) * F.coalesce("s", F.lit(0.0)) / F.lit(h * math.sqrt(2.0 * math.pi))).alias("density")))


BOX_COLUMNS = ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_beyond"]


def box_stats(df: DataFrame, value: str, by: str | None = None, group_rows: int | None = None) -> DataFrame:
    """Box-plot figures of ``value``, for the whole table or per value of ``by``: n, linear quartiles, whiskers at the
    furthest values within 1.5 IQR of the quartiles, and n_beyond, the number of values outside the whiskers.

    Exact quartiles first, then one pass for whiskers and values beyond. ``group_rows`` is a proven bound on the number of
    groups; without it they are counted, so that the values of a few large groups never meet in one task to be sorted.
    Without ``by`` there is always one row; its n is 0 if there are no values.
    """
    group = F.col(by).cast("string") if by else F.lit("all")
    vals = df.select(group.alias("g"), F.col(value).cast("double").alias("v")).filter("g is not null and v is not null")
    q = grouped_quantiles(vals, [0.25, 0.5, 0.75]).select("g", "n", *[F.col("q")[i].alias(c) for i, c in enumerate(("q1", "median", "q3"))])
    q = checkpointed(q)
    reach = (F.col("q3") - F.col("q1")) * 1.5
    fences = q.select("g", (F.col("q1") - reach).alias("lo"), (F.col("q3") + reach).alias("hi"))
    whiskers = join_sized(vals, fences, "g", "inner", q.count() if group_rows is None else group_rows).groupBy("g").agg(
        F.min(F.when(F.col("v") >= F.col("lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("hi"), F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi"))).alias("n_beyond"))
    out = q.join(whiskers, "g")
    if by:
        return out.select(F.col("g").alias(by), *BOX_COLUMNS)
    # An aggregate without groups gives one row in any case.
    one = out.agg(*[F.first(c).alias(c) for c in BOX_COLUMNS])
    return one.withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
