"""Data-quality profiles: nulls, completeness, distributions, outliers and validity rules.

Each profile is one wide aggregate over the table (a second pass only where a statistic depends on an
earlier one, such as z-scores). Only one-row summaries, whose size depends on the number of columns and
not on the rows, are brought to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamis.operators.quantiles import exact_quantiles, moments


def _long_rows(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def _any_null(columns: list[str]) -> Column:
    found = F.lit(False)
    for c in columns:
        found = found | F.col(c).isNull()
    return found


def null_profile(df: DataFrame) -> tuple[dict, dict[str, int]]:
    """The figures of :func:`null_summary` and the nulls of each column, from one scan."""
    found = table_profile(df, df.columns, totals={"perfect": (~_any_null(df.columns)).cast("long")})
    perfect_rows, perfect_columns = found.totals["perfect"], sum(n == 0 for n in found.nulls.values())
    return {"rows": found.rows, "columns": len(df.columns), "null_cells": found.null_cells, "perfect_rows": perfect_rows,
            "rows_lost_if_strict_drop": found.rows - perfect_rows, "perfect_columns": perfect_columns,
            "columns_lost_if_strict_drop": len(df.columns) - perfect_columns}, found.nulls


def null_summary(df: DataFrame) -> DataFrame:
    """One row: rows, columns, null_cells, perfect_rows, rows_lost_if_strict_drop, perfect_columns,
    columns_lost_if_strict_drop."""
    figures = null_profile(df)[0]
    return df.sparkSession.createDataFrame([tuple(figures.values())], ", ".join(
        f"{c} {'int' if 'columns' in c else 'bigint'}" for c in figures))


def null_counts(df: DataFrame, stage: str | None = None) -> DataFrame:
    """(stage, column, n_null) for every column, zero counts included."""
    cols = df.columns
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(stage).cast("string").alias("stage"), F.lit(c).alias("column"),
                     F.col(f"_n{i}").cast("bigint").alias("n_null")) for i, c in enumerate(cols)]
    return _long_rows(agg, rows)


def completeness(df: DataFrame, overall_name: str = "overall") -> DataFrame:
    """(column, completeness) per column plus an overall row; 1 - null cells / cells, null when empty."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    total = sum((F.col(f"_n{i}") for i in range(len(cols))), F.lit(0))
    rows = [F.struct(F.lit(c).alias("column"),
                     (F.lit(1.0) - F.try_divide(F.col(f"_n{i}").cast("double"), F.col("_rows").cast("double"))).alias("completeness"))
            for i, c in enumerate(cols)]
    rows.append(F.struct(F.lit(overall_name).alias("column"),
                         (F.lit(1.0) - F.try_divide(total.cast("double"), (F.col("_rows") * len(cols)).cast("double"))).alias("completeness")))
    return _long_rows(agg, rows)


def grouped_completeness(df: DataFrame, key: Column, key_name: str, columns: list[str]) -> DataFrame:
    """Per key: rows, null_cells over ``columns`` and completeness = 1 - null_cells / (rows x columns)."""
    nulls = sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))
    return (df.groupBy(key.alias(key_name))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(nulls).cast("bigint").alias("null_cells"))
            .withColumn("completeness", F.lit(1.0) - F.col("null_cells") / (F.col("rows") * len(columns))))


STATISTICS = ("n", "mean", "std", "min", "p25", "median", "p75", "max")
DISTRIBUTION_SCHEMA = ("column string, n bigint, mean double, std double, min double, p25 double, "
                       "median double, p75 double, max double")


def describe(df: DataFrame, columns: list[str], approx: bool = False, accuracy: int = 10000,
             known: dict[str, dict] | None = None) -> DataFrame:
    """n, mean, std (sample), min, p25, median, p75, max per column with at least one non-null value.

    Quartiles are exact linear ones by default (:mod:`tamis.operators.quantiles`, which never gathers a large column's
    values in one task); ``approx`` uses ``percentile_approx`` with rank error at most n / ``accuracy`` in a single pass.
    ``known`` holds the columns' moments if a profile has found them.
    """
    cols = [c for c in columns if c in df.columns]
    if not cols:
        return df.sparkSession.createDataFrame([], DISTRIBUTION_SCHEMA)
    if not approx:
        stats = exact_quantiles(df, cols, [0.25, 0.5, 0.75], known=known)
        rows = [(c, *[stats[c][k] for k in ("n", "mean", "std", "min")], *stats[c]["q"], stats[c]["max"]) for c in cols if c in stats]
        return df.sparkSession.createDataFrame(rows, DISTRIBUTION_SCHEMA)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).cast("array<double>")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"),
                 F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"), q.alias(f"q{i}")]
    agg = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").cast("bigint").alias("n"), F.col(f"mean{i}").alias("mean"),
                     F.col(f"std{i}").alias("std"), F.col(f"min{i}").alias("min"),
                     F.col(f"q{i}")[0].alias("p25"), F.col(f"q{i}")[1].alias("median"), F.col(f"q{i}")[2].alias("p75"),
                     F.col(f"max{i}").alias("max"))
            for i, c in enumerate(cols)]
    return _long_rows(agg, rows).filter(F.col("n") > 0)


def approx_distinct(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(column, n_distinct_est): HyperLogLog++ estimate of distinct non-null values per column.

    Each cell becomes a (column, 64-bit hash) entry and the sketches are built per column by a grouped
    aggregate, so one aggregation buffer holds one sketch rather than one per column.
    """
    cols = df.columns
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("h"))
        for c in cols])))
    est = cells.groupBy("column").agg(F.approx_count_distinct("h", rsd).cast("double").alias("n_distinct_est"))
    return est


def zscore_outliers(df: DataFrame, columns: list[str], z: float = 3.0, min_n: int = 10, known: TableProfile | None = None) -> DataFrame:
    """(column, n_outliers, rate) for columns with at least ``min_n`` values and a positive sample std.

    A value is an outlier when |x - mean| / std > z; rate divides by all rows of the table, nulls included. The moments
    come first, from ``known`` if a profile has found them, and are inlined into the counting pass.
    """
    spark = df.sparkSession
    schema = "column string, n_outliers bigint, rate double"
    cols = [c for c in columns if c in df.columns]
    if not cols:
        return spark.createDataFrame([], schema)
    known = known or table_profile(df, cols, cols)
    eligible = [(i, c) for i, c in enumerate(cols) if known.moments[c]["n"] >= min_n and (known.moments[c]["std"] or 0) > 0]
    if not eligible:
        return spark.createDataFrame([], schema)
    counts = df.agg(*[F.count_if(F.abs((F.col(c) - F.lit(known.moments[c]["mean"])) / F.lit(known.moments[c]["std"])) > z).alias(f"o{i}")
                      for i, c in eligible])
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"o{i}").cast("bigint").alias("n_outliers"),
                     (F.col(f"o{i}") / F.lit(float(known.rows))).alias("rate"))
            for i, c in eligible]
    return _long_rows(counts, rows)


@dataclass(frozen=True)
class Rule:
    """A validity rule: it passes when no row satisfies ``violation``."""

    name: str
    violation: Column


@dataclass(frozen=True)
class TableProfile:
    """What one scan tells about a table: figures per column, rules broken and sums of counters."""

    rows: int
    nulls: dict[str, int]
    moments: dict[str, dict]
    violations: dict[str, int]
    totals: dict[str, int]

    @property
    def null_cells(self) -> int:
        return sum(self.nulls.values())

    def completeness(self) -> dict[str, float | None]:
        """Share of cells that are not null, per column and ``overall``; null for an empty table."""
        cells = {"overall": (self.null_cells, self.rows * len(self.nulls))} | {c: (n, self.rows) for c, n in self.nulls.items()}
        return {c: 1.0 - n / of if of else None for c, (n, of) in cells.items()}


def table_profile(df: DataFrame, columns: list[str], numeric: list[str] = (), rules: list[Rule] = (),
                  totals: dict[str, Column] | None = None) -> TableProfile:
    """Fills a :class:`TableProfile` in one scan: nulls of ``columns``, moments of ``numeric`` ones, rows that break a rule, and
    sums of the expressions in ``totals``. The driver gets one row."""
    found = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.struct(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).alias("nulls"),
        F.struct(F.lit(0), *[F.struct(*moments(c)).alias(c) for c in numeric]).alias("moments"),
        F.struct(F.lit(0), *[F.count_if(F.coalesce(r.violation, F.lit(False))).alias(r.name) for r in rules]).alias("violations"),
        F.struct(F.lit(0), *[F.coalesce(F.sum(x), F.lit(0)).alias(c) for c, x in (totals or {}).items()]).alias("totals"),
    ).first().asDict(recursive=True)
    return TableProfile(found["rows"], found["nulls"], {c: found["moments"][c] for c in numeric},
                        {r.name: found["violations"][r.name] for r in rules}, {c: found["totals"][c] for c in totals or {}})


def validate(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """(rule, passed): 1 when no row violates the rule, else 0; an empty table passes every rule."""
    agg = df.agg(*[F.count_if(F.coalesce(r.violation, F.lit(False))).alias(f"v{i}") for i, r in enumerate(rules)])
    return _long_rows(agg, [F.struct(F.lit(r.name).alias("rule"), (F.col(f"v{i}") == 0).cast("int").alias("passed"))
                            for i, r in enumerate(rules)])


def validate_by(df: DataFrame, key: str, rules: list[Rule]) -> DataFrame:
    """(key, rule, passed) per group of ``key``: the rules evaluated on each group's rows."""
    agg = df.groupBy(key).agg(*[F.count_if(F.coalesce(r.violation, F.lit(False))).alias(f"v{i}")
                                for i, r in enumerate(rules)])
    return agg.select(key, F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), (F.col(f"v{i}") == 0).cast("int").alias("passed"))
        for i, r in enumerate(rules)])).alias("r")).select(key, "r.*")


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, n_distinct, values): distinct non-null values as text, numbers in numeric order, texts by code point.

    Distinct (column, value) rows are taken first, so only they meet in a column's array.
    """
    cells = [F.struct(F.lit(i).alias("i"), F.lit(c).alias("column"), F.col(c).cast("string").alias("value"),
                      (F.lit(None) if t == "string" else F.col(c)).cast("double").alias("number"))
             for i, (c, t) in enumerate(df.select(*columns).dtypes)]
    rows = df.select(F.inline(F.array(*cells))).filter("value is not null").distinct()
    found = rows.groupBy("i").agg(F.array_sort(F.collect_list(F.struct("number", "value"))).alias("found"))
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "i int, column string")
    values = F.coalesce(F.transform("found", lambda x: x["value"]), F.array().cast("array<string>"))
    return (names.join(found, "i", "left").withColumn("values", values)
            .select("column", F.size("values").cast("bigint").alias("n_distinct"), "values"))
