"""Algebraic recovery of missing delays and group-median repair of impossible counts.

The repairs work in layers, each on the values that the one before it left. A layer needs the median of every group, and
that depends on the repaired columns alone. So the table is read once to count how often each combination of these
columns occurs in each group; the layers run on these counts, and all their medians are then joined to the table at once.

Medians come from ``groupBy`` with partial aggregation, not from a window over the group: a route that holds a large share
of all rows is never gathered into one task. The medians (one row per group) are broadcast when the number of groups is
known to be small, else joined by a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamis.runtime import checkpointed, join_sized


def recover_subset_mean(df: DataFrame, late: str, overall: str, n: str, total: str,
                        flag: str) -> DataFrame:
    """Fill a missing average of late trains: late = overall * total / n.

    Applies where ``late`` is null, ``overall`` and ``n`` are non-null and n > 0; the flag is true on
    those rows even when the filled value is null (null ``total``). Non-null values are never changed.
    """
    cond = F.col(late).isNull() & F.col(overall).isNotNull() & F.col(n).isNotNull() & (F.col(n) > 0)
    value = F.try_divide(F.col(overall) * F.col(total), F.col(n))
    return df.withColumns({
        late: F.when(cond, value).otherwise(F.col(late)),
        flag: F.coalesce(cond, F.lit(False)),
    })


def recover_overall_mean(df: DataFrame, overall: str, late: str, n: str, total: str,
                         flag: str) -> DataFrame:
    """Fill a missing average of all trains: overall = late * n / total (null when total is 0 or null).

    Applies where ``overall`` is null and ``late`` and ``n`` are non-null; the flag marks those rows.
    """
    cond = F.col(overall).isNull() & F.col(late).isNotNull() & F.col(n).isNotNull()
    value = F.try_divide(F.col(late) * F.col(n), F.col(total))
    return df.withColumns({
        overall: F.when(cond, value).otherwise(F.col(overall)),
        flag: F.coalesce(cond, F.lit(False)),
    })


@dataclass(frozen=True)
class MedianRepair:
    """Replace ``column`` where ``bad`` holds by the group median of ``column`` over rows where ``donor``
    holds. Null is neither an offender nor a donor; an offender without donors becomes null."""

    column: str
    bad: Column
    donor: Column


Layer = tuple[str, list[MedianRepair]]


def _apply(df: DataFrame, k: int, repairs: list[MedianRepair]) -> DataFrame:
    """Layer ``k`` on rows that hold its medians; adds the number of replaced cells as ``_fixed_k``."""
    bad = [F.coalesce(r.bad, F.lit(False)) for r in repairs]
    return df.withColumns({f"_fixed_{k}": sum((b.cast("int") for b in bad), F.lit(0))} | {
        r.column: F.when(b, F.col(f"_median_{k}_{i}")).otherwise(F.col(r.column)) for i, (r, b) in enumerate(zip(repairs, bad))})


def repair_in_layers(df: DataFrame, layers: list[Layer], columns: list[str], keys: list[str],
                     group_rows: int | None = None) -> DataFrame:
    """Repairs ``df`` layer by layer; the repairs of one layer see the output of the layer before.

    A layer is a name and its repairs; the name becomes a column with the number of cells replaced in the row, summed over
    layers of one name. ``columns`` are all columns that the repairs change or compare. Rows with a null key have no group,
    so their offenders become null. ``group_rows`` is a proven bound on the number of groups.
    """
    counts = checkpointed(df.dropna(subset=keys).groupBy(*keys, *columns).agg(F.count(F.lit(1)).alias("_n")))
    medians = None
    for k, (_, repairs) in enumerate(layers):
        found = checkpointed(counts.groupBy(*keys).agg(*[
            F.percentile(F.when(r.donor, F.col(r.column)), 0.5, F.col("_n")).alias(f"_median_{k}_{i}")
            for i, r in enumerate(repairs)]))
        medians = found if medians is None else medians.join(found, keys)
        if k + 1 < len(layers):
            counts = _apply(join_sized(counts, found, keys, "left", group_rows), k, repairs).select(*keys, *columns, "_n")
    out = join_sized(df, medians, keys, "left", group_rows)
    for k, (_, repairs) in enumerate(layers):
        out = _apply(out, k, repairs)
    fixed = {name: sum((F.col(f"_fixed_{k}") for k, layer in enumerate(layers) if layer[0] == name), F.lit(0)) for name, _ in layers}
    return out.select(*df.columns, *[total.alias(name) for name, total in fixed.items()])


def repair_with_group_median(df: DataFrame, repairs: list[MedianRepair], keys: list[str], counter: str,
                             group_rows: int | None = None, bound: str | None = None) -> DataFrame:
    """One layer of repairs; ``bound`` is a column that they compare with but don't change."""
    columns = list(dict.fromkeys([r.column for r in repairs] + ([bound] if bound else [])))
    return repair_in_layers(df, [(counter, repairs)], columns, keys, group_rows)


def negative_repairs(columns: list[str]) -> list[MedianRepair]:
    """A value below 0 becomes the group median of the column's values that are 0 or more."""
    return [MedianRepair(c, F.col(c) < 0, F.col(c) >= 0) for c in columns]


def over_bound_repairs(columns: list[str], bound: str) -> list[MedianRepair]:
    """A value above its own row's bound becomes the group median over rows within their bound."""
    return [
        MedianRepair(
            c,
            F.col(c).isNotNull() & F.col(bound).isNotNull() & (F.col(c) > F.col(bound)),
            F.col(c).isNotNull() & F.col(bound).isNotNull() & (F.col(c) <= F.col(bound)),
        )
        for c in columns
    ]


def hierarchy_repair(upper: str, lower: str) -> MedianRepair:
    """``lower`` (a stricter threshold count) above ``upper`` becomes the group median over rows where
    it is not."""
    both = F.col(upper).isNotNull() & F.col(lower).isNotNull()
    return MedianRepair(lower, both & (F.col(lower) > F.col(upper)), both & (F.col(lower) <= F.col(upper)))


def hierarchy_layers(chain: list[str], counter: str) -> list[Layer]:
    """Repairs each consecutive pair of ``chain`` in turn: n_15 >= n_30, then n_30 >= n_60 on the repaired n_30."""
    return [(counter, [hierarchy_repair(upper, lower)]) for upper, lower in zip(chain, chain[1:])]
