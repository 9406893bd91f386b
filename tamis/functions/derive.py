"""Derived figures: season, delay category, guarded ratios and null-skipping row sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meteorological seasons by calendar month.
SEASON_OF_MONTH = {
    12: "winter", 1: "winter", 2: "winter",
    3: "spring", 4: "spring", 5: "spring",
    6: "summer", 7: "summer", 8: "summer",
    9: "autumn", 10: "autumn", 11: "autumn",
}
SEASON_ORDER = ["winter", "spring", "summer", "autumn"]

# Arrival-delay categories: right-closed intervals with these upper edges (minutes); above the last
# edge is 'severe'. Exactly 0 is 'early' and exactly 30 is 'moderate'.
DELAY_EDGES = [0.0, 5.0, 15.0, 30.0]
DELAY_LABELS = ["early", "on_time", "slight", "moderate", "severe"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season(month: Column | str) -> Column:
    m = _col(month)
    expr = None
    for name in SEASON_ORDER:
        months = [k for k, v in SEASON_OF_MONTH.items() if v == name]
        expr = F.when(m.isin(months), name) if expr is None else expr.when(m.isin(months), name)
    return expr


def delay_category(x: Column | str, edges: list[float] | None = None, labels: list[str] | None = None) -> Column:
    """Right-closed bucketing: labels[i] for edges[i-1] < x <= edges[i]; null stays null."""
    x = _col(x)
    edges = edges or DELAY_EDGES
    labels = labels or DELAY_LABELS
    expr = F.when(x <= edges[0], labels[0])
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(x <= edge, label)
    return expr.when(x > edges[-1], labels[-1])


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, null when den is 0 or either side is null."""
    return F.try_divide(_col(num), _col(den))


def complement_ratio(num: Column | str, den: Column | str) -> Column:
    """1 - num / den, null when den is 0 or either side is null; not clamped."""
    return F.lit(1.0) - F.try_divide(_col(num), _col(den))


def row_sum(cols: list[str]) -> Column:
    """Left-to-right sum of the columns with nulls counted as 0 (0 when all are null)."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    return total
