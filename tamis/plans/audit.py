"""The audit trail of a cleaning run: every counter, rate and check as (metric, value, category, reason).

The report's size depends on the number of columns and rules, not on the rows. One scan of the raw export and three of the
cleaned table fill it: a profile, the outliers beyond its means, and the quartiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamis import schema as S
from tamis.operators import profile
from tamis.operators.matching import cluster_summary
from tamis.plans.rail import CleaningRun

REPORT_SCHEMA = "seq int, metric string, value double, value_text string, category string, reason string"


def _ratio(a, b):
    return a / b if b else None


def table_metrics(run: CleaningRun) -> dict[str, list[tuple]]:
    """{category: [(metric, value, reason)]} of everything that the cleaned table and its step counters tell."""
    figures = run.figures
    counts, complete = run.run_counters(), figures.completeness()
    columns = S.NUMERIC_COLUMNS + S.RATE_COLUMNS
    spread = profile.describe(run.cleaned, S.DISTRIBUTION_COLUMNS, known=figures.moments).collect()
    outliers = profile.zscore_outliers(run.cleaned, columns, known=figures).collect()
    return {
        "data_recovery": [(f"values_filled_{f.removesuffix('_recovered')}", counts[f], "filled from the other delay and the counts")
                          for f in S.RECOVERY_FLAGS],
        "data_correction": [
            ("values_fixed_negative", counts["values_fixed_negative"], "negative counts set to the route median"),
            ("values_fixed_count_vs_scheduled", counts["values_fixed_count_vs_scheduled"], "counts above scheduled set to the route median"),
            ("values_fixed_delay_hierarchy", counts["values_fixed_delay_hierarchy"], "delay hierarchy breaks set to the route median")],
        "quality_score": [("overall_completeness", complete["overall"], "1 - null cells / cells")],
        "completeness_per_column": [(f"completeness__{c}", complete[c], "1 - nulls / rows") for c in S.CLEANED_COLUMNS],
        "numeric_distribution": [(f"dist__{r['column']}__{stat}", r[stat], "summary statistic") for r in spread for stat in profile.STATISTICS],
        "outlier_analysis": [(f"outlier_rate__{r['column']}", r["rate"], "share of rows with |z| > 3") for r in outliers],
        "validity_checks": [(f"validity__{rule}", int(not broken), "1 when no row breaks the rule") for rule, broken in figures.violations.items()],
        "final_state": [("final_rows", figures.rows, "rows of the cleaned table"),
                        ("final_null_total", figures.null_cells, "null cells of the cleaned table")],
    }


def compare_runs(before: CleaningRun, after: CleaningRun) -> DataFrame:
    """(metric, before, after): the metrics of two runs' cleaned tables, side by side; null where a run has no value."""
    sides = [{m: v for rows in table_metrics(run).values() for m, v, _ in rows} for run in (before, after)]
    rows = [(m, *[None if side.get(m) is None else float(side[m]) for side in sides]) for m in dict.fromkeys([*sides[0], *sides[1]])]
    return before.spark.createDataFrame([r for r in rows if r[1:] != (None, None)], "metric string, before double, after double")


def audit_report(run: CleaningRun) -> DataFrame:
    rows: list[tuple] = []

    def add(metric, value, category, reason, text=None):
        rows.append((len(rows) + 1, metric, None if value is None else float(value), text, category, reason))

    def add_all(category):
        for metric, value, reason in metrics[category]:
            add(metric, value, category, reason)

    metrics = table_metrics(run)
    init, nulls = profile.null_profile(run.raw)
    add("initial_rows", init["rows"], "initial_state", "rows of the export as read")
    add("initial_columns", init["columns"], "initial_state", "columns of the export as read")
    add("initial_null_total", init["null_cells"], "initial_state", "null cells, missing-value words included")
    add("perfect_rows", init["perfect_rows"], "initial_state", "rows without any null")
    add("rows_lost_if_strict_dropna", init["rows_lost_if_strict_drop"], "initial_state", "rows a strict drop would lose")
    add("perfect_columns", init["perfect_columns"], "initial_state", "columns without any null")
    add("cols_lost_if_strict_dropna", init["columns_lost_if_strict_drop"], "initial_state", "columns a strict drop would lose")
    for column, n in nulls.items():
        add(f"initial_null__{column}", n, "initial_null_per_column", "null cells before cleaning")

    for c in S.COMMENT_COLUMNS:
        add("column_dropped", None, "cleaning", "free-text comments carry no figures", text=c)
    add("columns_dropped_total", len(S.COMMENT_COLUMNS), "cleaning", "comment columns dropped")
    stages = run.stage_counts()
    add("rows_dropped_duplicates", stages["raw"] - stages["deduplicated"], "cleaning", "exact repeated records")
    add("rows_dropped_critical_nan", stages["deduplicated"] - stages["key_complete"], "cleaning", "records lacking a key field")

    summ = cluster_summary(run.clusters, run.threshold, len(run.station_columns)).first()
    add("stationclusters_total", summ["clusters"], "station_clustering", "clusters of cleaned spellings")
    add("stationclusters_with_merge", summ["clusters_with_merge"], "station_clustering", "clusters merging several spellings")
    add("station_variants_merged", summ["variants_merged"], "station_clustering", "spellings absorbed into another")
    add("station_fuzzy_threshold", summ["threshold"], "station_clustering", "minimum similarity score of a merge")
    add("station_columns_processed", summ["station_columns"], "station_clustering", "columns detected as stations")

    k = run.run_counters()
    add_all("data_recovery")
    recovered = sum(k[f] for f in S.RECOVERY_FLAGS)
    add("null_post_recovery", k["null_post_recovery"], "recovery_summary", "nulls left after recovery")
    add("null_recovered_algebraic", recovered, "recovery_summary", "cells filled by recovery")
    add("algebraic_recovery_rate", recovered / max(init["null_cells"], 1), "recovery_summary", "share of initial nulls recovered")

    raw = stages["raw"]
    add("row_retention_rate", _ratio(stages["final"], raw), "pipeline_summary", "final rows over rows read")
    add("pct_rows_lost_dedup", _ratio(stages["raw"] - stages["deduplicated"], raw), "pipeline_summary", "share lost to deduplication")
    add("pct_rows_lost_critical_nan", _ratio(stages["deduplicated"] - stages["key_complete"], raw), "pipeline_summary",
        "share lost to missing keys")
    add("cols_added_feature_eng", len(S.DERIVED_COLUMNS), "pipeline_summary", "derived columns")

    for category in ("data_correction", "quality_score", "completeness_per_column", "numeric_distribution", "outlier_analysis",
                     "validity_checks"):
        add_all(category)
    checks = [passed for _, passed, _ in metrics["validity_checks"]]
    add("validity_checks_passed", sum(checks), "validity_checks", "rules passed")
    add("validity_checks_total", len(checks), "validity_checks", "rules evaluated")

    total = k["values_fixed_negative"] + k["values_fixed_count_vs_scheduled"] + k["values_fixed_delay_hierarchy"]
    cells = k["final_rows"] * len(S.CLEANED_COLUMNS)
    add("total_corrections", total, "pipeline_effectiveness", "cells changed by the repairs")
    add("total_recovered_cells", recovered, "pipeline_effectiveness", "cells filled by recovery")
    add("correction_rate_per_cell", _ratio(total, cells), "pipeline_effectiveness", "corrections over final cells")
    add("recovery_vs_initial_null", recovered / max(init["null_cells"], 1), "pipeline_effectiveness",
        "recovered cells over initial nulls")

    (rows_left, nulls_left) = metrics["final_state"]
    add(*rows_left[:2], "final_state", rows_left[2])
    add("final_columns", len(S.CLEANED_COLUMNS), "final_state", "columns of the cleaned table")
    add(*nulls_left[:2], "final_state", nulls_left[2])
    add("total_rows_removed", raw - k["final_rows"], "final_state", "rows removed by cleaning")

    report = run.spark.createDataFrame(rows, REPORT_SCHEMA)
    return report.withColumn("value_text", F.coalesce("value_text", F.col("value").cast("string")))
