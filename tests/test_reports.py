"""Reports over a small folder of tables, recomputed with pandas from the tables they start from."""

import math

import numpy as np
import pandas as pd
import pytest

from tamis import schema as S
from tamis.operators import profile
from tamis.plans import queries


def test_trend_by_service_adds_up(spark, small_dir):
    by_service = queries.monthly_delay_trend_by_service(spark, small_dir).toPandas()
    rows = queries.clean_punctuality_table(spark, small_dir).toPandas()
    rows["month_start"] = pd.to_datetime(rows["date"]).dt.to_period("M").dt.start_time.dt.date
    expected = rows.groupby(["month_start", "service"], dropna=False)["arr_all"].agg(["count", "mean"])
    got = by_service.set_index(["month_start", "service"]).reindex(expected.index)
    assert len(by_service) == len(expected) and (got["n"] == expected["count"]).all()
    pd.testing.assert_series_equal(got["mean_arr_all"], expected["mean"], check_names=False)


def test_crisis_periods_cover_each_high_month_once(spark, small_dir):
    trend = queries.monthly_delay_trend(spark, small_dir).toPandas().sort_values("month_start")
    high = trend[trend["mean_arr_all"] > trend["mean_arr_all"].mean() + 1e-6]
    periods, last = [], None
    for month, mean in zip(pd.PeriodIndex(pd.to_datetime(high["month_start"]), freq="M"), high["mean_arr_all"]):
        if last is None or month != last + 1:
            periods.append([])
        periods[-1].append((month, mean))
        last = month
    got = queries.delay_crisis_periods(spark, small_dir).toPandas().sort_values("period_start")
    assert list(got["months"]) == [len(p) for p in periods]
    assert [str(d)[:7] for d in got["peak_month"]] == [str(max(p, key=lambda x: (x[1], -x[0].ordinal))[0]) for p in periods]


def test_conflict_detail_names_the_differing_fields(spark, small_dir):
    rows = queries.clean_punctuality_table(spark, small_dir).toPandas().dropna(subset=S.MERGE_KEY)
    expected = {}
    for key, group in rows.groupby(S.MERGE_KEY):
        for field in set(S.CLEANED_COLUMNS) - set(S.MERGE_KEY):
            n = group[field].nunique(dropna=False)
            if n > 1:
                expected[(*key, field)] = n
    got = queries.route_month_conflict_detail(spark, small_dir).collect()
    assert {(*[r[c] for c in S.MERGE_KEY], r.field): r.n_values for r in got} == expected


def test_streams_read_a_table_of_many_files(spark, small_dir, scratch):
    table = f"{scratch}/punctuality_revisions.parquet"
    spark.read.parquet(f"{small_dir}/punctuality_revisions.parquet").repartition(5).write.parquet(table)
    for report in (queries.stream_validate_deliveries, queries.stream_station_vocabulary):
        one, many = (sorted(map(str, report(spark, d).collect())) for d in (small_dir, scratch))
        assert one and one == many


def test_column_kinds_follow_the_cleaned_table(spark, monkeypatch):
    monkeypatch.setattr(queries, "cleaned_table", lambda *_: spark.createDataFrame([], "season string, n_sched double"))
    got = queries.select_columns_by_kind(spark, "unused").collect()
    assert [tuple(r) for r in got] == [("season", 1, False, "label"), ("n_sched", 2, True, "measure")]


def test_distinct_profile_lists_all_values(spark, small_dir):
    got = {r["column"]: r for r in queries.distinct_profile(spark, small_dir).collect()}
    typed, cleaned = queries.typed_punctuality(spark, small_dir).toPandas(), queries.clean_punctuality_table(spark, small_dir).toPandas()
    for table, columns in ((typed, S.LABEL_COLUMNS), (cleaned, ["year", "month"])):
        for c in columns:
            expected = [str(v) for v in sorted(table[c].dropna().unique())]
            assert got[c]["values"] == expected and got[c]["n_distinct"] == len(expected)


def test_distinct_values_of_an_empty_column(spark):
    got = profile.distinct_values(spark.createDataFrame([(None, 10), (None, 9)], "a string, b int"), ["a", "b"]).collect()
    assert [tuple(r) for r in sorted(got)] == [("a", 0, []), ("b", 2, ["9", "10"])]


def test_grouped_box_figures(spark, small_dir):
    rows = queries.clean_punctuality_table(spark, small_dir).toPandas()
    got = {(r.group_by, r.group_value): r for r in queries.grouped_box_stats(spark, small_dir).collect()}
    seen = 0
    for by, value in (("season", "arr_all"), ("service", "cancellation_rate")):
        for group, series in rows.groupby(by)[value]:
            series = series.dropna().sort_values()
            if len(series):
                r, (q1, q2, q3) = got[by, group], np.percentile(series, [25, 50, 75])
                inside = series[(series >= q1 - 1.5 * (q3 - q1)) & (series <= q3 + 1.5 * (q3 - q1))]
                assert np.allclose([r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker], [q1, q2, q3, inside.min(), inside.max()])
                assert (r.n, r.n_beyond) == (len(series), len(series) - len(inside))
                seen += 1
    assert seen == len(got)


def test_late_deliveries(spark, small_dir):
    lines = queries.stream_validate_deliveries(spark, small_dir).toPandas()
    got = {r.delivery_id: r for r in queries.late_delivery_report(spark, small_dir).collect()}
    assert set(got) == set(lines["delivery_id"])
    for delivery, own in lines.groupby("delivery_id"):
        accepted = own[own["accepted"]]
        closed = pd.to_datetime(accepted["date"]).dt.to_period("M").dt.end_time.dt.ceil("D")
        lags = [(r - c) // pd.Timedelta(days=1) for r, c in zip(accepted["received_at"], closed)]
        r = got[delivery]
        assert (r.lines, r.accepted_lines, r.months) == (len(own), len(accepted), accepted["date"].nunique())
        assert (r.min_lag_days, r.max_lag_days) == (min(lags, default=None), max(lags, default=None))
        assert r.late_lines == sum(lag > 90 for lag in lags)


def export_lines(spark, folder, dates):
    """Export files with made-up trains, one line for each date."""
    lines = [";".join(S.EXPORT_HEADERS)] + [";".join([d, "National", f"Gare {k % 7}A", f"Halte {k % 6}B", "60", str(k)] + [""] * 20)
                                            for k, d in enumerate(dates)]
    (spark.createDataFrame([("a.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
     .write.parquet(f"{folder}/csv_export_lines.parquet"))
