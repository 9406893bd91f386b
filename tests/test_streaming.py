import os

import pytest
from pyspark.sql import functions as F

from tamis import schema as S
from tamis.operators.upsert import latest_per_key
from tamis.functions.text import clean_spelling, is_valid_spelling
from tamis.streaming import deliveries as D


@pytest.fixture(scope="module")
def landing(spark, small_dir, tmp_path_factory):
    """Delivery files split out of the revisions table: one Parquet file per group of deliveries."""
    rev = spark.read.parquet(os.path.join(small_dir, "punctuality_revisions.parquet"))
    folder = str(tmp_path_factory.mktemp("landing"))
    ids = sorted(r[0] for r in rev.select("delivery_id").distinct().collect())
    groups = [ids[i::4] for i in range(4)]
    for i, g in enumerate(groups):
        rev.filter(F.col("delivery_id").isin(g)).coalesce(1).write.parquet(f"{folder}/part{i}")
    return rev, folder


def _copy_files(spark, src, dst, names):
    for n in names:
        spark.read.parquet(f"{src}/{n}").coalesce(1).write.mode("overwrite").parquet(f"{dst}/{n}")


def test_validation_restart_neither_loses_nor_repeats(spark, landing, scratch):
    rev, folder = landing
    src = f"{scratch}/in"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    _copy_files(spark, folder, src, ["part0", "part1"])
    D.validate_deliveries(spark, src, out, ck, glob="*.parquet", max_files_per_trigger=1)
    first = D.read_validated(spark, out).count()
    # Restart with more files, one of them a reload of an earlier delivery file.
    _copy_files(spark, folder, src, ["part2", "part3"])
    spark.read.parquet(f"{folder}/part1").coalesce(1).write.parquet(f"{src}/part1_reloaded")
    D.validate_deliveries(spark, src, out, ck, glob="*.parquet", max_files_per_trigger=1)
    D.validate_deliveries(spark, src, out, ck, glob="*.parquet")
    got = D.read_validated(spark, out)
    expected = D.typed_lines(rev.dropDuplicates(D.LINE_ID))
    assert first < got.count() == expected.count()
    cols = D.VALIDATED_COLUMNS
    assert sorted(map(str, got.select(*cols).collect())) == sorted(map(str, expected.select(*cols).collect()))
    reasons = {r[0] for r in got.select("reason").distinct().collect()}
    assert None in reasons


def test_monthly_trend_stream_matches_batch(spark, landing, scratch):
    rev, folder = landing
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    D.monthly_trend_stream(spark, folder, out, ck, glob="*.parquet", max_files_per_trigger=1)
    got = {r.month_start: (r.n_keys, r.n, r.mean_arr_all) for r in D.read_trend(spark, out).collect()}
    acc = D.typed_lines(rev.dropDuplicates(D.LINE_ID)).filter("accepted")
    cur = latest_per_key(acc, S.MERGE_KEY, D.VERSION_ORDER)
    exp = (cur.groupBy(F.trunc("date", "month").alias("m"))
           .agg(F.count(F.lit(1)).alias("k"), F.count("arr_all").alias("n"), F.avg("arr_all").alias("a")).collect())
    assert len(got) == len(exp)
    for r in exp:
        k, n, a = got[r.m]
        assert (k, n) == (r.k, r.n) and (a == r.a or abs(a - r.a) < 1e-9)


def test_vocabulary_stream_matches_batch(spark, landing, scratch):
    rev, folder = landing
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    D.station_vocabulary_stream(spark, folder, out, ck, glob="*.parquet", max_files_per_trigger=1)
    D.station_vocabulary_stream(spark, folder, out, ck, glob="*.parquet")
    got = {r.spelling: r.n for r in D.read_vocabulary(spark, out).collect()}
    acc = D.typed_lines(rev.dropDuplicates(D.LINE_ID)).filter("accepted")
    cells = acc.select(F.explode(F.array("dep_station", "arr_station")).alias("v")).filter(F.col("v").isNotNull())
    exp = (cells.select(clean_spelling(F.col("v")).alias("s")).filter(is_valid_spelling(F.col("s")))
           .groupBy("s").count().collect())
    assert got == {r.s: r["count"] for r in exp}


def test_lag_days(spark):
    import datetime

    dt, d = datetime.datetime, datetime.date
    rows = [(d(2020, 1, 1), dt(2020, 2, 1, 0, 0, 0)), (d(2020, 1, 15), dt(2020, 2, 4, 23, 59, 59)),
            (d(2020, 1, 1), dt(2020, 1, 31, 23, 0, 0)), (d(2019, 12, 1), dt(2020, 4, 1, 12, 0, 0))]
    df = spark.createDataFrame(rows, "date date, received_at timestamp")
    assert [r[0] for r in df.select(D.lag_days()).collect()] == [0, 3, -1, 91]
