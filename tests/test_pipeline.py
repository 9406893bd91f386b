import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tamis import schema as S
from tamis.plans import queries as q
from tamis.plans.model import FEATURES, predict_delay_category, train_delay_classifier
from tamis.plans.rail import CleaningRun
from tamis.sources.export import read_export

import brute_force


@pytest.fixture(scope="module")
def run_and_expected(spark, small_dir):
    path = os.path.join(small_dir, "punctuality_raw.parquet")
    run = CleaningRun(spark, read_export(spark, path))
    expected, info = brute_force.cleaned(path)
    return run, expected, info


def _norm(df):
    df = df.copy()
    for c in df.columns:
        if df[c].dtype.kind == "f":
            df[c] = df[c].round(9)
    df["date"] = df["date"].astype(str)
    return df.astype(str).sort_values(list(df.columns)).reset_index(drop=True)


def test_cleaned_table_equals_brute_force(run_and_expected):
    run, expected, _ = run_and_expected
    got = run.cleaned.toPandas()
    assert list(got.columns) == S.CLEANED_COLUMNS
    pd.testing.assert_frame_equal(_norm(got), _norm(expected[S.CLEANED_COLUMNS]))


def test_station_steps_equal_brute_force(run_and_expected):
    run, _, info = run_and_expected
    assert {r.spelling: r.n for r in run.vocabulary.collect()} == dict(info["vocab"])
    assert {tuple(r) for r in run.similarity_pairs.collect()} == set(info["pairs"])
    assert {r.spelling: r.canonical for r in run.cluster_canonical.collect()} == info["canon"]


def test_counters_equal_brute_force(run_and_expected):
    run, expected, info = run_and_expected
    k = run.run_counters()
    assert k["values_fixed_negative"] == info["fixes"]["neg"]
    assert k["values_fixed_count_vs_scheduled"] == info["fixes"]["over"]
    assert k["values_fixed_delay_hierarchy"] == info["fixes"]["hier"]
    assert k["dep_late_recovered"] == info["flags"]["dep_late"] and k["arr_all_recovered"] == info["flags"]["arr_all"]
    assert k["final_rows"] == len(expected)


def test_recovery_never_overwrites(spark, small_dir):
    run = q.cleaning_run(spark, small_dir)
    before = run.canonical.toPandas()
    after = run.recovered.toPandas()
    for c in ["dep_late", "dep_all", "arr_late", "arr_all"]:
        both = before[c].notna()
        assert ((after[c][both] - before[c][both]).abs() < 1e-12).all()


def test_held_out_accuracy(spark, small_dir):
    pred = q.predict_delay_category(spark, small_dir).toPandas()
    acc = (pred["delay_category"] == pred["predicted_category"]).mean()
    base = pred["delay_category"].value_counts(normalize=True).max()
    assert len(pred) > 100 and acc > base


def test_classifier_reads_its_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(month):
        read.add(1)
        return month

    rows = spark.range(200).select(
        counted((F.col("id") % 12 + 1).cast("int")).alias("month"), *[F.col("id").cast("double").alias(c) for c in FEATURES[1:]],
        F.lit("NATIONAL").alias("service"), F.when(F.col("id") < 70, "early").when(F.col("id") < 130, "slight").otherwise("severe").alias("delay_category"))
    model, back = train_delay_classifier(rows, num_trees=3, max_depth=3)
    assert read.value == 200
    assert predict_delay_category(model, back, rows).filter("predicted_category <> delay_category").count() <= 10
