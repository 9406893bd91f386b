"""Spanning forests, merges at every threshold, the dictionary's history and the refreshed table."""

import collections
import random

import brute_force
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tamis import schema as S
from tamis.operators.forest import components_by_threshold, maximum_spanning_forest
from tamis.plans import queries, stations
from tamis.plans.rail import CleaningRun
from tamis.streaming.deliveries import LINE_ID, typed_lines


def test_forest_keeps_components_at_every_threshold(spark):
    rnd = random.Random(1)
    edges = [(f"v{rnd.randrange(60):02}", f"v{rnd.randrange(60):02}", rnd.randint(1, 6)) for _ in range(110)] + [("x", "x", 3), ("y", "z", 6)] * 2
    forest = maximum_spanning_forest(spark.createDataFrame(edges, "a string, b string, level int"), "level")
    rows = forest.collect()
    vertices = {v for a, b, _ in edges for v in (a, b)}
    assert len(rows) == len(vertices) - len(brute_force.components(vertices, edges))
    got = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in components_by_threshold(forest, F.sequence(F.lit(1), "level")).collect():
        got[r.threshold][r.component].append(r.vertex)
    for t in range(1, 7):
        expected = brute_force.components(vertices, [e for e in edges if e[2] >= t])
        assert {c: sorted(m) for c, m in got[t].items()} == {c: m for c, m in expected.items() if len(m) > 1}


def test_forest_without_edges(spark):
    forest = maximum_spanning_forest(spark.createDataFrame([("a", "a", 1)], "a string, b string, level int"), "level")
    assert forest.columns == ["a", "b", "level"] and forest.count() == 0
    assert components_by_threshold(forest, F.sequence(F.lit(1), "level")).count() == 0


@pytest.fixture(scope="module")
def reviews(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/merge_reviews.parquet")
            .select("review_id", "spelling", "proposed", "verdict", "reviewed_at").collect()]
    return rows


def latest_by_pair(reviews, vocab):
    latest = {}
    for _, spelling, proposed, verdict, _ in sorted(set(reviews), key=lambda r: (r[4], r[0])):
        pair = frozenset(map(brute_force.clean, (spelling, proposed)))
        if (verdict or "").strip().lower() in ("accept", "reject") and len(pair) == 2 and pair <= set(vocab):
            latest[pair] = verdict.strip().lower()
    return latest


def test_threshold_reports_equal_a_run_for_each_threshold(spark, small_dir, reviews):
    vocab = {r.spelling: r.n for r in queries.station_vocabulary(spark, small_dir).collect()}
    latest = latest_by_pair(reviews, vocab)
    assert latest
    got = {r.threshold: r for r in stations.station_threshold_evaluation(spark, small_dir).collect()}
    lengths = {(r.threshold, r.length): r for r in stations.station_threshold_report_by_length(spark, small_dir).collect()}
    assert set(got) == set(range(80, 101)) and set(lengths) == {(t, len(s)) for t in got for s in vocab}
    for t, row in got.items():
        pairs = brute_force.similar_pairs(vocab, t)
        clusters = brute_force.components(vocab, pairs)
        sizes = [len(m) for m in clusters.values()]
        cluster = {s: c for c, members in clusters.items() for s in members}
        merged = [v for (a, b), v in latest.items() if cluster[a] == cluster[b]]
        verdicts = list(latest.values())
        assert tuple(row)[1:] == (len(sizes), sum(n > 1 for n in sizes), sum(sizes) - len(sizes), max(sizes), verdicts.count("accept"),
                                  merged.count("accept"), verdicts.count("reject"), merged.count("reject"))
        canonical = {min(m, key=lambda s: (-vocab[s], s)) for m in clusters.values()}
        for length in {len(s) for s in vocab}:
            r = lengths[t, length]
            assert r.spellings == sum(len(s) == length for s in vocab)
            assert r.similar_pairs == sum(min(len(a), len(b)) == length for a, b, _ in pairs)
            assert r.variants_merged == sum(len(s) == length for s in set(vocab) - canonical)
            assert r.accepted_merged == sum(min(map(len, p)) == length and v == "accept" and len({cluster[s] for s in p}) == 1 for p, v in latest.items())
    for column in ("variants_merged", "accepted_pairs", "accepted_merged", "rejected_pairs", "rejected_merged"):
        assert all(row[column] == sum(r[column] for (t, _), r in lengths.items() if t == row.threshold) for row in got.values())


def test_history_equals_dictionaries_built_from_scratch(spark, small_dir):
    history = stations.station_dictionary_history(spark, small_dir).toPandas()
    lines = typed_lines(spark.read.parquet(f"{small_dir}/punctuality_revisions.parquet").dropDuplicates(LINE_ID)).filter("accepted")
    rows = lines.select("received_at", *S.STATION_COLUMNS).toPandas()
    runs = sorted(history["built_on"].unique())
    assert len(runs) == rows["received_at"].dt.to_period("M").nunique()
    before = {}
    for built_on, run in history.groupby("built_on"):
        covered = rows[rows["received_at"] < pd.Timestamp(built_on)]
        vocab, _, clusters, canonical, names = brute_force.dictionary(covered)
        seen = collections.Counter(v for c in S.STATION_COLUMNS for v in covered[c])
        now = {r.value: r.canonical for r in run.itertuples()}
        assert dict(zip(run["value"], run["n"])) == seen and now == names
        assert {r.value: r.previous_canonical for r in run.itertuples()} == {v: before.get(v) for v in now}
        before = now


def test_given_reviews_correct_a_run(spark):
    rows = [{"date": "2020-01", "service": "N", "dep_station": a, "arr_station": b, "n_sched": str(k)}
            for k in range(30) for a, b in (("NANCY", "ANNECY"), ("LYON", "METZ"))]
    # An invented verdict: the two names are different stations.
    reviews = spark.createDataFrame([(1, "NANCY", "ANNECY", "Reject", "2024-01-01")], "review_id long, spelling string, proposed string, "
                                    "verdict string, reviewed_at string")
    raw = spark.createDataFrame(rows, S.RAW_SCHEMA)
    for given, expected in ((None, {"ANNECY", "LYON"}), (reviews, {"NANCY", "LYON"})):
        run = CleaningRun(spark, raw, reviews=given, station_columns=S.STATION_COLUMNS)
        assert {r[0] for r in run.cleaned.select("dep_station").distinct().collect()} == expected
