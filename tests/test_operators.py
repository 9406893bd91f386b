import itertools
import math
import random

import pytest
from brute_force import components, similar_pairs
from pyspark.sql import functions as F

from tamis.functions.similarity import pair_score
from tamis.operators import cleaning, explore, matching, profile, repair
from tamis.operators.forest import thinned

ROUTE = ["dep_station", "arr_station"]


def test_drop_and_dedup(spark):
    df = spark.createDataFrame([("LILLE", "5", "a"), ("LILLE", "5", "b"), ("lille", "5", None)],
                               "dep_station string, n string, cancel_comments string")
    kept = cleaning.drop_matching(df, "comments$")
    assert kept.columns == ["dep_station", "n"]
    rows = sorted(tuple(r) for r in cleaning.drop_exact_duplicates(kept).collect())
    assert rows == [("LILLE", "5"), ("lille", "5")]


def test_duplicate_copies_counts_surplus(spark):
    df = spark.createDataFrame([("a", None)] * 3 + [("b", "x")], "k string, v string")
    copies = cleaning.duplicate_copies(df).collect()
    assert sorted(tuple(r) for r in copies) == [("a", None), ("a", None)]


@pytest.mark.parametrize("most", [1000, 0])
def test_only_rows_that_may_be_repeated_are_shuffled(spark, monkeypatch, most):
    # A null hashes to nothing, so the last two rows share their hash and still differ.
    rows = [(str(i), "x") for i in range(50)] + [("7", "x")] * 3 + [("a", None), (None, "a")]
    df = spark.createDataFrame(rows, "k string, v string")
    monkeypatch.setattr(cleaning, "broadcast_rows", lambda columns: most)
    once, rest = cleaning._split_by_repetition(df, df.columns)
    assert (once.count(), rest.count()) == (49, 6) if most else once is None
    assert sorted(map(str, cleaning.drop_exact_duplicates(df).collect())) == sorted(map(str, df.distinct().collect()))
    assert [tuple(r) for r in cleaning.duplicate_copies(df).collect()] == [("7", "x")] * 3


def test_require_non_null_keeps_present_junk(spark):
    df = spark.createDataFrame([("abc", "x"), (None, "y"), ("0", None)], "n_sched string, other string")
    assert sorted(r[0] for r in cleaning.require_non_null(df, ["n_sched"]).collect()) == ["0", "abc"]


def test_recover_subset_mean(spark):
    df = spark.createDataFrame([(None, 2.0, 20.0, 100.0), (None, 2.0, 0.0, 100.0), (None, 2.0, 20.0, None),
                                (7.0, 2.0, 20.0, 100.0)], "late double, overall double, n double, total double")
    out = repair.recover_subset_mean(df, "late", "overall", "n", "total", "flag").collect()
    assert [(r.late, r.flag) for r in out] == [(10.0, True), (None, False), (None, True), (7.0, False)]


def test_recover_overall_mean(spark):
    df = spark.createDataFrame([(10.0, None, 20.0, 100.0), (10.0, None, 0.0, 100.0), (10.0, None, 20.0, 0.0)],
                               "late double, overall double, n double, total double")
    out = repair.recover_overall_mean(df, "overall", "late", "n", "total", "flag").collect()
    assert [(r.overall, r.flag) for r in out] == [(2.0, True), (0.0, True), (None, True)]


def test_repair_negative_route_median(spark):
    rows = [("A", "B", 2.0), ("A", "B", 5.0), ("A", "B", -1.0), ("C", "D", -3.0), (None, "B", 4.0), (None, "B", -2.0),
            ("A", "B", None)]
    df = spark.createDataFrame(rows, "dep_station string, arr_station string, n double")
    out = repair.repair_with_group_median(df, repair.negative_repairs(["n"]), ROUTE, "fixed", 10).collect()
    got = sorted(((r.dep_station or "", r.arr_station, str(r.n), r.fixed) for r in out))
    assert got == sorted([("A", "B", "2.0", 0), ("A", "B", "5.0", 0), ("A", "B", "3.5", 1), ("C", "D", "None", 1),
                          ("", "B", "4.0", 0), ("", "B", "None", 1), ("A", "B", "None", 0)])


def test_repair_over_bound_uses_own_bound(spark):
    df = spark.createDataFrame([("A", "B", 100.0, 40.0), ("A", "B", 100.0, 60.0), ("A", "B", 10.0, 20.0)],
                               "dep_station string, arr_station string, n_sched double, n_cancel double")
    out = repair.repair_with_group_median(df, repair.over_bound_repairs(["n_cancel"], "n_sched"), ROUTE, "f", None, "n_sched")
    got = sorted((r.n_sched, r.n_cancel, r.f) for r in out.collect())
    assert got == [(10.0, 50.0, 1), (100.0, 40.0, 0), (100.0, 60.0, 0)]


def test_repair_hierarchy_in_order(spark):
    df = spark.createDataFrame([("A", "B", 10.0, 4.0, 1.0), ("A", "B", 10.0, 6.0, 3.0), ("A", "B", 8.0, 20.0, 7.0)],
                               "dep_station string, arr_station string, n_15 double, n_30 double, n_60 double")
    out = repair.repair_in_layers(df, repair.hierarchy_layers(["n_15", "n_30", "n_60"], "fixed"), ["n_15", "n_30", "n_60"], ROUTE, 10).collect()
    got = sorted((r.n_15, r.n_30, r.n_60, r.fixed) for r in out)
    assert got == [(8.0, 5.0, 2.0, 2), (10.0, 4.0, 1.0, 0), (10.0, 6.0, 3.0, 0)]


def test_repair_spreads_hot_group(spark):
    # A route holding most rows is aggregated, never windowed: the plan has no Window node.
    df = spark.range(2000).select(F.lit("HOT").alias("dep_station"), F.lit("X").alias("arr_station"),
                                  F.when(F.col("id") % 100 == 0, -1.0).otherwise((F.col("id") % 7).cast("double")).alias("n"))
    out = repair.repair_with_group_median(df, repair.negative_repairs(["n"]), ROUTE, "fixed", 1)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert out.agg(F.sum("fixed")).first()[0] == 20
    assert out.filter(F.col("fixed") == 1).select("n").distinct().collect()[0][0] == 3.0


def test_describe_and_zscore(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 100.0, None]], "x double")
    r = profile.describe(df, ["x"]).first()
    assert (r.n, r.mean, r.p25, r.median, r.p75) == (5, 22.0, 2.0, 3.0, 4.0)
    assert round(r.std, 3) == 43.618
    z = spark.createDataFrame([(0.0,)] * 10 + [(100.0,), (None,)], "x double")
    o = profile.zscore_outliers(z, ["x"]).first()
    assert o.n_outliers == 1 and round(o.rate, 4) == 0.0833


def test_validate_null_rates_pass(spark):
    df = spark.createDataFrame([(None,), (None,)], "r double")
    res = profile.validate(df, [profile.Rule("r_in_0_1", (F.col("r") < 0) | (F.col("r") > 1))]).first()
    assert res.passed == 1


def test_null_summary_and_completeness(spark):
    df = spark.createDataFrame([("a", None), ("a", "b"), (None, None)], "x string, y string")
    s = profile.null_summary(df).first()
    assert (s.rows, s.columns, s.null_cells, s.perfect_rows, s.perfect_columns) == (3, 2, 3, 1, 0)
    comp = {r.column: r.completeness for r in profile.completeness(df).collect()}
    assert comp["overall"] == 0.5 and math.isclose(comp["x"], 2 / 3)


def test_trend_baseline_weights_months(spark):
    import datetime
    d = datetime.date
    df = spark.createDataFrame([(d(2020, 1, 1), 1.0), (d(2020, 1, 5), 1.0), (d(2020, 1, 9), 1.0), (d(2020, 2, 1), 5.0)],
                               "date date, v double")
    trend = explore.monthly_trend(df, "date", "v")
    assert explore.trend_baseline(trend, "mean_v").first().baseline == 3.0


def test_correlation_pairs_use_own_rows(spark):
    df = spark.createDataFrame([(1.0, 1.0, 7.0), (2.0, 3.0, 7.0), (3.0, 2.0, 7.0), (100.0, None, 7.0)],
                               "a double, b double, c double")
    r = {(x.x, x.y): x.r for x in explore.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert math.isclose(r[("a", "b")], 0.5) and r[("a", "b")] == r[("b", "a")]
    assert r[("a", "a")] == 1.0 and r[("a", "c")] is None and r[("c", "c")] is None


def test_histogram_auto_bins(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 100.0]], "x double")
    h = explore.histogram(df, "x").orderBy("bin").collect()
    assert len(h) == 43 and sum(r.n for r in h) == 5
    assert h[0].lo == 1.0 and h[-1].hi == 100.0 and h[-1].n == 1
    const = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    c = explore.histogram(const, "x").collect()
    assert [(r.bin, r.lo, r.hi, r.n) for r in c] == [(1, 1.5, 2.5, 2)]


def test_box_stats_whiskers(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 100.0]], "x double")
    b = explore.box_stats(df, "x").first()
    assert (b.q1, b.median, b.q3, b.lower_whisker, b.upper_whisker, b.n_beyond) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_box_stats_of_few_groups_sorts_no_values(spark):
    """A group's values are compared with its fences where they are, not gathered in one task."""
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 'a', 'b') as g", "cast(id as double) as v")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stats = explore.box_stats(df, "v", "g")
        plan = stats._jdf.queryExecution().executedPlan().toString()
        got = {r.g: (r.n, r.lower_whisker, r.upper_whisker, r.n_beyond) for r in stats.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan
    assert got == {"a": (1000, 0.0, 2997.0, 0), "b": (2000, 1.0, 2999.0, 0)}


def test_density_scale(spark):
    vals = [float(v) for v in range(50)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    d = explore.density(df, "x").orderBy("i").collect()
    assert len(d) == 200 and d[0].x == 0.0 and math.isclose(d[-1].x, 49.0)
    n = len(vals)
    mean = sum(vals) / n
    sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
    h = sd * n ** (-0.2)
    width = 49.0 / math.ceil(49.0 / min(2 * (36.75 - 12.25) * n ** (-1 / 3), 49.0 / (math.log2(n) + 1)))
    x = d[10].x
    expect = width * sum(math.exp(-(x - v) ** 2 / (2 * h * h)) for v in vals) / (h * math.sqrt(2 * math.pi))
    assert math.isclose(d[10].density, expect, rel_tol=1e-9)


def invented_vocabulary(n, seed):
    # Made-up station-like spellings with typos, so that many pairs are near the threshold.
    rnd = random.Random(seed)
    syll = ["LA", "VER", "MONT", "SAINT", "GARE", "NORD", "SUD", "BEL", "ROC", "VAL", "EN", "OR", "IX", "É"]
    base = ["".join(rnd.choice(syll) for _ in range(rnd.randint(2, 4))) + rnd.choice(["", " VILLE", " CENTRE"])
            for _ in range(n // 3)]
    out = set(base)
    while len(out) < n:
        w = list(rnd.choice(base))
        i = rnd.randrange(len(w))
        op = rnd.random()
        if op < 0.4:
            w[i] = rnd.choice("AEIOUXZ")
        elif op < 0.7:
            del w[i]
        else:
            w.insert(i, rnd.choice("AEIOUXZ"))
        if w:
            out.add("".join(w))
    return sorted(out)


@pytest.mark.parametrize("threshold", [80, 60])
def test_similarity_join_equals_brute_force(spark, threshold):
    words = invented_vocabulary(300, seed=threshold)
    vocab = spark.createDataFrame([(w, 1) for w in words], "spelling string, n bigint")
    got = {tuple(r) for r in matching.similarity_pairs(vocab, threshold).collect()}
    assert got == similar_pairs(words, threshold)
    plan = matching.similarity_pairs(vocab, threshold)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_few_unrelated_names_become_candidates(spark):
    rnd = random.Random(9)
    names = sorted({"".join(rnd.choices("EEEAAAIISSNNRRTTOOLLUUDCMPGBVHFQ ", k=rnd.randint(8, 22))) for _ in range(600)})
    vocab = spark.createDataFrame([(n,) for n in names], "spelling string")
    candidates = matching.candidate_pairs(matching._tokens(vocab, "spelling"), 80).count()
    assert candidates < 0.06 * len(names) * (len(names) - 1) / 2


def test_approx_similarity_pairs_subset_with_recall(spark):
    words = invented_vocabulary(300, seed=5)
    vocab = spark.createDataFrame([(w, 1) for w in words], "spelling string, n bigint")
    exact = similar_pairs(words)
    got = [tuple(r) for r in matching.approx_similarity_pairs(vocab).collect()]
    assert len(got) == len(set(got)) and set(got) <= exact
    assert len(got) >= 0.95 * len(exact)


def test_connected_components_long_chain(spark):
    n = 200
    names = [f"V{i:04d}" for i in range(n)]
    rnd = random.Random(3)
    order = names[:]
    rnd.shuffle(order)
    edges = [(order[i], order[i + 1]) for i in range(n - 1)] + [("W1", "W2")]
    vertices = spark.createDataFrame([(v,) for v in names + ["W1", "W2", "LONE"]], "v string")
    comp = {r.v: r.component for r in
            matching.connected_components(vertices, spark.createDataFrame(edges, "a string, b string")).collect()}
    assert all(comp[v] == "V0000" for v in names)
    assert comp["W1"] == comp["W2"] == "W1" and comp["LONE"] == "LONE"


def test_clusters_and_canonical(spark):
    vocab = spark.createDataFrame([("ABCDE", 1), ("ABCDF", 1), ("ABCFG", 3), ("LILLE", 2), ("LILE", 2)],
                                  "spelling string, n bigint")
    pairs = matching.similarity_pairs(vocab)
    clusters = matching.station_clusters(vocab, pairs)
    canon = {r.spelling: r.canonical for r in matching.canonical_names(vocab, clusters).collect()}
    assert canon["ABCDE"] == canon["ABCDF"] == canon["ABCFG"] == "ABCFG"
    assert canon["LILLE"] == canon["LILE"] == "LILE"
    summ = matching.cluster_summary(clusters, 80, 2).first()
    assert (summ.clusters, summ.clusters_with_merge, summ.variants_merged) == (2, 2, 3)


def test_apply_reviews(spark):
    import datetime
    t = datetime.datetime
    canon = spark.createDataFrame([("PARIS NORD", "PARIS NORD"), ("PARIS LYON", "PARIS NORD"), ("LYON", "LYON")],
                                  "spelling string, canonical string")
    # Made-up reviewer verdicts.
    reviews = spark.createDataFrame([
        (1, "paris lyon", "PARIS NORD", " Reject", "r1", t(2020, 1, 1)),
        (2, "PARIS LYON", "PARIS NORD", "accept", "r2", t(2019, 1, 1)),
        (3, "LYONN", "LYON", "ACCEPT", "r3", t(2020, 1, 1)),
        (3, "LYONN", "LYON", "ACCEPT", "r3", t(2020, 1, 1)),
        (4, "0", "LYON", "accept", "r4", t(2020, 1, 1)),
        (5, "LYON", "PARIS NORD", None, "r5", t(2021, 1, 1)),
    ], "review_id long, spelling string, proposed string, verdict string, reviewer string, reviewed_at timestamp")
    got = {r.spelling: (r.canonical, r.source) for r in matching.apply_reviews(canon, reviews).collect()}
    assert got == {"PARIS NORD": ("PARIS NORD", "cluster"), "PARIS LYON": ("PARIS LYON", "review"),
                   "LYON": ("LYON", "cluster"), "LYONN": ("LYON", "review")}


def test_canonicalize_keeps_rows(spark):
    typed = spark.createDataFrame([("P4RIS", "LYON", 1.0), ("0", None, 2.0)], "dep_station string, arr_station string, x double")
    vc = matching.label_value_counts(typed, ROUTE)
    vocab = matching.vocabulary(vc)
    canon = matching.canonical_names(vocab, matching.station_clusters(vocab, matching.similarity_pairs(vocab)))
    d = matching.value_dictionary(vc, canon)
    out = matching.canonicalize(typed, d, ROUTE, 10).orderBy("x").collect()
    assert [tuple(r) for r in out] == [("PARIS", "LYON", 1.0), (None, None, 2.0)]


def test_pair_score_worked_cases(spark):
    # Shared characters, spaces included, over the mean length: 4 of 5 and 4, none, word order, all 6 of 6 and 7.
    cases = [("LYON", "LYONS", 88), ("AB", "CD", 0), ("SAINT DENIS", "DENIS SAINT", 100), ("NANTES", "NNANTES", 92)]
    rows = spark.createDataFrame(cases, "a string, b string, expected int").select(pair_score("a", "b"), "expected")
    assert all(got == expected for got, expected in rows.collect())


def test_components_equal_graph_search(spark):
    # A chain whose stars end with two centres, and random graphs as separate parts of one.
    edges, rnd = [(3, 5), (5, 6), (6, 7), (7, 2)], random.Random(5)
    for part in range(1, 200):
        names = rnd.sample(range(part * 100, part * 100 + 50), rnd.randint(2, 12))
        edges += zip(names, names[1:]) if part % 2 else [tuple(rnd.sample(names, 2)) for _ in names]
    vertices = {v for e in edges for v in e}
    got = matching.connected_components(spark.createDataFrame([(v,) for v in vertices], "v long"),
                                        spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.v: r.component for r in got} == {v: k for k, m in components(vertices, edges).items() for v in m}


def test_approx_distinct_within_tolerance(spark):
    rows = [(i % 1000, f"s{i % 37}", None if i % 5 == 0 else float(i % 4000)) for i in range(20000)]
    df = spark.createDataFrame(rows, "a long, b string, c double")
    est = {r.column: r.n_distinct_est for r in profile.approx_distinct(df).collect()}
    for col, exact in (("a", 1000), ("b", 37), ("c", len({float(i % 4000) for i in range(20000) if i % 5}))):
        assert abs(est[col] - exact) <= 0.05 * exact


def test_blocks_of_any_size_give_all_similar_pairs(spark, monkeypatch):
    # Names made up for the test; a small matrix cuts them into many blocks.
    words = invented_vocabulary(200, seed=3) + ["A" * 300, "A" * 299 + "B"]
    vocab = spark.createDataFrame([(w,) for w in words], "spelling string")
    monkeypatch.setattr(matching, "_BLOCK_CELLS", 20000)
    assert matching._blocks(len(words), 400) > 3
    pairs = [tuple(r) for r in matching.similarity_pairs(vocab).collect()]
    assert len(pairs) == len(set(pairs)) and set(pairs) == similar_pairs(words)


def test_thinned_edges_connect_the_same_at_every_threshold(spark):
    rnd = random.Random(4)
    edges = [(f"v{rnd.randrange(60)}", f"w{rnd.randrange(60)}", rnd.randint(80, 100)) for _ in range(900)]
    few = [tuple(r) for r in thinned(spark.createDataFrame(edges, "a string, b string, score int").coalesce(1), "score", batch=100).collect()]
    names = sorted({v for a, b, _ in edges for v in (a, b)})
    assert len(few) < len(names)
    for t in range(80, 101):
        assert components(names, [e[:2] for e in few if e[2] >= t]) == components(names, [e[:2] for e in edges if e[2] >= t])
