"""Reports on how station names merge: at stricter thresholds, by length of the names, and over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tamis import schema as S
from tamis.operators import matching
from tamis.operators.forest import components_by_threshold, maximum_spanning_forest, thinned
from tamis.plans.queries import accepted_revisions, cleaning_run, table_path
from tamis.runtime import checkpointed, scratch_path

STRICTEST = 100


def reviewed_pairs(reviews: DataFrame, vocab: DataFrame) -> DataFrame:
    """(a, b, verdict): the latest verdict on each unordered pair of different spellings of the vocabulary."""
    known = vocab.select("spelling")
    pairs = (matching.counting_reviews(reviews).filter("s <> p").select(F.least("s", "p").alias("a"), F.greatest("s", "p").alias("b"), "v", "at")
             .groupBy("a", "b").agg(F.max_by("v", "at").alias("verdict")))
    return (pairs.join(known.withColumnRenamed("spelling", "a"), "a", "left_semi")
            .join(known.withColumnRenamed("spelling", "b"), "b", "left_semi").select("a", "b", "verdict"))


def merges_by_threshold(pairs: DataFrame, lowest: int) -> DataFrame:
    """(threshold, spelling, cluster) of every spelling that is merged at a threshold from ``lowest`` to 100."""
    forest = maximum_spanning_forest(thinned(pairs, "score"), "score")
    found = components_by_threshold(forest, F.sequence(F.lit(lowest), F.col("score")))
    return found.select("threshold", F.col("vertex").alias("spelling"), F.col("component").alias("cluster"))


def merged_reviews(merges: DataFrame, reviewed: DataFrame) -> DataFrame:
    """(threshold, a, b, verdict) of the reviewed pairs whose spellings share a cluster at a threshold."""
    a, b = (merges.select("threshold", "cluster", F.col("spelling").alias(x)) for x in "ab")
    return reviewed.join(a, "a").join(b, ["threshold", "cluster", "b"]).select("threshold", "a", "b", "verdict")


def _verdicts(suffix: str) -> list[Column]:
    return [F.count_if(F.col("verdict") == v).alias(f"{v}ed_{suffix}") for v in ("accept", "reject")]


def _thresholds(lowest: int) -> Column:
    return F.explode(F.sequence(F.lit(lowest), F.lit(STRICTEST))).alias("threshold")


def _with_zeros(df: DataFrame, columns: list[str]) -> DataFrame:
    keys = [c for c in df.columns if c in ("threshold", "length")]
    return df.select(*keys, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in columns])


def station_threshold_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How station names would merge at each threshold from the run's own to 100, and how reviewers judged such merges."""
    run = cleaning_run(spark, data_dir)
    reviewed = checkpointed(reviewed_pairs(spark.read.parquet(table_path(data_dir, "merge_reviews")), run.vocabulary))
    merges = checkpointed(merges_by_threshold(run.similarity_pairs, run.threshold))
    sizes = (merges.groupBy("threshold", "cluster").agg(F.count(F.lit(1)).alias("size")).groupBy("threshold")
             .agg(F.count(F.lit(1)).alias("clusters_with_merge"), F.sum(F.col("size") - 1).alias("variants_merged"), F.max("size").alias("largest")))
    spellings, pairs = run.vocabulary.count(), reviewed.agg(*_verdicts("pairs")).first().asDict()
    out = (spark.range(run.threshold, STRICTEST + 1).select(F.col("id").cast("int").alias("threshold"), *[F.lit(n).alias(c) for c, n in pairs.items()])
           .join(sizes, "threshold", "left")
           .join(merged_reviews(merges, reviewed).groupBy("threshold").agg(*_verdicts("merged")), "threshold", "left"))
    merged = F.coalesce("variants_merged", F.lit(0))
    return _with_zeros(
        out.withColumn("clusters", F.lit(spellings) - merged)
        .withColumn("largest_cluster", F.coalesce("largest", F.lit(min(spellings, 1)))),
        ["clusters", "clusters_with_merge", "variants_merged", "largest_cluster",
         "accepted_pairs", "accepted_merged", "rejected_pairs", "rejected_merged"])


def station_threshold_report_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merges at each threshold by length of the names, as short names merge too easily."""
    run = cleaning_run(spark, data_dir)
    vocab = run.vocabulary
    reviewed = checkpointed(reviewed_pairs(spark.read.parquet(table_path(data_dir, "merge_reviews")), vocab))
    merges = checkpointed(merges_by_threshold(run.similarity_pairs, run.threshold))
    shorter, key = F.least(F.length("a"), F.length("b")).alias("length"), ["threshold", "length"]
    named = merges.join(vocab, "spelling")
    canonical = named.groupBy("threshold", "cluster").agg(F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("canonical"))
    lengths = vocab.groupBy(F.length("spelling").alias("length")).agg(F.count(F.lit(1)).alias("spellings"))
    parts = [
        run.similarity_pairs.select(F.explode(F.sequence(F.lit(run.threshold), "score")).alias("threshold"), shorter)
        .groupBy(*key).agg(F.count(F.lit(1)).alias("similar_pairs")),
        named.join(canonical, ["threshold", "cluster"]).filter("spelling <> canonical")
        .groupBy("threshold", F.length("spelling").alias("length")).agg(F.count(F.lit(1)).alias("variants_merged")),
        reviewed.select(_thresholds(run.threshold), shorter, "verdict").groupBy(*key).agg(*_verdicts("pairs")),
        merged_reviews(merges, reviewed).groupBy("threshold", shorter).agg(*_verdicts("merged")),
    ]
    out = lengths.select("*", _thresholds(run.threshold))
    for part in parts:
        out = out.join(part, key, "left")
    return _with_zeros(out, ["spellings", "similar_pairs", "variants_merged",
                             "accepted_pairs", "accepted_merged", "rejected_pairs", "rejected_merged"])


def dictionary_history(lines: DataFrame, threshold: int = matching.DEFAULT_THRESHOLD) -> DataFrame:
    """(built_on, value, cleaned, valid, n, canonical, previous_canonical) of every monthly run over delivered lines.

    There is a run for each calendar month (UTC) in which a line of (received_at, dep_station, arr_station) was received,
    built on the first day of the next month from all lines received until then. Similar spellings stay similar, so a run
    only adds spellings and links to the clusters of the run before. The links are therefore ordered by the run in which
    both their spellings are known; one spanning forest of the earliest links gives the clusters of all runs.
    """
    received = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    cells = (lines.select(F.add_months(F.trunc(received, "month"), 1).alias("built_on"), F.explode(F.array(*S.STATION_COLUMNS)).alias("value"))
             .groupBy("built_on", "value").agg(F.count(F.lit(1)).alias("new")))
    # One row per calendar month; a month whose lines name no station is a run, too.
    cells = checkpointed(cells)
    months = cells.select("built_on").distinct()
    runs = months.select("built_on", F.row_number().over(Window.orderBy("built_on")).alias("run"))
    new = cells.filter("value is not null").join(F.broadcast(runs), "built_on").select("run", "value", "new")
    last = runs.agg(F.max("run")).first()[0] or 0
    by_value = Window.partitionBy("value").orderBy("run")
    covered = (new.groupBy("value").agg(F.min("run").alias("first"))
               .select("value", F.explode(F.sequence("first", F.lit(last))).alias("run"))
               .join(new, ["value", "run"], "left").withColumn("n", F.sum("new").over(by_value)).drop("new"))
    values = checkpointed(matching.spelling_table(covered))
    spellings = values.filter("valid").groupBy("run", F.col("cleaned").alias("spelling")).agg(F.sum("n").alias("n"))
    first = checkpointed(spellings.groupBy("spelling").agg(F.min("run").alias("first")))
    pairs = matching.similarity_pairs(first.select("spelling"), threshold)
    for x in "ab":
        pairs = pairs.join(first.select(F.col("spelling").alias(x), F.col("first").alias(f"first_{x}")), x)
    # The earliest link is the strongest.
    forest = maximum_spanning_forest(thinned(pairs.withColumn("level", -F.greatest("first_a", "first_b")), "level"), "level")
    clusters = components_by_threshold(forest, F.sequence(-F.col("level"), F.lit(last))).select(
        F.col("threshold").alias("run"), F.col("vertex").alias("spelling"), "component")
    placed = (spellings.join(clusters, ["run", "spelling"], "left")
              .select("run", "spelling", "n", F.coalesce("component", "spelling").alias("cluster")))
    best = placed.groupBy("run", "cluster").agg(F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("canonical"))
    names = placed.join(best, ["run", "cluster"]).select("run", F.col("spelling").alias("cleaned"), "canonical")
    return (values.join(names, ["run", "cleaned"], "left").join(F.broadcast(runs), "run")
            .select("built_on", "value", "cleaned", "valid", F.col("n").cast("bigint").alias("n"), "canonical",
                    F.lag("canonical").over(by_value).alias("previous_canonical")))


def station_dictionary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionaries of all monthly runs over the accepted delivery lines, kept in one table with a folder for each run."""
    history = dictionary_history(accepted_revisions(spark, data_dir))
    path = scratch_path(spark, "station-dictionary-history")
    history.repartition("built_on").write.partitionBy("built_on").parquet(path)
    return spark.read.schema(history.schema).parquet(path).select(*history.columns)
