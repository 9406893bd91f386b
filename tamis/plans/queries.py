"""Jobs over a folder of input tables, one function per report, each taking (spark, data_dir).

``data_dir`` holds the input tables as Parquet: ``punctuality_raw`` (the monthly export),
``punctuality_revisions`` (later delivery files), ``csv_export_lines`` (export files as lines) and
``merge_reviews`` (verdicts on station merges). Jobs that write output put it in a fresh folder under
the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tamis import schema as S
from tamis.functions.dates import parse_month_date_column
from tamis.functions import derive
from tamis.functions.derive import DELAY_LABELS, SEASON_ORDER, row_sum, season
from tamis.functions.numbers import parse_decimal_columns
from tamis.functions.similarity import pair_score
from tamis.functions.text import clean_spelling, is_valid_spelling, normalize_label
from tamis.operators import cleaning, explore, matching, profile
from tamis.plans.audit import audit_report, compare_runs
from tamis.plans.rail import CleaningRun, cleaning_rules
from tamis.runtime import checkpointed, join_sized, scratch_path
from tamis.sources.export import read_export


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _input_version(spark: SparkSession, path: str) -> tuple:
    """(path, bytes, files, modification time) of an input, from the file system's metadata."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    qualified = fs.makeQualified(hpath)
    summary = fs.getContentSummary(qualified)
    return (qualified.toString(), summary.getLength(), summary.getFileCount(),
            fs.getFileStatus(qualified).getModificationTime())


_RUNS: dict[tuple, CleaningRun] = {}


def _shared_run(spark: SparkSession, data_dir: str, tables: tuple[str, ...], start) -> CleaningRun:
    """The session's run over these versions of ``tables``; ``start`` begins it where there is none."""
    key = (spark.sparkContext.applicationId, *(_input_version(spark, table_path(data_dir, t)) for t in tables))
    if key not in _RUNS:
        _RUNS[key] = start()
    return _RUNS[key]


def cleaning_run(spark: SparkSession, data_dir: str) -> CleaningRun:
    """The cleaning run over ``data_dir``'s raw export.

    Within a session, reports over the same version of the same input share one run, so its staged
    typed rows and station dictionary are built once; a changed input (size, file count or
    modification time) gets a new run.
    """
    return _shared_run(spark, data_dir, ("punctuality_raw",),
                       lambda: CleaningRun(spark, read_export(spark, table_path(data_dir, "punctuality_raw"))))


def cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning_run(spark, data_dir).cleaned


# ---- reading and removal stages -------------------------------------------------------------------

def read_punctuality_export(spark, data_dir):
    """The export's 26 text fields with missing-value words turned into nulls."""
    return read_export(spark, table_path(data_dir, "punctuality_raw"))


def drop_comment_columns(spark, data_dir):
    return cleaning_run(spark, data_dir).kept


def drop_exact_duplicates(spark, data_dir):
    return cleaning_run(spark, data_dir).deduplicated


def require_key_fields(spark, data_dir):
    return cleaning_run(spark, data_dir).key_complete


def complete_cases(spark, data_dir):
    return cleaning.complete_cases(read_punctuality_export(spark, data_dir))


# ---- typing -----------------------------------------------------------------------------------------

def select_columns_by_kind(spark, data_dir):
    schema = cleaned_table(spark, data_dir).schema
    rows = cleaning.column_kinds(schema, ["service", "dep_station", "arr_station", "season", "delay_category"])
    return spark.createDataFrame(rows, "column string, position int, numeric boolean, kind string")


def parse_month_dates(spark, data_dir):
    texts = cleaning_run(spark, data_dir).key_complete.select(F.col("date").alias("date_text")).distinct()
    return parse_month_date_column(texts, "date_text", on_error="raise", output="date")


def parse_decimal_numbers(spark, data_dir):
    kc = cleaning_run(spark, data_dir).key_complete
    texts = (kc.select(F.explode(F.array(*[F.col(c) for c in S.NUMERIC_COLUMNS])).alias("text"))
             .filter(F.col("text").isNotNull()).distinct())
    return parse_decimal_columns(texts.withColumn("value", F.col("text")), ["value"])


def normalize_label_text(spark, data_dir):
    kc = cleaning_run(spark, data_dir).key_complete
    texts = (kc.select(F.explode(F.array(*[F.col(c) for c in S.LABEL_COLUMNS])).alias("text"))
             .filter(F.col("text").isNotNull()).distinct())
    return texts.withColumn("normalized", normalize_label(F.col("text")))


def typed_punctuality(spark, data_dir):
    return cleaning_run(spark, data_dir).typed


def calendar_season(spark, data_dir):
    dates = cleaning_run(spark, data_dir).typed.select("date").filter(F.col("date").isNotNull()).distinct()
    return dates.select("date", F.year("date").alias("year"), F.month("date").alias("month"),
                        season(F.month("date")).alias("season"))


# ---- station matching -----------------------------------------------------------------------------

def detect_station_columns(spark, data_dir):
    return cleaning_run(spark, data_dir).detection


def clean_station_spelling(spark, data_dir):
    run = cleaning_run(spark, data_dir)
    return matching.spelling_table(run.value_counts.select("value"))


def station_vocabulary(spark, data_dir):
    return cleaning_run(spark, data_dir).vocabulary


def station_pair_score(spark, data_dir):
    typed = cleaning_run(spark, data_dir).typed
    pairs = typed.select(clean_spelling(F.col("dep_station")).alias("dep_spelling"),
                         clean_spelling(F.col("arr_station")).alias("arr_spelling"))
    pairs = pairs.filter(is_valid_spelling(F.col("dep_spelling")) & is_valid_spelling(F.col("arr_spelling"))).distinct()
    return pairs.withColumn("score", pair_score(F.col("dep_spelling"), F.col("arr_spelling")))


def station_similarity_pairs(spark, data_dir):
    return cleaning_run(spark, data_dir).similarity_pairs


def approx_station_similarity_pairs(spark, data_dir):
    run = cleaning_run(spark, data_dir)
    return matching.approx_similarity_pairs(run.vocabulary, run.threshold)


def station_clusters(spark, data_dir):
    return cleaning_run(spark, data_dir).clusters


def station_canonical_names(spark, data_dir):
    return cleaning_run(spark, data_dir).cluster_canonical


def canonicalize_stations(spark, data_dir):
    return cleaning_run(spark, data_dir).canonical


def station_merge_review(spark, data_dir):
    return matching.merge_review(cleaning_run(spark, data_dir).dictionary)


def station_cluster_summary(spark, data_dir):
    run = cleaning_run(spark, data_dir)
    return matching.cluster_summary(run.clusters, run.threshold, len(run.station_columns))


def apply_merge_reviews(spark, data_dir):
    run = cleaning_run(spark, data_dir)
    reviews = spark.read.parquet(table_path(data_dir, "merge_reviews"))
    return matching.apply_reviews(run.cluster_canonical, reviews)


# ---- recovery and repair --------------------------------------------------------------------------

def recover_late_delay(spark, data_dir):
    return cleaning_run(spark, data_dir).recovered_late()


def recover_overall_delay(spark, data_dir):
    return cleaning_run(spark, data_dir).recovered_overall()


def _repaired(spark, data_dir, counter):
    run = cleaning_run(spark, data_dir)
    return run.repaired(run.canonical, counter).select(*S.KEPT_COLUMNS, counter)


def repair_negative_counts(spark, data_dir):
    return _repaired(spark, data_dir, "fixed_negative")


def repair_counts_over_scheduled(spark, data_dir):
    return _repaired(spark, data_dir, "fixed_over")


def repair_delay_hierarchy(spark, data_dir):
    return _repaired(spark, data_dir, "fixed_hierarchy")


# ---- the whole job and its sinks ------------------------------------------------------------------

def clean_punctuality_table(spark, data_dir):
    """The whole cleaning job: the cleaned table as the run wrote it."""
    return cleaning_run(spark, data_dir).cleaned


# ---- profiles of the cleaned table ----------------------------------------------------------------

DOUBLE_COLUMNS = S.NUMERIC_COLUMNS + S.RATE_COLUMNS


def null_summary(spark, data_dir):
    return profile.null_summary(read_punctuality_export(spark, data_dir))


def null_counts_per_column(spark, data_dir):
    run = cleaning_run(spark, data_dir)
    return (profile.null_counts(run.raw, "raw")
            .unionByName(profile.null_counts(run.deduplicated, "deduplicated"))
            .unionByName(profile.null_counts(run.recovered, "recovered")))


def distinct_profile(spark, data_dir):
    run = cleaning_run(spark, data_dir)
    labels = profile.distinct_values(run.typed, S.LABEL_COLUMNS)
    calendar = profile.distinct_values(run.cleaned, ["year", "month"])
    return labels.unionByName(calendar)


def approx_distinct_profile(spark, data_dir):
    return profile.approx_distinct(cleaned_table(spark, data_dir))


def range_summary(spark, data_dir):
    c = cleaned_table(spark, data_dir)
    return c.agg(
        F.min("date").alias("date_min"), F.max("date").alias("date_max"),
        F.min("cancellation_rate").alias("cancellation_rate_min"),
        F.avg("cancellation_rate").alias("cancellation_rate_mean"),
        F.max("cancellation_rate").alias("cancellation_rate_max"),
        F.min("punctuality_rate").alias("punctuality_rate_min"),
        F.avg("punctuality_rate").alias("punctuality_rate_mean"),
        F.max("punctuality_rate").alias("punctuality_rate_max"),
    )


def column_completeness(spark, data_dir):
    return profile.completeness(cleaned_table(spark, data_dir))


def completeness_extremes(spark, data_dir):
    comp = column_completeness(spark, data_dir).filter(F.col("column") != "overall")
    least = explore.top_k(comp, [F.col("completeness").asc(), F.col("column").asc()], 5).withColumn("end", F.lit("least"))
    most = explore.top_k(comp, [F.col("completeness").desc(), F.col("column").asc()], 5).withColumn("end", F.lit("most"))
    return least.unionByName(most).select("end", "rank", "column", "completeness")


def monthly_completeness(spark, data_dir):
    c = cleaned_table(spark, data_dir)
    return profile.grouped_completeness(c.filter(F.col("date").isNotNull()), F.trunc("date", "month"), "month_start",
                                        S.CLEANED_COLUMNS).select("month_start", "rows", "null_cells", "completeness")


def numeric_distribution(spark, data_dir):
    return profile.describe(cleaned_table(spark, data_dir), S.DISTRIBUTION_COLUMNS)


def approx_numeric_distribution(spark, data_dir):
    return profile.describe(cleaned_table(spark, data_dir), S.DISTRIBUTION_COLUMNS, approx=True)


def zscore_outlier_rates(spark, data_dir):
    return profile.zscore_outliers(cleaned_table(spark, data_dir), DOUBLE_COLUMNS)


def outlier_column_ranking(spark, data_dir):
    z = zscore_outlier_rates(spark, data_dir).filter(F.col("rate") > 0)
    w = F.row_number().over(Window.orderBy(F.col("rate").desc(), F.col("column").asc()))
    return z.select("column", "rate", w.cast("int").alias("rank"), (F.col("rate") > 0.05).alias("above_mark"))


def validity_checks(spark, data_dir):
    return profile.validate(cleaned_table(spark, data_dir), cleaning_rules())


# ---- counters of the run --------------------------------------------------------------------------

def correction_counts(spark, data_dir):
    k = cleaning_run(spark, data_dir).run_counters()
    return spark.createDataFrame(
        [(k["values_fixed_negative"], k["values_fixed_count_vs_scheduled"], k["values_fixed_delay_hierarchy"])],
        "values_fixed_negative bigint, values_fixed_count_vs_scheduled bigint, values_fixed_delay_hierarchy bigint")


def _initial_nulls(run: CleaningRun) -> int:
    return profile.null_profile(run.raw)[0]["null_cells"]


def recovery_summary(spark, data_dir):
    run = cleaning_run(spark, data_dir)
    k = run.run_counters()
    init = _initial_nulls(run)
    rec = k["dep_late_recovered"] + k["dep_all_recovered"] + k["arr_late_recovered"] + k["arr_all_recovered"]
    return spark.createDataFrame(
        [(k["dep_late_recovered"], k["dep_all_recovered"], k["arr_late_recovered"], k["arr_all_recovered"], rec,
          k["null_post_recovery"], init, rec / max(init, 1))],
        "values_filled_dep_late bigint, values_filled_dep_all bigint, values_filled_arr_late bigint, "
        "values_filled_arr_all bigint, null_recovered_algebraic bigint, null_post_recovery bigint, "
        "initial_null_total bigint, algebraic_recovery_rate double")


def retention_funnel(spark, data_dir):
    counts = cleaning_run(spark, data_dir).stage_counts()
    raw = counts["raw"]
    rows, prev = [], None
    for pos, stage in enumerate(["raw", "deduplicated", "key_complete", "final"], start=1):
        n = counts[stage]
        lost = 0 if prev is None else prev - n
        rows.append((stage, pos, n, n / raw if raw else None, lost, lost / raw if raw else None))
        prev = n
    return spark.createDataFrame(rows, "stage string, position int, rows bigint, share double, lost bigint, lost_share double")


def cleaning_effectiveness(spark, data_dir):
    run = cleaning_run(spark, data_dir)
    k = run.run_counters()
    init = _initial_nulls(run)
    total = k["values_fixed_negative"] + k["values_fixed_count_vs_scheduled"] + k["values_fixed_delay_hierarchy"]
    rec = k["dep_late_recovered"] + k["dep_all_recovered"] + k["arr_late_recovered"] + k["arr_all_recovered"]
    cells = k["final_rows"] * len(S.CLEANED_COLUMNS)
    return spark.createDataFrame(
        [(total, rec, cells, total / cells if cells else None, rec / max(init, 1))],
        "total_corrections bigint, total_recovered_cells bigint, final_cells bigint, "
        "correction_rate_per_cell double, recovery_vs_initial_null double")


def final_state(spark, data_dir):
    run = cleaning_run(spark, data_dir)
    k = run.run_counters()
    raw_rows = run.raw.count()
    ncols = len(S.CLEANED_COLUMNS)
    return spark.createDataFrame(
        [(k["final_rows"], ncols, k["final_null_total"], raw_rows - k["final_rows"], ncols - len(S.KEPT_COLUMNS))],
        "final_rows bigint, final_columns int, final_null_total bigint, total_rows_removed bigint, columns_added int")


# ---- exploration of the cleaned table -------------------------------------------------------------

def value_counts_season(spark, data_dir):
    return explore.value_counts(cleaned_table(spark, data_dir), "season")


def delay_category_shares(spark, data_dir):
    return explore.category_shares(cleaned_table(spark, data_dir), "delay_category", DELAY_LABELS)


def mean_delay_by_departure(spark, data_dir):
    return explore.group_mean(cleaned_table(spark, data_dir), ["dep_station"], "arr_all")


def worst_departure_stations(spark, data_dir):
    means = mean_delay_by_departure(spark, data_dir)
    top = explore.top_k(means, [F.col("mean_arr_all").desc_nulls_last(), F.col("dep_station").asc()], 10)
    return top.select("rank", "dep_station", "n", "mean_arr_all")


def monthly_delay_trend(spark, data_dir):
    return explore.monthly_trend(cleaned_table(spark, data_dir), "date", "arr_all")


def monthly_delay_trend_by_service(spark, data_dir):
    """The monthly trend of each service; the services' n add up to the month's."""
    return (cleaned_table(spark, data_dir).groupBy(F.trunc("date", "month").alias("month_start"), "service")
            .agg(F.count("arr_all").alias("n"), F.avg("arr_all").alias("mean_arr_all")))


def delay_crisis_periods(spark, data_dir, tolerance: float = 1e-6):
    """Longest runs of consecutive months whose mean arrival delay exceeds the baseline.

    Works on one row per calendar month, so the single window stays small whatever the number of records.
    """
    trend = monthly_delay_trend(spark, data_dir)
    baseline = explore.trend_baseline(trend, "mean_arr_all").select("baseline").first()[0]
    high = trend.filter(F.col("mean_arr_all") > F.lit(baseline) + tolerance)
    # Consecutive months keep a constant distance between their number and their rank.
    number = F.year("month_start") * 12 + F.month("month_start")
    run = number - F.row_number().over(Window.orderBy("month_start"))
    return (high.withColumn("run", run).groupBy("run").agg(
        F.min("month_start").alias("period_start"), F.max("month_start").alias("period_end"),
        F.count(F.lit(1)).alias("months"), F.avg("mean_arr_all").alias("mean_delay"), F.max("mean_arr_all").alias("peak_delay"),
        F.min_by("month_start", F.struct(-F.col("mean_arr_all"), "month_start")).alias("peak_month")).drop("run"))


def trend_baseline(spark, data_dir):
    return explore.trend_baseline(monthly_delay_trend(spark, data_dir), "mean_arr_all")


def correlation_matrix(spark, data_dir):
    return explore.correlation_matrix(cleaned_table(spark, data_dir), S.CORRELATION_COLUMNS)


def arrival_delay_histogram(spark, data_dir):
    return explore.histogram(cleaned_table(spark, data_dir), "arr_all")


def arrival_delay_density(spark, data_dir):
    return explore.density(cleaned_table(spark, data_dir), "arr_all")


def arrival_delay_box(spark, data_dir):
    return explore.box_stats(cleaned_table(spark, data_dir), "arr_all")


def grouped_box_stats(spark, data_dir):
    c = cleaned_table(spark, data_dir)
    by_season = explore.box_stats(c, "arr_all", "season", len(SEASON_ORDER))
    pos = F.create_map(*[x for i, s in enumerate(SEASON_ORDER) for x in (F.lit(s), F.lit(i + 1))])
    by_season = by_season.select(F.lit("arr_all").alias("measure"), F.lit("season").alias("group_by"),
                                 F.col("season").alias("group_value"), pos[F.col("season")].cast("int").alias("position"),
                                 *explore.BOX_COLUMNS)
    by_service = explore.box_stats(c, "cancellation_rate", "service")
    w = Window.orderBy("service")
    by_service = by_service.select(F.lit("cancellation_rate").alias("measure"), F.lit("service").alias("group_by"),
                                   F.col("service").alias("group_value"), F.row_number().over(w).cast("int").alias("position"),
                                   *explore.BOX_COLUMNS)
    return by_season.unionByName(by_service)


def delay_category(spark, data_dir):
    c = cleaned_table(spark, data_dir)
    return c.select("arr_all").filter(F.col("arr_all").isNotNull()).distinct().withColumn(
        "delay_category", derive.delay_category(F.col("arr_all")))


def cancellation_rate(spark, data_dir):
    c = cleaned_table(spark, data_dir)
    return (c.select("n_cancel", "n_sched").dropna().distinct()
            .withColumn("cancellation_rate", F.try_divide(F.col("n_cancel"), F.col("n_sched"))))


def punctuality_rate(spark, data_dir):
    c = cleaned_table(spark, data_dir)
    return (c.select("n_arr", "n_sched").dropna().distinct()
            .withColumn("punctuality_rate", F.lit(1.0) - F.try_divide(F.col("n_arr"), F.col("n_sched"))))


def pct_cause_total(spark, data_dir):
    c = cleaned_table(spark, data_dir)
    return c.select(*S.CAUSE_SHARES, row_sum(S.CAUSE_SHARES).alias("pct_total"))


def worst_routes_by_year(spark, data_dir):
    c = cleaned_table(spark, data_dir)
    per = explore.group_mean(c.filter(F.col("punctuality_rate").isNotNull()), ["year", "dep_station", "arr_station"],
                             "punctuality_rate", "n", "mean_punctuality")
    top = explore.top_k_per_group(per, ["year"], [F.col("mean_punctuality").asc(), F.col("dep_station").asc(),
                                                  F.col("arr_station").asc()], 10)
    return top.select("year", "rank", "dep_station", "arr_station", "n", "mean_punctuality")


def delay_cause_breakdown(spark, data_dir):
    c = cleaned_table(spark, data_dir)
    return (c.filter(F.col("service").isNotNull() & F.col("year").isNotNull()).groupBy("service", "year")
            .agg(F.count(F.lit(1)).alias("n"), *[F.avg(s).alias(f"mean_{s}") for s in S.CAUSE_SHARES]))


def seasonal_cancellation_by_service(spark, data_dir):
    c = cleaned_table(spark, data_dir)
    return (c.filter(F.col("service").isNotNull() & F.col("season").isNotNull()).groupBy("service", "season")
            .agg(F.count("cancellation_rate").alias("n"), F.avg("cancellation_rate").alias("mean_cancellation_rate")))


def route_month_conflicts(spark, data_dir):
    """Route-months with several records after cleaning; n_versions counts distinct records.

    Two-level aggregation (distinct records, then keys) keeps a hot key's records spread by all their
    fields in the first level."""
    c = cleaned_table(spark, data_dir)
    keyed = c.dropna(subset=S.MERGE_KEY)
    versions = keyed.groupBy(*S.CLEANED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per = versions.groupBy(*S.MERGE_KEY).agg(F.sum("_n").cast("bigint").alias("n_rows"),
                                             F.count(F.lit(1)).cast("bigint").alias("n_versions"))
    return per.filter(F.col("n_rows") > 1)


def conflicting_fields(records: DataFrame, crowded: int = 10_000) -> DataFrame:
    """For each route-month the fields on which its records disagree; a null is a value of its own.

    Whole records are brought together by route-month before their fields become rows, so each record is shuffled once.
    Route-months with more than ``crowded`` records stay spread by their values instead.
    """
    keyed = records.dropna(subset=S.MERGE_KEY).withColumn("_key", F.xxhash64(*S.MERGE_KEY))
    large = checkpointed(keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > crowded).select("_key"))
    n_large = large.count()
    few, many = (join_sized(keyed, large, "_key", how, n_large).drop("_key") for how in ("left_anti", "left_semi"))
    found = _disagreements(few.repartition(*S.MERGE_KEY))
    return found.unionByName(_disagreements(many)) if n_large else found


def _disagreements(keyed: DataFrame) -> DataFrame:
    """The fields with several values in a route-month. Distinct values are taken first, so repeated ones collapse before they meet."""
    fields = [c for c in S.CLEANED_COLUMNS if c not in S.MERGE_KEY]
    texts = {f.name for f in S.CLEANED_SCHEMA if f.dataType.typeName() == "string"}
    # Adding zero makes -0 and 0 one value.
    values = F.array(*[F.struct(
        F.lit(c).alias("field"), (F.col(c) if c in texts else F.lit(None)).cast("string").alias("label"),
        (F.lit(None) if c in texts else F.col(c) + F.lit(0)).cast("double").alias("number")) for c in fields])
    distinct = keyed.select(*S.MERGE_KEY, F.inline(values)).distinct()
    missing = F.col("label").isNull() & F.col("number").isNull()
    return (distinct.groupBy(*S.MERGE_KEY, "field").agg(
        F.count(F.lit(1)).alias("n_values"), F.max(missing).alias("has_null"),
        F.min("number").alias("min_value"), F.max("number").alias("max_value")).filter("n_values > 1"))


def route_month_conflict_detail(spark, data_dir):
    return conflicting_fields(cleaned_table(spark, data_dir))


# ---- export files given as lines --------------------------------------------------------------------


# ---- delivery feed -----------------------------------------------------------------------------------

def _stream_dirs(spark, name):
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_validate_deliveries(spark, data_dir):
    from tamis.streaming.deliveries import VALIDATED_COLUMNS, read_validated, validate_deliveries

    out, ck = _stream_dirs(spark, "validated-deliveries")
    validate_deliveries(spark, table_path(data_dir, "punctuality_revisions"), out, ck)
    return read_validated(spark, out).select(*VALIDATED_COLUMNS)


def _validated_with_files(spark, data_dir):
    from tamis.streaming.deliveries import read_validated, validate_deliveries

    out, ck = _stream_dirs(spark, "validated-deliveries")
    validate_deliveries(spark, table_path(data_dir, "punctuality_revisions"), out, ck)
    return read_validated(spark, out)


def stream_monthly_delay_trend(spark, data_dir):
    from tamis.streaming.deliveries import monthly_trend_stream, read_trend

    out, ck = _stream_dirs(spark, "monthly-trend")
    monthly_trend_stream(spark, table_path(data_dir, "punctuality_revisions"), out, ck)
    return read_trend(spark, out)


def stream_station_vocabulary(spark, data_dir):
    from tamis.streaming.deliveries import read_vocabulary, station_vocabulary_stream

    out, ck = _stream_dirs(spark, "station-vocabulary")
    station_vocabulary_stream(spark, table_path(data_dir, "punctuality_revisions"), out, ck)
    return read_vocabulary(spark, out)


def late_delivery_report(spark, data_dir):
    from tamis.streaming.deliveries import lag_days

    lines = _validated_with_files(spark, data_dir)
    lag = lag_days("date", "received_at")
    acc = F.col("accepted")
    df = lines.withColumn("lag", F.when(acc, lag))
    return df.groupBy("delivery_id").agg(
        F.min("file_name").alias("file_name"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(acc).alias("accepted_lines"),
        F.count_distinct(F.when(acc, F.col("date"))).alias("months"),
        F.min("lag").alias("min_lag_days"),
        F.max("lag").alias("max_lag_days"),
        F.count_if(acc & (F.col("lag") > 90)).alias("late_lines"),
    ).select("delivery_id", "file_name", "received_at", F.col("lines").cast("bigint"),
             F.col("accepted_lines").cast("bigint"), F.col("months").cast("bigint"), "min_lag_days", "max_lag_days",
             F.col("late_lines").cast("bigint"))


def accepted_revisions(spark, data_dir):
    """The typed delivery lines that validation accepts, each once."""
    from tamis.streaming.deliveries import LINE_ID, typed_lines

    revisions = spark.read.parquet(table_path(data_dir, "punctuality_revisions"))
    return typed_lines(revisions.dropDuplicates(LINE_ID)).filter("accepted")


# ---- model -------------------------------------------------------------------------------------------

def predict_delay_category(spark, data_dir):
    from tamis.plans.model import held_out_evaluation

    return held_out_evaluation(cleaned_table(spark, data_dir))
