"""Delivery files as a stream.

Each job reads delivery lines with ``readStream`` and processes every micro-batch in ``foreachBatch``
with idempotent writes: a batch's output goes to partitions tagged with its batch id and is written
with dynamic partition overwrite, so a batch replayed after a failure replaces its own earlier output
instead of adding to it. Lines are identified by (delivery_id, line_no); a line already stored by an
earlier batch is skipped by an anti-join against the stored lines of the same deliveries only
(partition pruning), so no state grows in memory. The checkpoint folder records progress, and a
restarted job resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tamis import schema as S
from tamis.functions.dates import parse_month_date_column
from tamis.functions.numbers import parse_decimal_columns
from tamis.functions.text import clean_spelling, is_valid_spelling, normalize_label
from tamis.operators.upsert import latest_per_key
from tamis.runtime import path_exists
from tamis.sources.export import null_missing_values

LINE_ID = ["delivery_id", "line_no"]
# Stored lines are partitioned by a hash bucket of delivery_id (then batch id), so that looking up a
# batch's deliveries reads only their buckets while a batch writes at most this many folders.
DELIVERY_BUCKETS = 16


def _bucket(col: str = "delivery_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(DELIVERY_BUCKETS)).cast("int")
VERSION_ORDER = ["received_at", "delivery_id", "line_no"]
DELIVERY_META = ["delivery_id", "file_name", "received_at", "line_no"]

DELIVERY_SCHEMA = T.StructType(
    [T.StructField("delivery_id", T.LongType()), T.StructField("file_name", T.StringType()),
     T.StructField("received_at", T.TimestampType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in S.RAW_COLUMNS]
)
VALIDATED_COLUMNS = ["delivery_id", "line_no", "received_at", "accepted", "reason"] + S.KEPT_COLUMNS


def typed_lines(lines: DataFrame) -> DataFrame:
    """Type and validate delivery lines (batch or streaming).

    Missing-value words become null; reason is 'missing_key' when a key field is null before typing,
    else 'bad_date' when the date matches no accepted layout (its date is then null), else null.
    Numbers and labels are typed as in the cleaning job; stations are not clustered.
    """
    df = null_missing_values(lines, S.RAW_COLUMNS)
    missing = F.lit(False)
    for c in S.KEY_COLUMNS:
        missing = missing | F.col(c).isNull()
    df = df.withColumn("_missing", missing)
    df = parse_month_date_column(df, "date", on_error="null", output="_date")
    df = df.withColumn("reason", F.when(F.col("_missing"), F.lit("missing_key"))
                       .when(F.col("date").isNotNull() & F.col("_date").isNull(), F.lit("bad_date")))
    df = parse_decimal_columns(df, S.NUMERIC_COLUMNS)
    df = df.withColumns({c: normalize_label(F.col(c)) for c in S.LABEL_COLUMNS})
    df = df.withColumn("date", F.col("_date")).withColumn("accepted", F.col("reason").isNull())
    return df.select("delivery_id", "file_name", "line_no", "received_at", "accepted", "reason", *S.KEPT_COLUMNS)


def lag_days(date: str = "date", received_at: str = "received_at"):
    """Whole days, rounded down, from the first instant (UTC) of the month after ``date`` to
    ``received_at``; negative when the file arrived before the month closed."""
    next_month = F.add_months(F.trunc(F.col(date), "month"), 1)
    seconds = F.unix_seconds(F.col(received_at)) - F.unix_date(next_month).cast("long") * 86400
    return F.floor(seconds / 86400).cast("bigint")


def read_delivery_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivery lines arriving as Parquet files anywhere below ``source_dir`` (optionally matching ``glob``)."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _write_batch(df: DataFrame, path: str, partitions: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def _stored_ids(spark: SparkSession, paths: list[str], buckets: list[int], batch_id: int) -> DataFrame | None:
    existing = None
    for p in paths:
        if not path_exists(spark, p):
            continue
        ids = (spark.read.schema("delivery_id long, line_no long, dbucket int, batch_id long").parquet(p)
               .filter(F.col("dbucket").isin(buckets) & (F.col("batch_id") != batch_id))
               .select("delivery_id", "line_no"))
        existing = ids if existing is None else existing.unionByName(ids)
    return existing


def _new_lines(batch: DataFrame, stored_paths: list[str], batch_id: int) -> DataFrame:
    """The batch's distinct lines not stored by another batch (a replay of this batch replaces its own)."""
    spark = batch.sparkSession
    lines = batch.dropDuplicates(LINE_ID).withColumn("dbucket", _bucket())
    buckets = [r[0] for r in lines.select("dbucket").distinct().collect()]
    stored = _stored_ids(spark, stored_paths, buckets, batch_id)
    if stored is not None:
        lines = lines.join(stored, LINE_ID, "left_anti")
    return lines.drop("dbucket")


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# ---- validation --------------------------------------------------------------------------------------

def validate_deliveries(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                        glob: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Append accepted lines to ``out_dir/typed`` and rejected ones, with their reason, to
    ``out_dir/quarantine``; each line once, whatever the restarts."""
    typed_path, quarantine_path = f"{out_dir}/typed", f"{out_dir}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = _new_lines(batch, [typed_path, quarantine_path], batch_id)
        out = (typed_lines(lines).withColumn("dbucket", _bucket())
               .withColumn("batch_id", F.lit(batch_id).cast("long")).persist())
        try:
            _write_batch(out.filter("accepted"), typed_path, ["dbucket", "batch_id"])
            _write_batch(out.filter(~F.col("accepted")), quarantine_path, ["dbucket", "batch_id"])
        finally:
            out.unpersist()

    stream = read_delivery_stream(spark, source_dir, glob, max_files_per_trigger)
    return _run(stream, handle, checkpoint, available_now)


STORED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
     T.StructField("received_at", T.TimestampType()), T.StructField("accepted", T.BooleanType()),
     T.StructField("reason", T.StringType())]
    + list(S.TYPED_SCHEMA.fields)
    + [T.StructField("delivery_id", T.LongType()), T.StructField("dbucket", T.IntegerType()),
       T.StructField("batch_id", T.LongType())]
)


def read_validated(spark: SparkSession, out_dir: str) -> DataFrame:
    """All stored lines, accepted and quarantined, as (VALIDATED_COLUMNS + file_name)."""
    parts = [spark.read.schema(STORED_SCHEMA).parquet(p) for p in (f"{out_dir}/typed", f"{out_dir}/quarantine")
             if path_exists(spark, p)]
    if not parts:
        return spark.createDataFrame([], STORED_SCHEMA).select(*VALIDATED_COLUMNS, "file_name")
    df = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return df.select(*VALIDATED_COLUMNS, "file_name")


VERSION_SCHEMA = ("date date, service string, dep_station string, arr_station string, received_at timestamp, "
                  "delivery_id long, line_no long, arr_all double, month_start date, batch_id long")


# ---- running monthly trend -----------------------------------------------------------------------------

def monthly_trend_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                         glob: str | None = None, max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Keep ``out_dir/trend`` (month_start, n_keys, n, mean_arr_all) current as deliveries arrive.

    Accepted versions are stored by month; for the months a batch touches, the current version of each
    merge key (largest received_at, delivery_id, line_no) is re-elected and the month's figures
    rewritten. Late deliveries of any age count; a revision replaces its key's earlier version.
    """
    versions_path, trend_path = f"{out_dir}/versions", f"{out_dir}/trend"

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = typed_lines(batch.dropDuplicates(LINE_ID)).filter("accepted")
        v = (lines.select(*S.MERGE_KEY, "received_at", "delivery_id", "line_no", "arr_all")
             .withColumn("month_start", F.trunc("date", "month"))
             .withColumn("batch_id", F.lit(batch_id).cast("long"))).persist()
        try:
            months = [r[0] for r in v.select("month_start").distinct().collect()]
            if not months:
                return
            _write_batch(v, versions_path, ["month_start", "batch_id"])
        finally:
            v.unpersist()
        stored = (spark.read.schema(VERSION_SCHEMA).parquet(versions_path)
                  .filter(F.col("month_start").isin(months) & (F.col("batch_id") <= batch_id)).drop("batch_id"))
        current = latest_per_key(stored, S.MERGE_KEY, VERSION_ORDER)
        trend = current.groupBy("month_start").agg(F.count(F.lit(1)).alias("n_keys"), F.count("arr_all").alias("n"),
                                                   F.avg("arr_all").alias("mean_arr_all"))
        _write_batch(trend, trend_path, ["month_start"])

    stream = read_delivery_stream(spark, source_dir, glob, max_files_per_trigger)
    return _run(stream, handle, checkpoint, available_now)


def read_trend(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "n_keys bigint, n bigint, mean_arr_all double, month_start date"
    path = f"{out_dir}/trend"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).select("month_start", "n_keys", "n", "mean_arr_all")
    return spark.read.schema(schema).parquet(path).select("month_start", "n_keys", "n", "mean_arr_all")


# ---- running spelling counts ---------------------------------------------------------------------------

def station_vocabulary_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                              glob: str | None = None, max_files_per_trigger: int | None = None,
                              available_now: bool = True):
    """Maintain ``out_dir/counts`` (spelling, n) over accepted lines, each line counted once.

    Each batch stores its new lines' station values, then writes the full counts as the previous
    batch's counts plus the new lines' counts (the counts are vocabulary-sized, not row-sized).
    """
    lines_path, counts_path = f"{out_dir}/lines", f"{out_dir}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _new_lines(batch, [lines_path], batch_id)
        acc = (typed_lines(new).filter("accepted")
               .select("delivery_id", "line_no", "dep_station", "arr_station")
               .withColumn("dbucket", _bucket())
               .withColumn("batch_id", F.lit(batch_id).cast("long"))).persist()
        try:
            _write_batch(acc, lines_path, ["dbucket", "batch_id"])
            cells = acc.select(F.explode(F.array("dep_station", "arr_station")).alias("v")).filter(F.col("v").isNotNull())
            counts = (cells.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
                      .select(clean_spelling(F.col("v")).alias("spelling"), "n")
                      .filter(is_valid_spelling(F.col("spelling"))))
            if path_exists(spark, counts_path):
                prev_all = spark.read.schema("spelling string, n bigint, batch_id long").parquet(counts_path).filter(F.col("batch_id") < batch_id)
                last = prev_all.agg(F.max("batch_id")).first()[0]
                if last is not None:
                    counts = counts.unionByName(prev_all.filter(F.col("batch_id") == last).select("spelling", "n"))
            total = counts.groupBy("spelling").agg(F.sum("n").cast("bigint").alias("n"))
            _write_batch(total.withColumn("batch_id", F.lit(batch_id).cast("long")), counts_path, ["batch_id"])
        finally:
            acc.unpersist()

    stream = read_delivery_stream(spark, source_dir, glob, max_files_per_trigger)
    return _run(stream, handle, checkpoint, available_now)


def read_vocabulary(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir}/counts"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "spelling string, n bigint")
    counts = spark.read.schema("spelling string, n bigint, batch_id long").parquet(path)
    last = counts.agg(F.max("batch_id")).first()[0]
    return counts.filter(F.col("batch_id") == last).select("spelling", "n")
