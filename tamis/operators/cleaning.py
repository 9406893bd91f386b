"""Projection, deduplication, key filtering and typing of a text export."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tamis.functions.dates import parse_month_date_column
from tamis.functions.numbers import parse_decimal_columns
from tamis.functions.text import normalize_label
from tamis.runtime import broadcast_rows, checkpointed


def matching_columns(df: DataFrame, pattern: str) -> list[str]:
    """Names of the columns matched by the regex ``pattern`` (case-sensitive search)."""
    rx = re.compile(pattern)
    return [c for c in df.columns if rx.search(c)]


def drop_matching(df: DataFrame, pattern: str = "comments$") -> DataFrame:
    """Drop every column whose name matches ``pattern``; the other columns keep their order."""
    return df.drop(*matching_columns(df, pattern))


def _split_by_repetition(df: DataFrame, columns: list[str]) -> tuple[DataFrame | None, DataFrame]:
    """(rows that surely occur once, rows that may be repeated), by a hash of ``columns``.

    Whole rows are dear to shuffle, and in most tables few are repeated. Where very many are, all rows may be repeated.
    """
    key = F.xxhash64(*columns)
    repeated = checkpointed(df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_key"))
    if repeated.count() > broadcast_rows(1):
        return None, df
    keyed = df.withColumn("_key", key)
    return tuple(keyed.join(F.broadcast(repeated), "_key", how).drop("_key") for how in ("left_anti", "left_semi"))


def drop_exact_duplicates(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """One row per distinct combination of values (nulls equal nulls, text compared exactly).

    Only rows whose hash occurs more than once are shuffled and compared.
    """
    once, rest = _split_by_repetition(df, subset or df.columns)
    rest = rest.dropDuplicates(subset)
    return rest if once is None else once.unionByName(rest)


def require_non_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the rows where every one of ``columns`` is non-null."""
    return df.dropna(how="any", subset=columns)


def complete_cases(df: DataFrame) -> DataFrame:
    """Rows without a null in any column; repeated rows all stay."""
    return df.dropna(how="any")


def duplicate_copies(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """For each group of n identical rows, the n - 1 surplus copies.

    Groups are counted with map-side partial aggregation, so a group repeated very many times never
    sits in one task; its surplus copies are generated back from the count.
    """
    columns = columns or df.columns
    counted = _split_by_repetition(df, columns)[1].groupBy(*columns).count()
    return (counted.filter(F.col("count") > 1)
            .select(*columns, F.explode(F.sequence(F.lit(2), F.col("count"))).alias("_copy"))
            .drop("_copy"))


def type_columns(df: DataFrame, date_columns: list[str], numeric_columns: list[str],
                 label_columns: list[str], on_date_error: str = "raise") -> DataFrame:
    """Typed copy of a text table: month dates, tolerant decimals and normalised labels.

    Column order is kept. A date text matching no accepted layout fails the job by default.
    """
    for c in date_columns:
        df = parse_month_date_column(df, c, on_error=on_date_error)
    df = parse_decimal_columns(df, numeric_columns)
    return df.withColumns({c: normalize_label(F.col(c)).cast("string") for c in label_columns})


def column_kinds(schema: T.StructType, labels: list[str], date_kind: str = "date",
                 calendar: tuple[str, ...] = ("year", "month"), cause_prefix: str = "pct_") -> list[tuple]:
    """(column, position, numeric, kind) for every field of ``schema``.

    kind is 'date' for date fields, 'label' for the given label columns, 'cause_share' for names with
    the cause prefix, 'calendar' for the calendar fields and 'measure' otherwise.
    """
    rows = []
    for i, f in enumerate(schema.fields, start=1):
        numeric = isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType,
                                          T.ShortType, T.ByteType, T.DecimalType))
        if isinstance(f.dataType, T.DateType):
            kind = date_kind
        elif f.name in labels:
            kind = "label"
        elif f.name.startswith(cause_prefix):
            kind = "cause_share"
        elif f.name in calendar:
            kind = "calendar"
        else:
            kind = "measure"
        rows.append((f.name, i, numeric, kind))
    return rows
