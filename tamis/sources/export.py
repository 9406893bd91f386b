"""Reading the monthly export with its declared 26-field text schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.functions.text import MISSING_VALUE_WORDS, null_missing_words
from tamis.schema import RAW_COLUMNS


def null_missing_values(df: DataFrame, columns: list[str] | None = None,
                        words: list[str] | None = None) -> DataFrame:
    """Turn every value equal to a missing-value word into null; other values are kept verbatim."""
    columns = columns or df.columns
    words = words if words is not None else MISSING_VALUE_WORDS
    return df.withColumns({c: null_missing_words(F.col(c), words) for c in columns})


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export stored as a table (Parquet) of 26 text fields.

    The declared schema is enforced by name and order; the missing-value words become null.
    """
    df = spark.read.parquet(path)
    df = df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS])
    return null_missing_values(df)


def read_export_csv(spark: SparkSession, path: str, sep: str = ";", multi_line: bool = True) -> DataFrame:
    """Read semicolon-separated export files with a header line into the 26 text fields.

    Fields are mapped by position to the short column names; quoted fields may hold the separator,
    doubled quotes and line breaks (``multi_line``; such files cannot be split, so it can be turned off).
    """
    df = (spark.read.option("header", True).option("sep", sep).option("quote", '"')
          .option("escape", '"').option("multiLine", multi_line).option("encoding", "UTF-8")
          .option("inferSchema", False).csv(path))
    if len(df.columns) != len(RAW_COLUMNS):
        raise ValueError(f"expected {len(RAW_COLUMNS)} fields, found {len(df.columns)}")
    df = df.toDF(*RAW_COLUMNS)
    return null_missing_values(df)
