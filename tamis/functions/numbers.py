"""Tolerant decimal parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamis.functions.text import strip_whitespace

# Plain decimal syntax: optional sign, digits with an optional fraction or a bare fraction,
# optional exponent. Anything else (units, thousands separators, '5d', 'inf', hex) is not a number.
PLAIN_NUMBER = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)$"
# What most cells hold: a number without white space, exponent or units. \z also rules out a line end, which $ would let pass.
USUAL_NUMBER = r"^[+-]?(?:[0-9]+(?:[.,][0-9]*)?|[.,][0-9]+)\z"
# A text without such a character is plain decimal syntax exactly where it can be cast, once its commas are points.
UNUSUAL_CHARACTER = "[^-+0-9., ]"
INF = float("inf")


def _cast(c: Column) -> Column:
    return F.replace(c, F.lit(","), F.lit(".")).try_cast("double")


def _trimmed_value(c: Column) -> Column:
    # The whole trimmed text with commas as points when it is plain decimal syntax, else null.
    s = F.replace(strip_whitespace(c), F.lit(","), F.lit("."))
    # A failed cast is dear, so a text that is no number becomes null before it.
    return F.nullif(F.regexp_extract(s, PLAIN_NUMBER, 1), F.lit("")).try_cast("double")


def _plain_value(c: Column) -> Column:
    # Trimming Unicode white space is dear, so only unusual texts are trimmed.
    return F.when(c.rlike(USUAL_NUMBER), _cast(c)).otherwise(_trimmed_value(c))


def parse_decimal(c: Column | str) -> Column:
    """Parse measure text into a double.

    White space is trimmed and every ',' becomes '.', so decimal commas parse; the result must then
    be a plain number, else null. Non-finite results (overflowing exponents) are null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.element_at(F.transform(F.array(_plain_value(c)), lambda v: F.when(F.abs(v) < INF, v)), 1)


def parse_decimal_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """``parse_decimal`` applied in place to ``columns``, each text parsed once.

    The columns are parsed as one array: an expression for each of them makes a method so large that the JVM interprets it.
    Matching each text is dear, so a row's texts are first looked through together, and most rows only need casts.
    """
    texts = F.array(*columns)
    usual = ~F.concat_ws(" ", *columns).rlike(UNUSUAL_CHARACTER)
    parsed = F.when(usual, F.transform(texts, _cast)).otherwise(F.transform(texts, _trimmed_value))
    values = F.transform(parsed, lambda v: F.when(F.abs(v) < INF, v))
    df = df.withColumn("__numbers", values)
    return df.withColumns({c: F.col("__numbers")[i] for i, c in enumerate(columns)}).drop("__numbers")
