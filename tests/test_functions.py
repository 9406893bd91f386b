import datetime

import pytest
from pyspark.sql import functions as F

from tamis.functions import (clean_spelling, complement_ratio, delay_category, is_valid_spelling, normalize_label,
                             null_missing_words, pair_score, parse_decimal, parse_month_date, row_sum, safe_ratio,
                             season)
from tamis.functions.dates import parse_month_date_column
from tamis.functions.numbers import parse_decimal_columns


def values(spark, data, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in data], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_decimal_examples(spark):
    data = [" 6,5 ", "12.0", "1e3", "-3", "1,234.5", "5 min", "inf", "-inf", "5d", "-", "abc", ".5", "+2", "1e999", None]
    assert values(spark, data, parse_decimal) == [6.5, 12.0, 1000.0, -3.0, None, None, None, None, None, None, None,
                                                   0.5, 2.0, None, None]


def test_parse_decimal_columns_matches_expression(spark):
    data = [(" 6,5 ", "x"), ("5 min", "1e3"), (None, " -4 ")]
    df = spark.createDataFrame(data, "a string, b string")
    staged = parse_decimal_columns(df, ["a", "b"]).collect()
    assert [tuple(r) for r in staged] == [(6.5, None), (None, 1000.0), (None, -4.0)]


def test_numbers_that_need_no_trimming_parse_as_others_do(spark):
    data = ["6,5", "7.", ",5", ".", "1,2,3", "-0", "12\n", "12\x85", "\u300012", "١٢", "", "1_0", "+-1"]
    assert values(spark, data, parse_decimal) == [6.5, 7.0, 0.5, None, None, 0.0, 12.0, 12.0, 12.0, None, None, None, None]


def test_parse_month_date_layouts(spark):
    data = ["2018-01", "2018-1", "01/2019", "2019/3", "2018-01-15", "02/28/2019", "28/02/2019", " 2020-07 ", None]
    got = values(spark, data, lambda c: parse_month_date(c, on_error="null"))
    d = datetime.date
    assert got == [d(2018, 1, 1), d(2018, 1, 1), d(2019, 1, 1), d(2019, 3, 1), d(2018, 1, 15), d(2019, 2, 28),
                   d(2019, 2, 28), d(2020, 7, 1), None]


def test_parse_month_date_first_real_date_wins(spark):
    # 13/02/2019 is not a month-first date, so the day-first layout applies.
    assert values(spark, ["13/02/2019", "02/03/2019"], lambda c: parse_month_date(c, on_error="null")) == [
        datetime.date(2019, 2, 13), datetime.date(2019, 2, 3)]


def test_parse_month_date_rejects_junk(spark):
    assert values(spark, ["2019-13", "T3 2019", "??", "2019-02-30"], lambda c: parse_month_date(c, on_error="null")) == [
        None, None, None, None]
    df = spark.createDataFrame([("2018-01",), ("junk",)], "x string")
    with pytest.raises(Exception, match="junk"):
        parse_month_date_column(df, "x").collect()


def test_missing_words_are_exact(spark):
    data = ["NA", "N/A", "", "null", "   ", "-", "NAN", "NONE", "na"]
    assert values(spark, data, null_missing_words) == [None, None, None, None, "   ", "-", "NAN", "NONE", "na"]


def test_normalize_label_is_idempotent(spark):
    data = ["  lille\t", "Paris　", "é", "É x"]
    once = values(spark, data, normalize_label)
    assert once == ["LILLE", "PARIS", "É", "É X"]
    assert values(spark, once, normalize_label) == once


def test_clean_spelling_examples(spark):
    data = ["bordeaux st jean", "P4R1S", "ST-JEAN", "BREST GARE", "  a   b  ", "0", "-", "N4"]
    cleaned = values(spark, data, clean_spelling)
    assert cleaned == ["BORDEAUX SAINT JEAN", "PARIS", "STJEAN", "BRESAINT GARE", "A B", "0", "", "NA"]
    assert values(spark, cleaned, is_valid_spelling) == [True, True, True, True, True, False, False, False]


def test_pair_score_examples(spark):
    df = spark.createDataFrame([("NIMES", "MINES"), ("NANCY", "ANNECY"), ("PARIS LYON", "PARIS NORD"),
                                ("NANTES", "RENNES"), ("", ""), ("LYON PARIS", "PARIS LYON")], "a string, b string")
    got = [r[0] for r in df.select(pair_score("a", "b")).collect()]
    assert got == [100, 90, 80, 66, 100, 100]
    sym = [r[0] for r in df.select(pair_score("b", "a")).collect()]
    assert sym == got


def test_season_and_category(spark):
    assert values(spark, [12, 2, 3, 8, 9, None], season, "x int") == ["winter", "winter", "spring", "summer", "autumn", None]
    cats = values(spark, [0.0, 0.1, 5.0, 15.0, 30.0, 30.1, -2.0, None], delay_category, "x double")
    assert cats == ["early", "on_time", "on_time", "slight", "moderate", "severe", "early", None]


def test_ratios_and_row_sum(spark):
    df = spark.createDataFrame([(5.0, 0.0), (5.0, 10.0), (None, 10.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_ratio("a", "b")).collect()] == [None, 0.5, None]
    assert [r[0] for r in df.select(complement_ratio("a", "b")).collect()] == [None, 0.5, None]
    df2 = spark.createDataFrame([(1.0, None), (None, None), (2.5, 3.0)], "p double, q double")
    assert [r[0] for r in df2.select(row_sum(["p", "q"])).collect()] == [1.0, 0.0, 5.5]


def test_number_columns_share_one_parser(spark):
    """The generated code doesn't grow with the number of columns: too large a method is never compiled."""
    df = spark.createDataFrame([("1,5", " 2 ", "-")], "a string, b string, c string")
    parsed = parse_decimal_columns(df, df.columns)
    assert tuple(parsed.first()) == (1.5, 2.0, None)
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1


def test_rows_without_unusual_characters_are_only_cast(spark):
    texts = ["1,5", " 2 ", "-", "+.5", "5.", ".", "1,234.5", "1 2", "1e3", "5d", "0x1p3", "inf", "\u00a07", "8\x01", "9\n", "-0", "", None]
    df = spark.createDataFrame([(a, b) for a in texts for b in ("3", "x")], "a string, b string")
    parsed = parse_decimal_columns(df.withColumn("one", parse_decimal("a")), ["a", "b"])
    assert all(r.a == r.one for r in parsed.collect())
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE(concat_ws" in plan


def test_usual_months_are_cast(spark):
    texts = ["2018-01", "2018-1", "01/2019", " 2018-02", "2018-13", "2018-00", "2018-01\n", "9999-12", "2018-02-30", "3/25/2019", "2018", None]
    df = spark.createDataFrame([(t,) for t in texts], "a string").withColumn("one", parse_month_date("a", on_error="null"))
    parsed = parse_month_date_column(df, "a", on_error="null")
    assert [r.a for r in parsed.collect()] == [r.one for r in parsed.collect()]
    assert "cast(a" in parsed._jdf.queryExecution().optimizedPlan().toString()
