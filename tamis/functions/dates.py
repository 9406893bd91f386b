"""Month-date parsing over an ordered list of layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamis.functions.text import strip_whitespace

# Accepted date layouts, tried in this order; the first one giving a real calendar date wins.
# Each entry is (layout, regex of the trimmed text, position of year, month, day among the numbers);
# a layout without a day gives the first of the month.
DATE_FORMATS = [
    ("yyyy-M", r"^[0-9]{4}-[0-9]{1,2}$", 0, 1, None),
    ("M/yyyy", r"^[0-9]{1,2}/[0-9]{4}$", 1, 0, None),
    ("yyyy/M", r"^[0-9]{4}/[0-9]{1,2}$", 0, 1, None),
    ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", 0, 1, 2),
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", 2, 0, 1),
    ("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", 2, 1, 0),
]


# The shape of the first layout with a leading zero, which most texts have; a cast reads it.
USUAL_MONTH = r"^[0-9]{4}-[0-9]{2}\z"


def _layout_index(s: Column) -> Column:
    # Index of the first layout whose shape the text has; layouts sharing a shape share the index of
    # the first of them, and the later ones are tried as fallbacks.
    expr = None
    seen = {}
    for i, (_, rx, *_rest) in enumerate(DATE_FORMATS):
        if rx in seen:
            continue
        seen[rx] = i
        expr = F.when(s.rlike(rx), F.lit(i)) if expr is None else expr.when(s.rlike(rx), F.lit(i))
    return expr


def _real_date(y: Column, m: Column, d: Column) -> Column:
    m_ok = F.when(m.between(1, 12), m)
    last = F.dayofmonth(F.last_day(F.make_date(y, m_ok, F.lit(1))))
    return F.make_date(y, m_ok, F.when((d >= 1) & (d <= last), d))


def _date_from_parts(layout: Column, parts: Column) -> Column:
    cands = []
    shape_first = {}
    for i, (_, rx, gy, gm, gd) in enumerate(DATE_FORMATS):
        first = shape_first.setdefault(rx, i)
        y = parts[gy].try_cast("int")
        m = parts[gm].try_cast("int")
        d = F.lit(1) if gd is None else parts[gd].try_cast("int")
        cands.append(F.when(layout == first, _real_date(y, m, d)))
    return F.coalesce(*cands)


def _parts(s: Column) -> Column:
    return F.split(s, "[-/]")


def parse_month_date(c: Column | str, on_error: str = "raise") -> Column:
    """Parse a month text such as '2018-01', '2018-1' or '01/2019' into a date (day 1 when absent).

    ``on_error='raise'`` fails the job with an error naming an unreadable text; ``'null'`` gives null.
    For whole tables prefer :func:`parse_month_date_column`, which evaluates each regex once.
    """
    if on_error not in ("raise", "null"):
        raise ValueError("on_error must be 'raise' or 'null'")
    c = F.col(c) if isinstance(c, str) else c
    s = strip_whitespace(c)
    parsed = _date_from_parts(_layout_index(s), _parts(s))
    if on_error == "null":
        return parsed
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unreadable date: '"), c, F.lit("'")))).otherwise(parsed)


def parse_month_date_column(df: DataFrame, column: str, on_error: str = "raise", output: str | None = None) -> DataFrame:
    """Replace ``column`` (or add ``output``) with its parsed date, in staged projections so that
    trimming, shape matching and splitting run once per value, and only for texts that a cast can't read."""
    if on_error not in ("raise", "null"):
        raise ValueError("on_error must be 'raise' or 'null'")
    output = output or column
    df = df.withColumn("__date_u", F.when(F.col(column).rlike(USUAL_MONTH), F.col(column).try_cast("date")))
    df = df.withColumn("__date_s", F.when(F.col("__date_u").isNull(), strip_whitespace(F.col(column))))
    df = df.withColumns({"__date_l": _layout_index(F.col("__date_s")), "__date_p": _parts(F.col("__date_s"))})
    df = df.withColumn("__date_d", F.coalesce("__date_u", _date_from_parts(F.col("__date_l"), F.col("__date_p"))))
    if on_error == "raise":
        value = F.when(F.col(column).isNotNull() & F.col("__date_d").isNull(),
                       F.raise_error(F.concat(F.lit("unreadable date: '"), F.col(column), F.lit("'")))
                       ).otherwise(F.col("__date_d"))
    else:
        value = F.col("__date_d")
    return df.withColumn(output, value).drop("__date_u", "__date_s", "__date_l", "__date_p", "__date_d")
