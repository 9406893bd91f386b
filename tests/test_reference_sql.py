import math
import os

import duckdb
import pandas as pd
import pytest

from tamis.plans import queries as q
from tamis.plans.reference_sql import REFERENCE_SQL

TABLES = ["punctuality_raw", "punctuality_revisions", "csv_export_lines", "merge_reviews"]


@pytest.fixture(scope="module")
def con(small_dir):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_dir, t + '.parquet')}')")
    return c


def _canon(v):
    """A comparable form of a cell: floats stay floats (compared with a tolerance), the rest as text."""
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return "<null>"
    if hasattr(v, "tolist") and not isinstance(v, (int, float)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return "[" + ", ".join(map(str, v)) + "]"
    if isinstance(v, float):
        return v
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return str(v)


def _sort_key(row):
    # Rounded text first (so engines' last-digit noise does not reorder rows), then the exact value.
    return tuple((f"{v:.6g}", v) if isinstance(v, float) else (v, 0.0) for v in row)


def _rows(df: pd.DataFrame):
    return sorted((tuple(_canon(v) for v in row) for row in df.itertuples(index=False)), key=_sort_key)


def _same(a, b) -> bool:
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12):
                    return False
            elif x != y:
                return False
    return True


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_equals_reference_sql(spark, con, small_dir, name):
    got = getattr(q, name)(spark, small_dir).toPandas()
    exp = con.execute(REFERENCE_SQL[name]).df()
    assert list(got.columns) == list(exp.columns)
    assert _same(_rows(got), _rows(exp))
