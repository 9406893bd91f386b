"""Reports on routes over time, recomputed with pandas from the tables they start from."""

import collections
import datetime
import itertools

import numpy as np
import pandas as pd
import pytest

from tamis import schema as S
from tamis.plans import queries
from tamis.plans.queries import conflicting_fields


@pytest.fixture(scope="module")
def cleaned(spark, small_dir):
    rows = queries.clean_punctuality_table(spark, small_dir).toPandas()
    rows["month_start"] = pd.to_datetime(rows["date"]).dt.to_period("M").dt.start_time
    return rows


def test_conflicting_fields_shuffle_whole_records_and_agree_for_crowded_months(spark):
    def record(station, **figures):
        known = {"date": datetime.date(2020, 1, 1), "service": "NATIONAL", "dep_station": station, "arr_station": "B", **figures}
        return tuple(known.get(c) for c in S.CLEANED_COLUMNS)

    rows = [record("A", n_15=1.0, arr_all=0.0), record("A", n_15=4.0, arr_all=-0.0), record("A", n_15=4.0, delay_category="x"),
            record("C", n_15=1.0), record("C", n_15=1.0), record("D", n_15=2.0), record(None, n_15=1.0), record(None, n_15=2.0)]
    records = spark.createDataFrame(rows, S.CLEANED_SCHEMA)
    expected = {("A", "n_15", 2, False, 1.0, 4.0), ("A", "arr_all", 2, True, 0.0, 0.0), ("A", "delay_category", 2, True, None, None)}
    for crowded in (10, 2, 0):
        found = conflicting_fields(records, crowded)
        got = [(r.dep_station, r.field, r.n_values, r.has_null, r.min_value, r.max_value) for r in found.collect()]
        assert len(got) == 3 and set(got) == expected
    # One exchange, of whole records, and none of single fields.
    plan = conflicting_fields(records)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
