"""Column names of the rail-punctuality export and of the cleaned table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 fields of the monthly export, in export order.
RAW_COLUMNS = [
    "date", "service", "dep_station", "arr_station", "journey_time", "n_sched", "n_cancel",
    "cancel_comments", "n_dep", "dep_late", "dep_all", "dep_delay_comments", "n_arr", "arr_late",
    "arr_all", "arr_delay_comments", "n_15", "n_30", "n_60", "pct_external", "pct_infra",
    "pct_traffic", "pct_rolling", "pct_station", "pct_passenger", "avg_delay_over_15",
]

COMMENT_PATTERN = "comments$"
COMMENT_COLUMNS = ["cancel_comments", "dep_delay_comments", "arr_delay_comments"]
KEPT_COLUMNS = [c for c in RAW_COLUMNS if c not in COMMENT_COLUMNS]  # 23 columns

LABEL_COLUMNS = ["service", "dep_station", "arr_station"]
STATION_COLUMNS = ["dep_station", "arr_station"]
ROUTE = ["dep_station", "arr_station"]
KEY_COLUMNS = ["date", "service", "dep_station", "arr_station", "n_sched"]
MERGE_KEY = ["date", "service", "dep_station", "arr_station"]
NUMERIC_COLUMNS = [c for c in KEPT_COLUMNS if c not in ["date"] + LABEL_COLUMNS]  # 19 columns
COUNT_COLUMNS = ["n_sched", "n_cancel", "n_dep", "n_arr", "n_15", "n_30", "n_60"]
CAUSE_SHARES = ["pct_external", "pct_infra", "pct_traffic", "pct_rolling", "pct_station", "pct_passenger"]

DERIVED_COLUMNS = ["year", "month", "season", "delay_category", "cancellation_rate", "punctuality_rate"]
CLEANED_COLUMNS = KEPT_COLUMNS + DERIVED_COLUMNS  # 29 columns
RATE_COLUMNS = ["cancellation_rate", "punctuality_rate"]
# Per-row marks of the cleaning job: a delay that was missing and could be computed.
RECOVERY_FLAGS = ["dep_late_recovered", "dep_all_recovered", "arr_late_recovered", "arr_all_recovered"]

# Twelve measures summarised by the distribution profile.
DISTRIBUTION_COLUMNS = [
    "n_sched", "arr_all", "dep_all", "arr_late", "dep_late", "cancellation_rate", "punctuality_rate",
    "journey_time", "pct_external", "pct_infra", "pct_traffic", "pct_rolling",
]
# Nine columns of the correlation matrix.
CORRELATION_COLUMNS = [
    "arr_all", "dep_all", "arr_late", "n_15", "n_30", "n_60", "cancellation_rate",
    "punctuality_rate", "journey_time",
]

# Headers of the semicolon export files, in the order of RAW_COLUMNS.
EXPORT_HEADERS = [
    "Date", "Service", "Departure station", "Arrival station", "Average journey time",
    "Number of scheduled trains", "Number of cancelled trains", "Cancellation comments",
    "Number of trains delayed at departure", "Average delay of late trains at departure",
    "Average delay of all trains at departure", "Departure delay comments",
    "Number of trains delayed at arrival", "Average delay of late trains at arrival",
    "Average delay of all trains at arrival", "Arrival delay comments",
    "Number of trains delayed > 15min", "Number of trains delayed > 30min",
    "Number of trains delayed > 60min", "Pct delay due to external causes",
    "Pct delay due to infrastructure", "Pct delay due to traffic management",
    "Pct delay due to rolling stock", "Pct delay due to station management",
    "Pct delay due to passenger handling", "Average delay of trains delayed > 15min",
]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])


def _typed_field(name: str) -> T.StructField:
    if name == "date":
        return T.StructField(name, T.DateType(), True)
    if name in LABEL_COLUMNS or name in ("season", "delay_category"):
        return T.StructField(name, T.StringType(), True)
    if name in ("year", "month"):
        return T.StructField(name, T.IntegerType(), True)
    return T.StructField(name, T.DoubleType(), True)


TYPED_SCHEMA = T.StructType([_typed_field(c) for c in KEPT_COLUMNS])
CLEANED_SCHEMA = T.StructType([_typed_field(c) for c in CLEANED_COLUMNS])
