"""Reference SQL (DuckDB dialect) stating what some reports return, over the input tables registered as
views under their names (punctuality_raw, punctuality_revisions, csv_export_lines, merge_reviews).

The statements are independent of the Spark code and are used by the test suite to check it.
"""

from tamis import schema as S
from tamis.functions.text import MISSING_VALUE_WORDS

_WORDS = ", ".join("'" + w.replace("'", "''") + "'" for w in MISSING_VALUE_WORDS)
# RE2 class of the characters Python's str.isspace() accepts.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IN ({_WORDS}) THEN NULL ELSE {c} END AS {c}"


READ_EXPORT_SQL = "SELECT " + ", ".join(_nulled(c) for c in S.RAW_COLUMNS) + " FROM punctuality_raw"

DROP_COMMENTS_SQL = f"SELECT {', '.join(S.KEPT_COLUMNS)} FROM ({READ_EXPORT_SQL})"

DISTINCT_RECORDS_SQL = f"SELECT DISTINCT * FROM ({DROP_COMMENTS_SQL})"

KEY_COMPLETE_SQL = (f"SELECT * FROM ({DISTINCT_RECORDS_SQL}) WHERE "
                    + " AND ".join(f"{c} IS NOT NULL" for c in S.KEY_COLUMNS))

COMPLETE_CASES_SQL = (f"SELECT * FROM ({READ_EXPORT_SQL}) WHERE "
                      + " AND ".join(f"{c} IS NOT NULL" for c in S.RAW_COLUMNS))

_NULL_CELLS = " + ".join(f"({c} IS NULL)::BIGINT" for c in S.RAW_COLUMNS)
_COL_NULLS = ", ".join(f"count(*) - count({c}) AS n_{c}" for c in S.RAW_COLUMNS)
_PERFECT_COLS = " + ".join(f"(n_{c} = 0)::INT" for c in S.RAW_COLUMNS)
NULL_SUMMARY_SQL = f"""
WITH r AS ({READ_EXPORT_SQL}),
a AS (SELECT count(*) AS rows, sum({_NULL_CELLS}) AS null_cells, count(*) FILTER (WHERE {_NULL_CELLS} = 0) AS perfect_rows,
             {_COL_NULLS} FROM r)
SELECT rows::BIGINT AS rows, {len(S.RAW_COLUMNS)}::INT AS columns, coalesce(null_cells, 0)::BIGINT AS null_cells,
       perfect_rows::BIGINT AS perfect_rows, (rows - perfect_rows)::BIGINT AS rows_lost_if_strict_drop,
       ({_PERFECT_COLS})::INT AS perfect_columns, ({len(S.RAW_COLUMNS)} - ({_PERFECT_COLS}))::INT AS columns_lost_if_strict_drop
FROM a
"""

NORMALIZED_LABELS_SQL = f"""
SELECT DISTINCT text, upper({_strip('text')}) AS normalized
FROM (SELECT unnest([service, dep_station, arr_station]) AS text FROM ({KEY_COMPLETE_SQL}))
WHERE text IS NOT NULL
"""

_PLAIN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DECIMAL_TEXTS_SQL = f"""
WITH t AS (SELECT DISTINCT text FROM (SELECT unnest([{', '.join(S.NUMERIC_COLUMNS)}]) AS text FROM ({KEY_COMPLETE_SQL}))
           WHERE text IS NOT NULL),
s AS (SELECT text, replace({_strip('text')}, ',', '.') AS s FROM t),
v AS (SELECT text, CASE WHEN regexp_matches(s, '{_PLAIN}') THEN TRY_CAST(s AS DOUBLE) END AS value FROM s)
SELECT text, CASE WHEN isfinite(value) THEN value END AS value FROM v
"""

MONTH_DATES_SQL = f"""
WITH t AS (SELECT DISTINCT date AS date_text FROM ({KEY_COMPLETE_SQL}) WHERE date IS NOT NULL),
s AS (SELECT date_text, {_strip('date_text')} AS s FROM t),
p AS (SELECT date_text, s, string_split_regex(s, '[-/]') AS p FROM s)
SELECT date_text, coalesce(
  CASE WHEN regexp_full_match(s, '[0-9]{{4}}-[0-9]{{1,2}}') THEN try_strptime(p[1] || '-' || p[2] || '-1', '%Y-%m-%d')::DATE END,
  CASE WHEN regexp_full_match(s, '[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(p[2] || '-' || p[1] || '-1', '%Y-%m-%d')::DATE END,
  CASE WHEN regexp_full_match(s, '[0-9]{{4}}/[0-9]{{1,2}}') THEN try_strptime(p[1] || '-' || p[2] || '-1', '%Y-%m-%d')::DATE END,
  CASE WHEN regexp_full_match(s, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime(p[1] || '-' || p[2] || '-' || p[3], '%Y-%m-%d')::DATE END,
  CASE WHEN regexp_full_match(s, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(p[3] || '-' || p[1] || '-' || p[2], '%Y-%m-%d')::DATE END,
  CASE WHEN regexp_full_match(s, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(p[3] || '-' || p[2] || '-' || p[1], '%Y-%m-%d')::DATE END
) AS date
FROM p
"""

def _clean(expr: str) -> str:
    inner = f"upper({_strip(expr)})"
    return ("replace(" + _strip(f"regexp_replace(translate({inner}, '13458@''`-', 'IEASBA'), '{_WS}+', ' ', 'g')")
            + ", 'ST ', 'SAINT ')")


_TYPED_LABELS_SQL = f"""
SELECT upper({_strip('dep_station')}) AS dep_station, upper({_strip('arr_station')}) AS arr_station
FROM ({KEY_COMPLETE_SQL})
"""
_INVALID = "('', '0', 'NAN', 'NONE', 'NULL', 'N/A', 'NA')"

STATION_SPELLING_SQL = f"""
WITH v AS (SELECT DISTINCT value FROM (SELECT unnest([dep_station, arr_station]) AS value FROM ({_TYPED_LABELS_SQL}))
           WHERE value IS NOT NULL)
SELECT value, {_clean('value')} AS cleaned, {_clean('value')} NOT IN {_INVALID} AS valid FROM v
"""

STATION_VOCABULARY_SQL = f"""
WITH c AS (SELECT {_clean('value')} AS spelling FROM
             (SELECT unnest([dep_station, arr_station]) AS value FROM ({_TYPED_LABELS_SQL})) WHERE value IS NOT NULL)
SELECT spelling, count(*)::BIGINT AS n FROM c WHERE spelling NOT IN {_INVALID} GROUP BY spelling
"""

# Character multiset overlap: characters numbered by occurrence, then a plain join of (char, k).
_TOKENS = """
SELECT s, ch, row_number() OVER (PARTITION BY s, ch ORDER BY pos) AS k
FROM (SELECT s, unnest(string_split(s, '')) AS ch, generate_subscripts(string_split(s, ''), 1) AS pos FROM {src})
"""

STATION_SIMILARITY_PAIRS_SQL = f"""
WITH vocab AS ({STATION_VOCABULARY_SQL}),
w AS (SELECT spelling AS s FROM vocab),
tok AS ({_TOKENS.format(src='w')}),
common AS (SELECT a.s AS a, b.s AS b, count(*) AS c FROM tok a JOIN tok b ON a.ch = b.ch AND a.k = b.k AND a.s < b.s
           GROUP BY a.s, b.s)
SELECT a, b, floor(200 * c / (length(a) + length(b)))::INT AS score FROM common
WHERE floor(200 * c / (length(a) + length(b))) >= 80
"""

def _decimal(c: str) -> str:
    s = f"replace({_strip(c)}, ',', '.')"
    v = f"CASE WHEN regexp_matches({s}, '{_PLAIN}') THEN TRY_CAST({s} AS DOUBLE) END"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _month_date(c: str) -> str:
    s = _strip(c)
    p = f"string_split_regex({s}, '[-/]')"
    layouts = [
        (r"[0-9]{4}-[0-9]{1,2}", "1", "2", None), (r"[0-9]{1,2}/[0-9]{4}", "2", "1", None),
        (r"[0-9]{4}/[0-9]{1,2}", "1", "2", None), (r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "1", "2", "3"),
        (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "3", "1", "2"), (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "3", "2", "1"),
    ]
    cases = []
    for rx, y, m, d in layouts:
        day = "'1'" if d is None else f"{p}[{d}]"
        cases.append(f"CASE WHEN regexp_full_match({s}, '{rx}') THEN "
                     f"try_strptime({p}[{y}] || '-' || {p}[{m}] || '-' || {day}, '%Y-%m-%d')::DATE END")
    return "coalesce(" + ", ".join(cases) + ")"


def _typed_expr(c: str) -> str:
    if c == "date":
        return f"{_month_date(c)} AS date"
    if c in S.LABEL_COLUMNS:
        return f"upper({_strip(c)}) AS {c}"
    return f"{_decimal(c)} AS {c}"


TYPED_SQL = "SELECT " + ", ".join(_typed_expr(c) for c in S.KEPT_COLUMNS) + f" FROM ({KEY_COMPLETE_SQL})"

CALENDAR_SQL = f"""
SELECT DISTINCT date, year(date)::INT AS year, month(date)::INT AS month,
  CASE WHEN month(date) IN (12, 1, 2) THEN 'winter' WHEN month(date) IN (3, 4, 5) THEN 'spring'
       WHEN month(date) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
FROM ({TYPED_SQL}) WHERE date IS NOT NULL
"""

_SORTED_WORDS = "array_to_string(list_sort(list_filter(string_split_regex({x}, '{ws}+'), lambda w: length(w) > 0)), ' ')"

STATION_PAIR_SCORE_SQL = f"""
WITH p AS (SELECT DISTINCT {_clean('dep_station')} AS dep_spelling, {_clean('arr_station')} AS arr_spelling
           FROM ({_TYPED_LABELS_SQL})),
v AS (SELECT * FROM p WHERE dep_spelling NOT IN {_INVALID} AND arr_spelling NOT IN {_INVALID}),
w AS (SELECT dep_spelling, arr_spelling,
             {_SORTED_WORDS.format(x='dep_spelling', ws=_WS)} AS a2, {_SORTED_WORDS.format(x='arr_spelling', ws=_WS)} AS b2 FROM v),
ta AS (SELECT dep_spelling, arr_spelling, ch, row_number() OVER (PARTITION BY dep_spelling, arr_spelling, ch ORDER BY pos) AS k
       FROM (SELECT dep_spelling, arr_spelling, unnest(string_split(a2, '')) AS ch,
                    generate_subscripts(string_split(a2, ''), 1) AS pos FROM w)),
tb AS (SELECT dep_spelling, arr_spelling, ch, row_number() OVER (PARTITION BY dep_spelling, arr_spelling, ch ORDER BY pos) AS k
       FROM (SELECT dep_spelling, arr_spelling, unnest(string_split(b2, '')) AS ch,
                    generate_subscripts(string_split(b2, ''), 1) AS pos FROM w)),
c AS (SELECT ta.dep_spelling, ta.arr_spelling, count(*) AS c FROM ta JOIN tb
      ON ta.dep_spelling = tb.dep_spelling AND ta.arr_spelling = tb.arr_spelling AND ta.ch = tb.ch AND ta.k = tb.k
      GROUP BY ta.dep_spelling, ta.arr_spelling)
SELECT w.dep_spelling, w.arr_spelling,
       CASE WHEN length(a2) + length(b2) = 0 THEN 100
            ELSE floor(200 * coalesce(c.c, 0) / (length(a2) + length(b2))) END::INT AS score
FROM w LEFT JOIN c ON w.dep_spelling = c.dep_spelling AND w.arr_spelling = c.arr_spelling
"""

_DETECT_ONE = """
SELECT '{c}' AS "column", avg(length({c})) AS avg_len,
       sum(length(regexp_replace({c}, '[^0-9]', '', 'g'))) / greatest(sum(length({c})), 1) AS digit_ratio,
       count(DISTINCT {c}) / greatest(count(*), 1) AS unique_ratio, count(DISTINCT {c})::BIGINT AS n_distinct,
       count({c}) AS nn
FROM ({typed})
"""
DETECT_STATIONS_SQL = ("SELECT \"column\", avg_len, digit_ratio, unique_ratio, n_distinct, "
                       "(avg_len < 50 AND digit_ratio < 0.05 AND unique_ratio < 0.1 AND n_distinct >= 5) AS selected FROM ("
                       + " UNION ALL ".join(_DETECT_ONE.format(c=c, typed=TYPED_SQL) for c in S.STATION_COLUMNS)
                       + ") WHERE nn > 0")

_KEPT = ", ".join(S.KEPT_COLUMNS)
REJECTED_ROWS_SQL = f"""
WITH r AS ({DROP_COMMENTS_SQL}),
g AS (SELECT {_KEPT}, count(*) AS n FROM r GROUP BY ALL),
dup AS (SELECT {_KEPT}, 'duplicate' AS reason FROM g, range(1, n) WHERE n > 1),
miss AS (SELECT {_KEPT}, 'missing_key' AS reason FROM g WHERE {' OR '.join(f'{c} IS NULL' for c in S.KEY_COLUMNS)})
SELECT * FROM dup UNION ALL SELECT * FROM miss
"""

RETENTION_FUNNEL_SQL = f"""
WITH c AS (SELECT (SELECT count(*) FROM punctuality_raw) AS raw, (SELECT count(*) FROM ({DISTINCT_RECORDS_SQL})) AS dedup,
                  (SELECT count(*) FROM ({KEY_COMPLETE_SQL})) AS kc),
s AS (SELECT 'raw' AS stage, 1 AS position, raw AS rows, 0 AS lost, raw AS base FROM c UNION ALL
      SELECT 'deduplicated', 2, dedup, raw - dedup, raw FROM c UNION ALL
      SELECT 'key_complete', 3, kc, dedup - kc, raw FROM c UNION ALL
      SELECT 'final', 4, kc, 0, raw FROM c)
SELECT stage, position::INT AS position, rows::BIGINT AS rows, rows / nullif(base, 0) AS share, lost::BIGINT AS lost,
       lost / nullif(base, 0) AS lost_share FROM s
"""


# ---- the whole cleaning job -------------------------------------------------------------------------

_VOCAB_CTES = f"""
typed AS ({TYPED_SQL}),
vals AS (SELECT value, count(*) AS n FROM (SELECT unnest([dep_station, arr_station]) AS value FROM typed)
         WHERE value IS NOT NULL GROUP BY value),
spell AS (SELECT value, n, {_clean('value')} AS cleaned FROM vals),
vocab AS (SELECT cleaned AS spelling, sum(n)::BIGINT AS n FROM spell WHERE cleaned NOT IN {_INVALID} GROUP BY cleaned),
w AS (SELECT spelling AS s FROM vocab),
tok AS ({_TOKENS.format(src='w')}),
common AS (SELECT a.s AS a, b.s AS b, count(*) AS c FROM tok a JOIN tok b ON a.ch = b.ch AND a.k = b.k AND a.s < b.s
           GROUP BY a.s, b.s),
pairs AS (SELECT a, b FROM common WHERE floor(200 * c / (length(a) + length(b))) >= 80),
edges AS (SELECT a, b FROM pairs UNION ALL SELECT b AS a, a AS b FROM pairs),
reach(v, r) AS (SELECT spelling, spelling FROM vocab UNION SELECT e.b, reach.r FROM reach JOIN edges e ON reach.v = e.a),
clus AS (SELECT v AS spelling, min(r) AS cluster FROM reach GROUP BY v),
ranked AS (SELECT c.cluster, c.spelling, row_number() OVER (PARTITION BY c.cluster ORDER BY vocab.n DESC, c.spelling) AS rk
           FROM clus c JOIN vocab USING (spelling)),
canon AS (SELECT c.spelling, r.spelling AS canonical FROM clus c JOIN ranked r ON c.cluster = r.cluster AND r.rk = 1),
dict AS (SELECT s.value, s.cleaned, s.cleaned NOT IN {_INVALID} AS valid, s.n,
                CASE WHEN s.cleaned NOT IN {_INVALID} THEN canon.canonical END AS canonical
         FROM spell s LEFT JOIN canon ON s.cleaned = canon.spelling)
"""


def _guarded_median(col: str, donor: str) -> str:
    return (f"CASE WHEN dep_station IS NULL OR arr_station IS NULL THEN NULL ELSE "
            f"median(CASE WHEN {donor} THEN {col} END) OVER (PARTITION BY dep_station, arr_station) END")


_NEG = [(c, f"{c} < 0", f"{c} >= 0") for c in S.COUNT_COLUMNS]
_OVER = [(c, f"{c} IS NOT NULL AND n_sched IS NOT NULL AND {c} > n_sched",
          f"{c} IS NOT NULL AND n_sched IS NOT NULL AND {c} <= n_sched") for c in ["n_cancel", "n_dep", "n_arr"]]


def _layer(src: str, specs: list, counter: str) -> str:
    meds = ", ".join(f"{_guarded_median(c, donor)} AS m_{c}" for c, _, donor in specs)
    bads = ", ".join(f"coalesce({bad}, false) AS b_{c}" for c, bad, _ in specs)
    repl = ", ".join(f"CASE WHEN b_{c} THEN m_{c} ELSE {c} END AS {c}" for c, _, _ in specs)
    excl = ", ".join([f"m_{c}" for c, _, _ in specs] + [f"b_{c}" for c, _, _ in specs])
    count = " + ".join(f"b_{c}::INT" for c, _, _ in specs)
    return f"SELECT * EXCLUDE ({excl}) REPLACE ({repl}), ({count}) AS {counter} FROM (SELECT *, {meds}, {bads} FROM {src})"


_RECOVERED = f"""
SELECT * REPLACE (
  CASE WHEN dep_late IS NULL AND dep_all IS NOT NULL AND n_dep IS NOT NULL AND n_dep > 0 THEN dep_all * n_sched / n_dep ELSE dep_late END AS dep_late,
  CASE WHEN dep_all IS NULL AND dep_late IS NOT NULL AND n_dep IS NOT NULL THEN dep_late * n_dep / nullif(n_sched, 0) ELSE dep_all END AS dep_all,
  CASE WHEN arr_late IS NULL AND arr_all IS NOT NULL AND n_arr IS NOT NULL AND n_arr > 0 THEN arr_all * n_sched / n_arr ELSE arr_late END AS arr_late,
  CASE WHEN arr_all IS NULL AND arr_late IS NOT NULL AND n_arr IS NOT NULL THEN arr_late * n_arr / nullif(n_sched, 0) ELSE arr_all END AS arr_all)
FROM canonical_rows
"""

_FEATURED = """
SELECT *, year(date)::INT AS year, month(date)::INT AS month,
  CASE WHEN month(date) IN (12, 1, 2) THEN 'winter' WHEN month(date) IN (3, 4, 5) THEN 'spring'
       WHEN month(date) IN (6, 7, 8) THEN 'summer' WHEN month(date) IN (9, 10, 11) THEN 'autumn' END AS season,
  CASE WHEN arr_all <= 0 THEN 'early' WHEN arr_all <= 5 THEN 'on_time' WHEN arr_all <= 15 THEN 'slight'
       WHEN arr_all <= 30 THEN 'moderate' WHEN arr_all > 30 THEN 'severe' END AS delay_category
FROM recovered
"""

_CLEANED_CTES = f"""{_VOCAB_CTES},
canonical_rows AS (SELECT t.* REPLACE (d1.canonical AS dep_station, d2.canonical AS arr_station)
                   FROM typed t LEFT JOIN dict d1 ON t.dep_station = d1.value LEFT JOIN dict d2 ON t.arr_station = d2.value),
recovered AS ({_RECOVERED}),
featured AS ({_FEATURED}),
r_neg AS ({_layer('featured', _NEG, 'fixed_negative')}),
r_over AS ({_layer('r_neg', _OVER, 'fixed_over')}),
r_h1 AS ({_layer('r_over', [('n_30', 'n_15 IS NOT NULL AND n_30 IS NOT NULL AND n_30 > n_15', 'n_15 IS NOT NULL AND n_30 IS NOT NULL AND n_30 <= n_15')], 'fix_h1')}),
r_h2 AS ({_layer('r_h1', [('n_60', 'n_30 IS NOT NULL AND n_60 IS NOT NULL AND n_60 > n_30', 'n_30 IS NOT NULL AND n_60 IS NOT NULL AND n_60 <= n_30')], 'fix_h2')}),
c_neg AS ({_layer('canonical_rows', _NEG, 'fixed_negative')}),
c_over AS ({_layer('c_neg', _OVER, 'fixed_over')}),
c_h1 AS ({_layer('c_over', [('n_30', 'n_15 IS NOT NULL AND n_30 IS NOT NULL AND n_30 > n_15', 'n_15 IS NOT NULL AND n_30 IS NOT NULL AND n_30 <= n_15')], 'fix_h1')}),
c_h2 AS ({_layer('c_h1', [('n_60', 'n_30 IS NOT NULL AND n_60 IS NOT NULL AND n_60 > n_30', 'n_30 IS NOT NULL AND n_60 IS NOT NULL AND n_60 <= n_30')], 'fix_h2')}),
cleaned AS (SELECT {', '.join(S.KEPT_COLUMNS)}, year, month, season, delay_category,
                   n_cancel / nullif(n_sched, 0) AS cancellation_rate, 1 - n_arr / nullif(n_sched, 0) AS punctuality_rate,
                   fixed_negative, fixed_over, fix_h1 + fix_h2 AS fixed_hierarchy
            FROM r_h2)
"""


def _over_cleaned(select: str) -> str:
    return f"WITH RECURSIVE {_CLEANED_CTES} {select}"


CLEANED_TABLE_SQL = _over_cleaned(f"SELECT {', '.join(S.CLEANED_COLUMNS)} FROM cleaned")

STATION_CLUSTERS_SQL = _over_cleaned(
    "SELECT c.spelling, c.cluster, count(*) OVER (PARTITION BY c.cluster)::BIGINT AS size FROM clus c")
STATION_CANONICAL_SQL = _over_cleaned("SELECT spelling, canonical FROM canon")
STATION_DICTIONARY_SQL = _over_cleaned("SELECT value, cleaned, valid, n::BIGINT AS n, canonical FROM dict")
CANONICAL_ROWS_SQL = _over_cleaned(f"SELECT {', '.join(S.KEPT_COLUMNS)} FROM canonical_rows")
MERGE_REVIEW_SQL = _over_cleaned(
    "SELECT canonical, list_sort(list(value)) AS variants, count(*)::BIGINT AS n_variants FROM dict "
    "GROUP BY canonical HAVING count(*) > 1")
CLUSTER_SUMMARY_SQL = _over_cleaned(
    "SELECT count(*)::BIGINT AS clusters, count(*) FILTER (WHERE size > 1)::BIGINT AS clusters_with_merge, "
    "coalesce(sum(size - 1) FILTER (WHERE size > 1), 0)::BIGINT AS variants_merged, 80::INT AS threshold, "
    "2::INT AS station_columns FROM (SELECT cluster, count(*) AS size FROM clus GROUP BY cluster)")
CORRECTION_COUNTS_SQL = _over_cleaned(
    "SELECT sum(fixed_negative)::BIGINT AS values_fixed_negative, sum(fixed_over)::BIGINT AS values_fixed_count_vs_scheduled, "
    "sum(fixed_hierarchy)::BIGINT AS values_fixed_delay_hierarchy FROM cleaned")
VALUE_COUNTS_SEASON_SQL = _over_cleaned(
    "SELECT season, count(*)::BIGINT AS n FROM cleaned WHERE season IS NOT NULL GROUP BY season")
DELAY_CATEGORY_SHARES_SQL = _over_cleaned("""
SELECT d.delay_category, d.position::INT AS position, coalesce(c.n, 0)::BIGINT AS n,
       coalesce(c.n, 0) / nullif(sum(coalesce(c.n, 0)) OVER (), 0) AS share
FROM (VALUES ('early', 1), ('on_time', 2), ('slight', 3), ('moderate', 4), ('severe', 5)) d(delay_category, position)
LEFT JOIN (SELECT delay_category, count(*) AS n FROM cleaned WHERE delay_category IS NOT NULL GROUP BY delay_category) c
USING (delay_category)""")
MEAN_DELAY_BY_DEPARTURE_SQL = _over_cleaned(
    "SELECT dep_station, count(arr_all)::BIGINT AS n, avg(arr_all) AS mean_arr_all FROM cleaned "
    "WHERE dep_station IS NOT NULL GROUP BY dep_station")
WORST_DEPARTURE_STATIONS_SQL = _over_cleaned("""
SELECT row_number() OVER (ORDER BY mean_arr_all DESC NULLS LAST, dep_station)::INT AS rank, dep_station, n, mean_arr_all
FROM (SELECT dep_station, count(arr_all)::BIGINT AS n, avg(arr_all) AS mean_arr_all FROM cleaned
      WHERE dep_station IS NOT NULL GROUP BY dep_station)
ORDER BY rank LIMIT 10""")
MONTHLY_TREND_SQL = _over_cleaned(
    "SELECT date_trunc('month', date)::DATE AS month_start, count(arr_all)::BIGINT AS n, avg(arr_all) AS mean_arr_all "
    "FROM cleaned WHERE date IS NOT NULL GROUP BY 1")
TREND_BASELINE_SQL = _over_cleaned(
    "SELECT count(m)::BIGINT AS months, avg(m) AS baseline FROM "
    "(SELECT avg(arr_all) AS m FROM cleaned WHERE date IS NOT NULL GROUP BY date_trunc('month', date))")
DELAY_CATEGORY_SQL = _over_cleaned(
    "SELECT DISTINCT arr_all, delay_category FROM cleaned WHERE arr_all IS NOT NULL")
CANCELLATION_RATE_SQL = _over_cleaned(
    "SELECT DISTINCT n_cancel, n_sched, n_cancel / nullif(n_sched, 0) AS cancellation_rate FROM cleaned "
    "WHERE n_cancel IS NOT NULL AND n_sched IS NOT NULL")
PUNCTUALITY_RATE_SQL = _over_cleaned(
    "SELECT DISTINCT n_arr, n_sched, 1 - n_arr / nullif(n_sched, 0) AS punctuality_rate FROM cleaned "
    "WHERE n_arr IS NOT NULL AND n_sched IS NOT NULL")
PCT_CAUSE_TOTAL_SQL = _over_cleaned(
    f"SELECT {', '.join(S.CAUSE_SHARES)}, "
    + " + ".join(["0.0"] + [f"coalesce({c}, 0)" for c in S.CAUSE_SHARES]) + " AS pct_total FROM cleaned")
WORST_ROUTES_BY_YEAR_SQL = _over_cleaned("""
SELECT year, rank::INT AS rank, dep_station, arr_station, n, mean_punctuality FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY mean_punctuality, dep_station, arr_station) AS rank FROM (
    SELECT year, dep_station, arr_station, count(*)::BIGINT AS n, avg(punctuality_rate) AS mean_punctuality FROM cleaned
    WHERE year IS NOT NULL AND dep_station IS NOT NULL AND arr_station IS NOT NULL AND punctuality_rate IS NOT NULL
    GROUP BY ALL))
WHERE rank <= 10""")
DELAY_CAUSE_BREAKDOWN_SQL = _over_cleaned(
    "SELECT service, year, count(*)::BIGINT AS n, "
    + ", ".join(f"avg({c}) AS mean_{c}" for c in S.CAUSE_SHARES)
    + " FROM cleaned WHERE service IS NOT NULL AND year IS NOT NULL GROUP BY service, year")
SEASONAL_CANCELLATION_SQL = _over_cleaned(
    "SELECT service, season, count(cancellation_rate)::BIGINT AS n, avg(cancellation_rate) AS mean_cancellation_rate "
    "FROM cleaned WHERE service IS NOT NULL AND season IS NOT NULL GROUP BY service, season")
_CLEAN_NULLS = " + ".join(f"({c} IS NULL)::BIGINT" for c in S.CLEANED_COLUMNS)
MONTHLY_COMPLETENESS_SQL = _over_cleaned(
    f"SELECT date_trunc('month', date)::DATE AS month_start, count(*)::BIGINT AS rows, sum({_CLEAN_NULLS})::BIGINT AS null_cells, "
    f"1 - sum({_CLEAN_NULLS}) / (count(*) * {len(S.CLEANED_COLUMNS)}) AS completeness FROM cleaned "
    "WHERE date IS NOT NULL GROUP BY 1")
COLUMN_COMPLETENESS_SQL = _over_cleaned(
    " UNION ALL ".join(f"SELECT '{c}' AS \"column\", 1 - (count(*) - count({c})) / nullif(count(*), 0) AS completeness FROM cleaned"
                       for c in S.CLEANED_COLUMNS)
    + f" UNION ALL SELECT 'overall', 1 - sum({_CLEAN_NULLS}) / nullif(count(*) * {len(S.CLEANED_COLUMNS)}, 0) FROM cleaned")
RANGE_SUMMARY_SQL = _over_cleaned(
    "SELECT min(date) AS date_min, max(date) AS date_max, min(cancellation_rate) AS cancellation_rate_min, "
    "avg(cancellation_rate) AS cancellation_rate_mean, max(cancellation_rate) AS cancellation_rate_max, "
    "min(punctuality_rate) AS punctuality_rate_min, avg(punctuality_rate) AS punctuality_rate_mean, "
    "max(punctuality_rate) AS punctuality_rate_max FROM cleaned")
ROUTE_MONTH_CONFLICTS_SQL = _over_cleaned(f"""
SELECT date, service, dep_station, arr_station, sum(k)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions FROM (
  SELECT {', '.join(S.CLEANED_COLUMNS)}, count(*) AS k FROM cleaned
  WHERE date IS NOT NULL AND service IS NOT NULL AND dep_station IS NOT NULL AND arr_station IS NOT NULL GROUP BY ALL)
GROUP BY date, service, dep_station, arr_station HAVING sum(k) > 1""")

_KEPT_LIST = ", ".join(S.KEPT_COLUMNS)
RECOVER_LATE_SQL = _over_cleaned(f"""
SELECT * EXCLUDE (dl, al) REPLACE (CASE WHEN dl THEN dep_all * n_sched / n_dep ELSE dep_late END AS dep_late,
                                   CASE WHEN al THEN arr_all * n_sched / n_arr ELSE arr_late END AS arr_late),
       dl AS dep_late_recovered, al AS arr_late_recovered
FROM (SELECT {_KEPT_LIST},
             coalesce(dep_late IS NULL AND dep_all IS NOT NULL AND n_dep IS NOT NULL AND n_dep > 0, false) AS dl,
             coalesce(arr_late IS NULL AND arr_all IS NOT NULL AND n_arr IS NOT NULL AND n_arr > 0, false) AS al
      FROM canonical_rows)""")
RECOVER_OVERALL_SQL = _over_cleaned(f"""
SELECT * EXCLUDE (dl, al) REPLACE (CASE WHEN dl THEN dep_late * n_dep / nullif(n_sched, 0) ELSE dep_all END AS dep_all,
                                   CASE WHEN al THEN arr_late * n_arr / nullif(n_sched, 0) ELSE arr_all END AS arr_all),
       dl AS dep_all_recovered, al AS arr_all_recovered
FROM (SELECT {_KEPT_LIST},
             coalesce(dep_all IS NULL AND dep_late IS NOT NULL AND n_dep IS NOT NULL, false) AS dl,
             coalesce(arr_all IS NULL AND arr_late IS NOT NULL AND n_arr IS NOT NULL, false) AS al
      FROM canonical_rows)""")
REPAIR_NEGATIVE_SQL = _over_cleaned(f"SELECT {_KEPT_LIST}, fixed_negative::INT AS fixed_negative FROM c_neg")
REPAIR_OVER_SQL = _over_cleaned(f"SELECT {_KEPT_LIST}, fixed_over::INT AS fixed_over FROM c_over")
REPAIR_HIERARCHY_SQL = _over_cleaned(f"SELECT {_KEPT_LIST}, (fix_h1 + fix_h2)::INT AS fixed_hierarchy FROM c_h2")

_RAW_NULLS = " UNION ALL ".join(
    f"SELECT 'raw' AS stage, '{c}' AS \"column\", (count(*) - count({c}))::BIGINT AS n_null FROM ({READ_EXPORT_SQL})"
    for c in S.RAW_COLUMNS)
_DEDUP_NULLS = " UNION ALL ".join(
    f"SELECT 'deduplicated', '{c}', (count(*) - count({c}))::BIGINT FROM ({DISTINCT_RECORDS_SQL})" for c in S.KEPT_COLUMNS)
_REC_NULLS = " UNION ALL ".join(f"SELECT 'recovered', '{c}', (count(*) - count({c}))::BIGINT FROM recovered"
                                for c in S.KEPT_COLUMNS)
NULL_COUNTS_SQL = _over_cleaned(f"{_RAW_NULLS} UNION ALL {_DEDUP_NULLS} UNION ALL {_REC_NULLS}")

_SHARE_SUM = " + ".join(f"coalesce({c}, 0)" for c in S.CAUSE_SHARES)
_ALL_NULL = " AND ".join(f"{c} IS NULL" for c in S.CLEANED_COLUMNS)
VALIDITY_SQL = _over_cleaned(f"""
SELECT rule, (v = 0)::INT AS passed FROM (SELECT unnest([
  {{'rule': 'cancellation_rate_in_0_1', 'v': count(*) FILTER (WHERE cancellation_rate < 0 OR cancellation_rate > 1)}},
  {{'rule': 'punctuality_rate_in_0_1', 'v': count(*) FILTER (WHERE punctuality_rate < 0 OR punctuality_rate > 1)}},
  {{'rule': 'no_negative_scheduled', 'v': count(*) FILTER (WHERE n_sched < 0)}},
  {{'rule': 'hierarchy_15min_30min', 'v': count(*) FILTER (WHERE n_15 < n_30)}},
  {{'rule': 'hierarchy_30min_60min', 'v': count(*) FILTER (WHERE n_30 < n_60)}},
  {{'rule': 'pct_delay_sum_le_105', 'v': count(*) FILTER (WHERE {_SHARE_SUM} > 105)}},
  {{'rule': 'date_range_sane', 'v': count(*) FILTER (WHERE date IS NULL OR date < DATE '2015-01-01' OR date > DATE '2026-12-31')}},
  {{'rule': 'service_only_2_values', 'v': count(*) FILTER (WHERE service IS NOT NULL AND service NOT IN ('NATIONAL', 'INTERNATIONAL'))}},
  {{'rule': 'no_fully_null_rows', 'v': count(*) FILTER (WHERE {_ALL_NULL})}}
], recursive := true) FROM cleaned)""")

NUMERIC_DISTRIBUTION_SQL = _over_cleaned(" UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c})::BIGINT AS n, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min, "
    f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS p75, "
    f"max({c}) AS max FROM cleaned HAVING count({c}) > 0" for c in S.DISTRIBUTION_COLUMNS))

_DOUBLES = S.NUMERIC_COLUMNS + S.RATE_COLUMNS
ZSCORE_SQL = _over_cleaned(" UNION ALL ".join(f"""
SELECT '{c}' AS "column", count(*) FILTER (WHERE abs(({c} - m) / sd) > 3)::BIGINT AS n_outliers,
       count(*) FILTER (WHERE abs(({c} - m) / sd) > 3) / count(*) AS rate
FROM cleaned, (SELECT avg({c}) AS m, stddev_samp({c}) AS sd, count({c}) AS nn FROM cleaned)
WHERE nn >= 10 AND sd > 0 GROUP BY ALL HAVING true""" for c in _DOUBLES))

FINAL_STATE_SQL = _over_cleaned(f"""
SELECT count(*)::BIGINT AS final_rows, {len(S.CLEANED_COLUMNS)}::INT AS final_columns,
       sum({_CLEAN_NULLS})::BIGINT AS final_null_total,
       ((SELECT count(*) FROM punctuality_raw) - count(*))::BIGINT AS total_rows_removed,
       {len(S.CLEANED_COLUMNS) - len(S.KEPT_COLUMNS)}::INT AS columns_added
FROM cleaned""")

_CC = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", 1 - (count(*) - count({c})) / nullif(count(*), 0) AS completeness FROM cleaned"
    for c in S.CLEANED_COLUMNS)
COMPLETENESS_EXTREMES_SQL = f"""WITH RECURSIVE {_CLEANED_CTES}, cc AS ({_CC})
SELECT 'least' AS "end", rank::INT AS rank, "column", completeness
FROM (SELECT *, row_number() OVER (ORDER BY completeness, "column") AS rank FROM cc) WHERE rank <= 5
UNION ALL
SELECT 'most', rank::INT, "column", completeness
FROM (SELECT *, row_number() OVER (ORDER BY completeness DESC, "column") AS rank FROM cc) WHERE rank <= 5"""

_Z = " UNION ALL ".join(f"""
SELECT '{c}' AS "column", count(*) FILTER (WHERE abs(({c} - m) / sd) > 3) / count(*) AS rate
FROM cleaned, (SELECT avg({c}) AS m, stddev_samp({c}) AS sd, count({c}) AS nn FROM cleaned)
WHERE nn >= 10 AND sd > 0 GROUP BY ALL HAVING true""" for c in _DOUBLES)
OUTLIER_RANKING_SQL = f"""WITH RECURSIVE {_CLEANED_CTES}, z AS ({_Z})
SELECT "column", rate, row_number() OVER (ORDER BY rate DESC, "column")::INT AS rank, rate > 0.05 AS above_mark
FROM z WHERE rate > 0"""


REFERENCE_SQL: dict[str, str] = {
    "completeness_extremes": COMPLETENESS_EXTREMES_SQL,
    "outlier_column_ranking": OUTLIER_RANKING_SQL,
    "recover_late_delay": RECOVER_LATE_SQL,
    "recover_overall_delay": RECOVER_OVERALL_SQL,
    "repair_negative_counts": REPAIR_NEGATIVE_SQL,
    "repair_counts_over_scheduled": REPAIR_OVER_SQL,
    "repair_delay_hierarchy": REPAIR_HIERARCHY_SQL,
    "null_counts_per_column": NULL_COUNTS_SQL,
    "validity_checks": VALIDITY_SQL,
    "numeric_distribution": NUMERIC_DISTRIBUTION_SQL,
    "zscore_outlier_rates": ZSCORE_SQL,
    "final_state": FINAL_STATE_SQL,
    "clean_punctuality_table": CLEANED_TABLE_SQL,
    "station_clusters": STATION_CLUSTERS_SQL,
    "station_canonical_names": STATION_CANONICAL_SQL,
    "canonicalize_stations": CANONICAL_ROWS_SQL,
    "station_merge_review": MERGE_REVIEW_SQL,
    "station_cluster_summary": CLUSTER_SUMMARY_SQL,
    "correction_counts": CORRECTION_COUNTS_SQL,
    "value_counts_season": VALUE_COUNTS_SEASON_SQL,
    "delay_category_shares": DELAY_CATEGORY_SHARES_SQL,
    "mean_delay_by_departure": MEAN_DELAY_BY_DEPARTURE_SQL,
    "worst_departure_stations": WORST_DEPARTURE_STATIONS_SQL,
    "monthly_delay_trend": MONTHLY_TREND_SQL,
    "trend_baseline": TREND_BASELINE_SQL,
    "delay_category": DELAY_CATEGORY_SQL,
    "cancellation_rate": CANCELLATION_RATE_SQL,
    "punctuality_rate": PUNCTUALITY_RATE_SQL,
    "pct_cause_total": PCT_CAUSE_TOTAL_SQL,
    "worst_routes_by_year": WORST_ROUTES_BY_YEAR_SQL,
    "delay_cause_breakdown": DELAY_CAUSE_BREAKDOWN_SQL,
    "seasonal_cancellation_by_service": SEASONAL_CANCELLATION_SQL,
    "monthly_completeness": MONTHLY_COMPLETENESS_SQL,
    "column_completeness": COLUMN_COMPLETENESS_SQL,
    "range_summary": RANGE_SUMMARY_SQL,
    "route_month_conflicts": ROUTE_MONTH_CONFLICTS_SQL,
    "typed_punctuality": TYPED_SQL,
    "calendar_season": CALENDAR_SQL,
    "station_pair_score": STATION_PAIR_SCORE_SQL,
    "detect_station_columns": DETECT_STATIONS_SQL,
    "retention_funnel": RETENTION_FUNNEL_SQL,
    "read_punctuality_export": READ_EXPORT_SQL,
    "drop_comment_columns": DROP_COMMENTS_SQL,
    "drop_exact_duplicates": DISTINCT_RECORDS_SQL,
    "require_key_fields": KEY_COMPLETE_SQL,
    "complete_cases": COMPLETE_CASES_SQL,
    "null_summary": NULL_SUMMARY_SQL,
    "normalize_label_text": NORMALIZED_LABELS_SQL,
    "parse_decimal_numbers": DECIMAL_TEXTS_SQL,
    "parse_month_dates": MONTH_DATES_SQL,
    "clean_station_spelling": STATION_SPELLING_SQL,
    "station_vocabulary": STATION_VOCABULARY_SQL,
    "station_similarity_pairs": STATION_SIMILARITY_PAIRS_SQL,
}
