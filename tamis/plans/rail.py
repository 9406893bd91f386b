"""The rail-punctuality cleaning job, step by step.

read export -> drop comment columns -> drop exact duplicates -> require key fields -> type columns
-> station dictionary (vocabulary, similarity join, clusters, canonical names, optional reviews)
-> canonicalise stations -> recover delays -> calendar and delay features
-> repair negative counts -> repair counts over scheduled -> repair the delay hierarchy -> rates.

Every intermediate is a lazy DataFrame exposed as a property, so each query reuses the exact step
it reports on. Three things are materialised: the typed rows, staged as Parquet in the checkpoint
folder (the dictionary, the rewrite and the four median layers all read them, and column pruning lets
each read only what it needs instead of re-running deduplication and parsing); the station dictionary
(it is small, and building it needs a loop of jobs); and the cleaned table with its per-row counters,
which every report reads.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tamis import schema as S
from tamis.functions.derive import complement_ratio, delay_category, row_sum, safe_ratio, season
from tamis.operators import cleaning, matching, repair
from tamis.operators.forest import thinned
from tamis.operators.profile import Rule, TableProfile, table_profile
from tamis.runtime import broadcast_rows, checkpointed, scratch_path
from tamis.sources.export import read_export

DATE_RANGE = ("2015-01-01", "2026-12-31")
VALID_SERVICES = ["NATIONAL", "INTERNATIONAL"]
HIERARCHY_CHAIN = ["n_15", "n_30", "n_60"]
OVER_BOUND_COLUMNS = ["n_cancel", "n_dep", "n_arr"]


class CleaningRun:
    """One run of the cleaning job over a raw export (26 text columns, missing words already null).

    ``reviews`` (optional) are reviewers' verdicts on proposed station merges, applied to the station
    dictionary before names are rewritten. ``station_columns`` overrides the content-based detection.
    """

    def __init__(self, spark: SparkSession, raw: DataFrame, reviews: DataFrame | None = None,
                 threshold: int = matching.DEFAULT_THRESHOLD, station_columns: list[str] | None = None,
                 on_date_error: str = "raise"):
        self.spark = spark
        self.raw = raw
        self.reviews = reviews
        self.threshold = threshold
        self._station_columns = station_columns
        self.on_date_error = on_date_error

    @classmethod
    def from_table(cls, spark: SparkSession, path: str, **kw) -> "CleaningRun":
        return cls(spark, read_export(spark, path), **kw)

    @classmethod
    def from_typed(cls, spark: SparkSession, typed: DataFrame, **kw) -> "CleaningRun":
        """A run that starts at its typed rows, for tables merged from several sources; it has no removal stages."""
        run = cls(spark, typed, **kw)
        run.__dict__["typed"] = typed  # takes the place of the cached property
        return run

    # ---- removal stages -------------------------------------------------------------------------
    @cached_property
    def kept(self) -> DataFrame:
        return cleaning.drop_matching(self.raw, S.COMMENT_PATTERN)

    @cached_property
    def deduplicated(self) -> DataFrame:
        return cleaning.drop_exact_duplicates(self.kept)

    @cached_property
    def key_complete(self) -> DataFrame:
        return cleaning.require_non_null(self.deduplicated, S.KEY_COLUMNS)

    @cached_property
    def typed(self) -> DataFrame:
        """Key-complete rows with typed columns, staged once: the station dictionary and the main path
        both read it, so deduplication and parsing run a single time."""
        # The deduplicated row count is observed while staging, so the funnel needs no second dedup.
        self._dedup_observation = Observation("deduplicated")
        observed = self.deduplicated.observe(self._dedup_observation, F.count(F.lit(1)).alias("rows"))
        key_complete = cleaning.require_non_null(observed, S.KEY_COLUMNS)
        typed = cleaning.type_columns(key_complete, ["date"], S.NUMERIC_COLUMNS, S.LABEL_COLUMNS,
                                      on_date_error=self.on_date_error)
        return self.staged(typed, "typed")

    # ---- station dictionary -----------------------------------------------------------------------
    @cached_property
    def column_value_counts(self) -> DataFrame:
        """(column, value, n) over the candidate label columns, nulls included (one pass, small)."""
        cands = [f.name for f in self.typed.schema.fields
                 if f.dataType.typeName() == "string" and any(k in f.name.lower() for k in matching.LABEL_KEYWORDS)]
        stacked = self.typed.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cands])).alias("cv")).select("cv.*")
        return checkpointed(stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))

    @cached_property
    def detection(self) -> DataFrame:
        """Content statistics of the candidate station columns, from the per-column value counts."""
        cv = self.column_value_counts
        digits = F.length("value") - F.length(F.regexp_replace("value", r"\p{Nd}", ""))
        stats = cv.groupBy("column").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("nn"),
            F.sum(F.col("n") * F.length("value")).alias("chars"),
            F.sum(F.col("n") * digits).alias("digits"),
            F.count("value").alias("n_distinct"),
        ).filter(F.col("nn") > 0)
        return stats.select(
            "column",
            (F.col("chars") / F.col("nn")).alias("avg_len"),
            (F.col("digits") / F.greatest(F.col("chars"), F.lit(1))).alias("digit_ratio"),
            (F.col("n_distinct") / F.greatest(F.col("rows"), F.lit(1))).alias("unique_ratio"),
            F.col("n_distinct").cast("bigint"),
        ).withColumn("selected", (F.col("avg_len") < 50) & (F.col("digit_ratio") < 0.05)
                     & (F.col("unique_ratio") < 0.1) & (F.col("n_distinct") >= 5))

    @cached_property
    def station_columns(self) -> list[str]:
        if self._station_columns is not None:
            return list(self._station_columns)
        chosen = {r["column"] for r in self.detection.filter("selected").select("column").collect()}
        return [c for c in self.typed.columns if c in chosen]

    @cached_property
    def value_counts(self) -> DataFrame:
        """(value, n) over the station columns."""
        cv = self.column_value_counts.filter(F.col("column").isin(self.station_columns) & F.col("value").isNotNull())
        return cv.groupBy("value").agg(F.sum("n").alias("n"))

    # The vocabulary-sized tables below derive from the checkpointed value counts and the
    # checkpointed component edges, so their lineage stays short without materialising each one.
    @cached_property
    def vocabulary(self) -> DataFrame:
        return matching.vocabulary(self.value_counts)

    @cached_property
    def similarity_pairs(self) -> DataFrame:
        # Names repeat in many pairs, which Parquet stores once.
        return self.staged(matching.similarity_pairs(self.vocabulary, self.threshold), "similar-pairs")

    @cached_property
    def clusters(self) -> DataFrame:
        return matching.station_clusters(self.vocabulary, thinned(self.similarity_pairs.withColumn("level", F.lit(0)), "level"))

    @cached_property
    def cluster_canonical(self) -> DataFrame:
        return matching.canonical_names(self.vocabulary, self.clusters)

    @cached_property
    def canonical_names(self) -> DataFrame:
        """(spelling, canonical), corrected by the reviews when given."""
        if self.reviews is None:
            return self.cluster_canonical
        return matching.apply_reviews(self.cluster_canonical, self.reviews).select("spelling", "canonical")

    @cached_property
    def dictionary(self) -> DataFrame:
        """(value, cleaned, valid, n, canonical) for every station value."""
        return checkpointed(matching.value_dictionary(self.value_counts, self.canonical_names))

    @cached_property
    def published_dictionary(self) -> DataFrame:
        """The dictionary over every value of both station columns, whether or not they were detected as such.

        A valid value that occurs in no detected column has no canonical name."""
        cv = self.column_value_counts.filter(F.col("column").isin(S.STATION_COLUMNS) & F.col("value").isNotNull())
        return matching.value_dictionary(cv.groupBy("value").agg(F.sum("n").alias("n")), self.canonical_names)

    @cached_property
    def dictionary_sizes(self) -> tuple[int, int]:
        """(values, distinct canonical names) of the dictionary, from one job."""
        r = self.dictionary.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("canonical").alias("names")).first()
        return r["rows"], r["names"]

    @property
    def dictionary_rows(self) -> int:
        return self.dictionary_sizes[0]

    # ---- rewrite, recover, derive -----------------------------------------------------------------
    @cached_property
    def canonical(self) -> DataFrame:
        """The typed rows with station values rewritten to canonical names (invalid -> null)."""
        if not self.station_columns:
            return self.typed
        return matching.canonicalize(self.typed, self.dictionary, self.station_columns, self.dictionary_rows)

    @cached_property
    def recovered_flags(self) -> DataFrame:
        """Canonical rows after both recoveries, with four recovery flags."""
        df = self.canonical
        for side in ("dep", "arr"):
            df = repair.recover_subset_mean(df, f"{side}_late", f"{side}_all", f"n_{side}", "n_sched",
                                            f"{side}_late_recovered")
            df = repair.recover_overall_mean(df, f"{side}_all", f"{side}_late", f"n_{side}", "n_sched",
                                             f"{side}_all_recovered")
        return df

    def recovered_late(self) -> DataFrame:
        """Only the late-train recovery applied (the overall delays as in the canonical rows)."""
        df = self.canonical
        for side in ("dep", "arr"):
            df = repair.recover_subset_mean(df, f"{side}_late", f"{side}_all", f"n_{side}", "n_sched",
                                            f"{side}_late_recovered")
        return df

    def recovered_overall(self) -> DataFrame:
        df = self.canonical
        for side in ("dep", "arr"):
            df = repair.recover_overall_mean(df, f"{side}_all", f"{side}_late", f"n_{side}", "n_sched",
                                             f"{side}_all_recovered")
        return df

    @cached_property
    def recovered(self) -> DataFrame:
        return self.recovered_flags.select(*S.KEPT_COLUMNS)

    @cached_property
    def featured(self) -> DataFrame:
        """Recovered rows plus year, month, season and delay_category, and the number of nulls that recovery left."""
        return self.recovered_flags.withColumns({
            "year": F.year("date"),
            "month": F.month("date"),
            "nulls_after_recovery": sum((F.col(c).isNull().cast("int") for c in S.KEPT_COLUMNS), F.lit(0)),
        }).withColumns({"season": season(F.col("month")), "delay_category": delay_category(F.col("arr_all"))})

    def staged(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet under the checkpoint folder and read it back (lineage cut, columns prunable)."""
        path = scratch_path(self.spark, f"stage-{name}")
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    # ---- repairs ----------------------------------------------------------------------------------
    @property
    def station_bound(self) -> int | None:
        """A proven bound on the names in a station column, null included; None if one keeps its raw values."""
        return self.dictionary_sizes[1] + 1 if set(S.STATION_COLUMNS) <= set(self.station_columns) else None

    @cached_property
    def route_bound(self) -> int | None:
        """A proven bound on the number of routes: distinct canonical names squared, or the counted
        number of routes when that bound is too loose for broadcasting."""
        names = self.station_bound
        if names and names * names <= broadcast_rows(len(S.ROUTE) + len(S.COUNT_COLUMNS), len(S.ROUTE)):
            return names * names
        return self.canonical.select(*S.ROUTE).distinct().count()

    def repaired(self, base: DataFrame, until: str = "fixed_hierarchy") -> DataFrame:
        """``base`` after the repair layers up to those that count in ``until``, with their counters."""
        layers = repair_layers()
        last = max(k for k, (name, _) in enumerate(layers) if name == until)
        return repair.repair_in_layers(base, layers[:last + 1], S.COUNT_COLUMNS, S.ROUTE, self.route_bound)

    @cached_property
    def cleaned_flags(self) -> DataFrame:
        """The cleaned table plus the per-row recovery and repair counters, staged once: every report
        and counter of the run reads it instead of re-running the four median layers."""
        return self.staged(self.repaired(self.featured).withColumns({
            "cancellation_rate": safe_ratio("n_cancel", "n_sched"),
            "punctuality_rate": complement_ratio("n_arr", "n_sched"),
        }), "cleaned")

    @cached_property
    def cleaned(self) -> DataFrame:
        """The 29-column cleaned table."""
        return self.cleaned_flags.select(*S.CLEANED_COLUMNS)

    # ---- counters -----------------------------------------------------------------------------------
    def stage_counts(self) -> dict:
        """Rows of the read export, after deduplication, after the key filter and at the end.

        The deduplicated count comes from the observation made while staging the typed rows, the
        key-complete count from the staged rows themselves; the raw count is a metadata read."""
        typed_rows = self.typed.count()
        dedup = self._dedup_observation.get.get("rows")
        return {"raw": self.raw.count(), "deduplicated": dedup, "key_complete": typed_rows, "final": typed_rows}

    @cached_property
    def figures(self) -> TableProfile:
        """Nulls, moments, broken rules and step counters of the cleaned table, from one scan of it."""
        return table_profile(self.cleaned_flags, S.CLEANED_COLUMNS, S.NUMERIC_COLUMNS + S.RATE_COLUMNS, cleaning_rules(), {
            **{f: F.col(f).cast("long") for f in S.RECOVERY_FLAGS},
            "null_post_recovery": F.col("nulls_after_recovery"),
            "values_fixed_negative": F.col("fixed_negative"),
            "values_fixed_count_vs_scheduled": F.col("fixed_over"),
            "values_fixed_delay_hierarchy": F.col("fixed_hierarchy"),
        })

    def run_counters(self) -> dict:
        """Recovered and repaired cells, and the final table's rows and nulls."""
        return {**self.figures.totals, "final_rows": self.figures.rows, "final_null_total": self.figures.null_cells}


def repair_layers() -> list[repair.Layer]:
    """Negative counts, counts over scheduled, then the delay hierarchy, with the names of their counters."""
    return [("fixed_negative", repair.negative_repairs(S.COUNT_COLUMNS)),
            ("fixed_over", repair.over_bound_repairs(OVER_BOUND_COLUMNS, "n_sched")),
            *repair.hierarchy_layers(HIERARCHY_CHAIN, "fixed_hierarchy")]


def cleaning_rules() -> list[Rule]:
    """The nine validity rules of the cleaned table, as (name, violation) rules."""
    all_null = F.lit(True)
    for c in S.CLEANED_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    return _rules(all_null, row_sum(S.CAUSE_SHARES))


def _rules(all_null, share_sum) -> list[Rule]:
    lo, hi = DATE_RANGE
    return [
        Rule("cancellation_rate_in_0_1", (F.col("cancellation_rate") < 0) | (F.col("cancellation_rate") > 1)),
        Rule("punctuality_rate_in_0_1", (F.col("punctuality_rate") < 0) | (F.col("punctuality_rate") > 1)),
        Rule("no_negative_scheduled", F.col("n_sched") < 0),
        Rule("hierarchy_15min_30min", F.col("n_15") < F.col("n_30")),
        Rule("hierarchy_30min_60min", F.col("n_30") < F.col("n_60")),
        Rule("pct_delay_sum_le_105", share_sum > 105),
        Rule("date_range_sane", F.col("date").isNull() | (F.col("date") < F.lit(lo).cast("date"))
             | (F.col("date") > F.lit(hi).cast("date"))),
        Rule("service_only_2_values", F.col("service").isNotNull() & ~F.col("service").isin(VALID_SERVICES)),
        Rule("no_fully_null_rows", all_null),
    ]


def line_rules() -> list[Rule]:
    """The nine rules for typed delivery lines (no_fully_null_rows over the 23 typed columns)."""
    all_null = F.lit(True)
    for c in S.KEPT_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    return _rules(all_null, row_sum(S.CAUSE_SHARES))
