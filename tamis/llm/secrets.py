"""Secret scans: fixed formats, and random-looking strings told from ordinary identifiers by their letters.

Fixed formats are assignments to a secret's name, access keys and long hexadecimal strings. Further candidates are
long runs of letters, digits and key characters. Two first-order Markov models of characters score them: one of
random strings, trained on the values that the fixed formats found, one of ordinary identifiers, trained on the words
of other texts. A candidate is a secret if its log-likelihood ratio reaches a threshold.

Only DataFrame functions are used. Positions are code points, ends exclusive. Null texts count as empty.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.llm.sampling import labelled_sample

# Kind, pattern, group that holds the secret, least length of that group.
FORMATS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


# Matches whose places are summed up together; a fold copies its list for each match, so long lists are built from blocks.
_BLOCK = 256


def _with(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """All leftmost matches that do not overlap, with their places; those with a short secret are dropped.

    The text between the matches gives their positions; it is cut only where there is a match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), values.alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        part["value"].alias("value"))
        keep = F.coalesce(F.length(part["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).cast(_SPAN).alias("spans"))

    def follow(done: Column, block: Column) -> Column:
        """Appends a block whose places count from its own start."""
        moved = F.transform(block["spans"], lambda s: F.struct(
            (s["start"] + done["at"]).alias("start"), s["rank"].alias("rank"), (s["end"] + done["at"]).alias("end"),
            s["kind"].alias("kind"), s["value"].alias("value")))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["spans"], moved).cast(_SPAN).alias("spans"))

    def places(all_parts: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(all_parts), F.lit(_BLOCK)),
                             lambda first: F.aggregate(F.slice(all_parts, first, F.lit(_BLOCK)), empty, step))
        return F.aggregate(blocks, empty, follow, lambda done: done["spans"])

    return F.when(text.rlike(pattern), _with(parts, places)).otherwise(F.array().cast(_SPAN))


def fixed_format_spans(text: Column) -> Column:
    """Spans of all fixed formats, by start and then in the order of ``FORMATS``."""
    return F.array_sort(F.concat(*[_spans(text, k, i, *rest) for i, (k, *rest) in enumerate(FORMATS)]))


def _pairs(value: Column) -> Column:
    """Each pair of neighbouring characters."""
    return F.when(F.length(value) > 1, F.transform(F.sequence(F.lit(1), F.length(value) - 1),
                                                   lambda i: F.substring(value, i, F.lit(2))))


def train_random_strings(docs: DataFrame, sample_documents: int = 20_000) -> list[float]:
    """Log-likelihood ratio (random over ordinary) of each character given the one before it, row by row.

    Fitted on at most about ``sample_documents`` documents. Without examples the random model has even chances. The
    driver gets one row per pair of characters and label.
    """
    sample = (labelled_sample(docs.select("doc_id", "text", F.lit(1).alias("_all")), "_all", sample_documents)
              .select("text", fixed_format_spans(F.col("text")).alias("_spans")))
    secret = sample.select(F.explode("_spans.value").alias("value"), F.lit(1).alias("random"))
    ordinary = (sample.filter(F.size("_spans") == 0)
                .select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z_-]{4,}"), F.lit(0))).alias("value"), F.lit(0).alias("random")))
    pairs = (secret.unionByName(ordinary).select("random", F.explode(_pairs(F.col("value"))).alias("pair"))
             .groupBy("random", "pair").count().collect())
    counts = [defaultdict(float), defaultdict(float)]
    for row in pairs:
        counts[row["random"]][row["pair"]] += row["count"]

    def transitions(side: dict[str, float]) -> list[float]:
        """Log probability of each pair; rare ones lean on how common the second character is."""
        common = {b: 0.5 + sum(side[a + b] for a in _ALPHABET) for b in _ALPHABET}
        total = sum(common.values())
        return [math.log((side[a + b] + common[b] / total) / (sum(side[a + c] for c in _ALPHABET) + 1))
                for a in _ALPHABET for b in _ALPHABET]

    return [random - ordinary for ordinary, random in zip(*map(transitions, counts))]


def random_string_spans(text: Column, ratios: list[float], threshold: float) -> Column:
    """Spans of candidates whose mean ratio per character is at least ``threshold``."""
    model = F.from_json(F.lit(json.dumps([round(r, 3) for r in ratios])), "array<double>")
    candidates = _spans(text, "random", len(FORMATS), CANDIDATE, 0, 20)

    def ratio(pair: Column) -> Column:
        first, second = (F.instr(F.lit(_ALPHABET), F.substring(pair, i, 1)) for i in (1, 2))
        return F.element_at(model, (first - 1) * len(_ALPHABET) + second)

    def score(value: Column) -> Column:
        return F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + ratio(pair)) / F.length(value)

    return F.filter(candidates, lambda span: score(span["value"]) >= threshold)


def scan_secrets(docs: DataFrame, ratios: list[float], threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``base`` (fixed formats) and ``found`` (those and random strings apart from them) spans.

    Columns of these two names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # A candidate is compared with the reach of each block of fixed-format spans, and with the spans of those it meets.
    blocks = F.transform(F.when(F.size("base") > 0, F.sequence(F.lit(1), F.size("base"), F.lit(_BLOCK))), lambda first: _with(
        F.slice("base", first, F.lit(_BLOCK)), lambda own: F.struct(
            own[0]["start"].alias("start"), F.array_max(own["end"]).alias("end"), own.alias("spans"))))

    def meet(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    apart = _with(F.coalesce(blocks, F.array()), lambda all_blocks: F.filter(
        random_string_spans(text, ratios, threshold),
        lambda s: ~F.exists(all_blocks, lambda block: meet(s, block) & F.exists(block["spans"], lambda b: meet(s, b)))))
    return docs.withColumn("base", fixed_format_spans(text)).withColumn("found", F.array_sort(F.concat("base", apart)))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = scan_secrets(docs, train_random_strings(docs))

    def places(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind, *_ in FORMATS]
    return found.select("doc_id", *counts, F.sha2(places("base"), 256).alias("base_sha256"), places("found").alias("spans"))
