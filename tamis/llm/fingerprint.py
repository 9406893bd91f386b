"""Document fingerprints as invertible Bloom lookup tables of paragraphs.

A text is cut into paragraphs: its lines, and long lines further at places that their own words determine, so an edit
changes few of them. Each paragraph's digest is added to three cells of a small table. Two versions' tables are
subtracted: what they share cancels out, and peeling cells with a single digest recovers the digests that differ. If
peeling stops early the pair is retried with larger tables. The digests that differ and the tables' counts give the
likeness of the two sets of paragraphs.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.llm.hashing import SpanHasher, mix

_HASHES = 3
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = [np.uint64(h * 0xD1B54A32D192ED03 % (1 << 64)) for h in range(_HASHES)]


def split_paragraphs(text: str, mean_spaces: int = 8) -> tuple[np.ndarray, list[str]]:
    """Digest and text of each paragraph, in order; long lines are cut after about every ``mean_spaces``-th space."""
    data = text.encode("utf-8", "replace")
    digests, cuts = _digests(data, mean_spaces)
    return digests, [data[a:b].decode() for a, b in zip(cuts[:-1], cuts[1:])]


def paragraphs(text: str, mean_spaces: int = 8) -> np.ndarray:
    """Distinct digests of the text's paragraphs."""
    return np.unique(_digests(text.encode("utf-8", "replace"), mean_spaces)[0])


def _digests(data: bytes, mean_spaces: int) -> tuple[np.ndarray, np.ndarray]:
    """The digest of each paragraph, and where paragraphs begin and end."""
    if not data:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    hasher = SpanHasher(data)
    spaces = np.flatnonzero(hasher.data == 32)
    chosen = spaces[hasher(np.maximum(spaces - 4, 0), spaces) % np.uint64(mean_spaces) == 0]
    cuts = np.unique(np.concatenate([[0, len(data)], chosen + 1, np.flatnonzero(hasher.data == 10) + 1]))
    return hasher(cuts[:-1], cuts[1:]), cuts


class Tables:
    """Lookup tables of equal size, one for each of several documents."""

    def __init__(self, n: int, cells: int):
        self.part = cells // _HASHES
        self.counts = np.zeros((n, _HASHES, self.part), np.int32)
        self.keys = np.zeros((n, _HASHES, self.part), np.uint64)
        self.checks = np.zeros((n, _HASHES, self.part), np.uint64)

    def add(self, table: np.ndarray, keys: np.ndarray, signs: np.ndarray | int = 1) -> None:
        """Adds ``keys[i]`` to the table ``table[i]``, or takes it away where the sign is -1."""
        sign = np.broadcast_to(np.asarray(signs, np.int64), keys.shape)
        times, check = sign.astype(np.uint64), mix(keys ^ _MIX)
        for h in range(_HASHES):
            cell = (mix(keys + _SEEDS[h]) % np.uint64(self.part)).astype(np.int64)
            np.add.at(self.counts, (table, h, cell), sign.astype(np.int32))
            np.add.at(self.keys, (table, h, cell), keys * times)
            np.add.at(self.checks, (table, h, cell), check * times)

    def __sub__(self, other: "Tables") -> "Tables":
        out = Tables(0, self.part * _HASHES)
        out.counts, out.keys, out.checks = (a - b for a, b in zip(vars(self).values(), vars(other).values())
                                            if isinstance(a, np.ndarray))
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Table, digest and sign of all that was recovered, and whether each table was emptied. Empties the tables."""
        recovered = []
        while True:
            table, h, cell = np.nonzero(np.abs(self.counts) == 1)
            sign = self.counts[table, h, cell].astype(np.int64)
            keys = self.keys[table, h, cell] * sign.astype(np.uint64)
            pure = mix(keys ^ _MIX) == self.checks[table, h, cell] * sign.astype(np.uint64)
            found = np.unique(np.rec.fromarrays([table[pure], keys[pure], sign[pure]]))
            recovered.append((found.f0, found.f1, found.f2))
            if not len(found):
                return *map(np.concatenate, zip(*recovered)), ~(self.counts.any((1, 2)) | self.keys.any((1, 2)))
            self.add(found.f0, found.f1, -found.f2)

    def packed(self, k: int) -> str:
        """Table ``k`` as text."""
        parts = self.counts[k].astype("<i2"), self.keys[k].astype("<u8"), self.checks[k].astype("<u4")
        return base64.b85encode(b"".join(p.tobytes() for p in parts)).decode()


def sketch(sets: list[np.ndarray], cells: int) -> Tables:
    """A table for each set of digests."""
    out = Tables(len(sets), cells)
    if sets:
        out.add(np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets))
    return out


def differences(left: list[np.ndarray], right: list[np.ndarray], cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair, digest and sign of each digest that only one set of its pair holds: 1 for the left set, -1 for the right."""
    out, open_pairs = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))], np.arange(len(left))
    while len(open_pairs):
        a, b = (sketch([side[i] for i in open_pairs], cells) for side in (left, right))
        pair, digest, sign, done = (a - b).peel()
        whole = done[pair]
        out.append((open_pairs[pair[whole]], digest[whole], sign[whole]))
        open_pairs, cells = open_pairs[~done], cells * 4
    return tuple(map(np.concatenate, zip(*out)))


def likeness(left: list[np.ndarray], right: list[np.ndarray], cells: int) -> np.ndarray:
    """Shared over all distinct digests of each pair of sets, from their tables; 1 for two empty sets."""
    sizes = np.array([len(a) + len(b) for a, b in zip(left, right)], np.int64)
    differ = np.bincount(differences(left, right, cells)[0], minlength=len(left))
    return np.where(sizes > 0, (sizes - differ) / np.maximum(sizes + differ, 1), 1.0)


def differing_paragraphs(before: DataFrame, after: DataFrame, cells: int = 36) -> DataFrame:
    """The paragraphs that only one of two versions of a document holds.

    Both tables have a unique ``doc_id`` and ``text``. A null text or a missing document counts as empty. ``change`` is
    'removed' or 'added'; ``position`` is the paragraph's place from 0 in its version, and a repeated one has a row
    for each place.
    """
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            versions = [[split_paragraphs(t or "") for t in part[c]] for c in ("before", "after")]
            pairs, digests, signs = differences(*[[np.unique(d) for d, _ in v] for v in versions], cells)
            changed = set(zip(pairs.tolist(), digests.tolist(), signs.tolist()))
            rows = [(doc_id, change, place, text)
                    for change, sign, version in zip(("removed", "added"), (1, -1), versions)
                    for k, (doc_id, (found, texts)) in enumerate(zip(part["doc_id"], version))
                    for place, (digest, text) in enumerate(zip(found.tolist(), texts)) if (k, digest, sign) in changed]
            yield pd.DataFrame(rows, columns=["doc_id", "change", "position", "paragraph"])

    both = before.select("doc_id", F.col("text").alias("before")).join(
        after.select("doc_id", F.col("text").alias("after")), "doc_id", "full")
    return both.mapInPandas(run, "doc_id long, change string, position int, paragraph string")


def with_followers(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows dealt to tasks by ranges of ``key`` and sorted, each range closed by the first row of the next one.

    Adds ``_range`` and ``_extra`` (1 for the closing row). After the last range comes the first row again. The driver
    holds one row per range.
    """
    spark = docs.sparkSession
    n = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    number = F.col(key).cast("double")
    limits = docs.select(number.alias(key)).approxQuantile(key, [k / n for k in range(1, n)], 0.2 / n)
    splits = [-float("inf"), *sorted(set(limits) or {0.0}), float("inf")]
    ranges = Bucketizer(splits=splits, inputCol="_number", outputCol="_range")
    ranged = ranges.transform(docs.withColumn("_number", number)).drop("_number").withColumn("_range", F.col("_range").cast("int"))
    firsts = sorted(tuple(r) for r in ranged.groupBy("_range").agg(F.min(key)).collect())
    if not firsts:
        return ranged.withColumn("_extra", F.lit(0))
    closing = [(first, firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)]
    closes = F.broadcast(spark.createDataFrame(closing, "_first long, _closes int"))
    places = F.array(F.struct(F.col("_range").alias("at"), F.lit(0).alias("extra")),
                     F.struct(F.col("_closes").alias("at"), F.lit(1).alias("extra")))
    return (ranged.join(closes, F.col(key) == F.col("_first"), "left")
            .withColumn("_place", F.explode(F.filter(places, lambda p: p["at"].isNotNull())))
            .select(*docs.columns, F.col("_place.at").alias("_range"), F.col("_place.extra").alias("_extra"))
            .repartition(n, "_range").sortWithinPartitions("_range", "_extra", key))


def compare_versions(docs: DataFrame, cells: int = 36) -> DataFrame:
    """Fingerprints of every text and of an edited version that ends like the beginning of the next document.

    The last quarter of the code points gives way to as many of the next document in ``doc_id`` order. Null texts count
    as empty. ``near_edited`` and ``near_next`` compare a text with its edited version and with the next document.
    """
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for part in parts:
            rows: list[tuple] = []
            for doc_id, text, place, extra in zip(part["doc_id"], part["text"], part["_range"], part["_extra"]):
                text = text or ""
                now = (doc_id, text, paragraphs(text), place, extra)
                if last and last[3] == place and not last[4]:
                    cut = len(last[1]) // 4
                    edited = last[1][: len(last[1]) - cut] + text[:cut]
                    rows.append((last[0], len(last[1]), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                                 last[2], paragraphs(edited), now[2]))
                last = now
            if rows:
                ids, sizes, digests, own, edited, following = map(list, zip(*rows))
                tables, edited_tables = sketch(own, cells), sketch(edited, cells)
                yield pd.DataFrame({
                    "doc_id": ids, "n_chars": sizes, "edited_sha256": digests,
                    "fingerprint": [tables.packed(k) for k in range(len(ids))],
                    "edited_fingerprint": [edited_tables.packed(k) for k in range(len(ids))],
                    "near_edited": likeness(own, edited, cells), "near_next": likeness(own, following, cells)})

    return with_followers(docs.select("doc_id", "text")).mapInPandas(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def edited_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited version and with the next document."""
    return compare_versions(spark.read.parquet(f"{sf_dir}/documents.parquet"))
