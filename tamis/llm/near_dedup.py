"""Near-duplicate documents by b-bit MinHash.

A text is the set of its word shingles. 240 minima of hashes stand for the set: groups of six give band keys, and two
bits of each are kept, packed into eight integers. Documents that share a band key are candidates; comparing the packed
bits estimates their similarity, corrected for bits that agree by chance, and discards pairs far below the threshold.
A second small sketch, the parity of the shingles in each of 1024 cells, gives a lower bound of how many shingles
differ and discards pairs that certainly miss the threshold. Sets that would crowd these cells have a finer sketch that
grows with them, so that long texts from one template are told apart, too. The others are confirmed on the full sets.

Large groups of similar documents are not expanded into all pairs. Documents with equal sets are one vertex. In each
round every document is compared with the most similar of its bands' hubs only, as long as that links many; then pairs
are checked exhaustively, but only between parts of a band that are still in different components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.llm.hashing import mix, shingles
from tamis.llm.staging import staged
from tamis.operators.matching import connected_components

BANDS, ROWS = 40, 6
_MINIMA = BANDS * ROWS
_WORDS = 8
_rng = np.random.default_rng(4099)
_FACTORS = (_rng.integers(0, 1 << 31, _MINIMA, dtype=np.uint32) * 2 + 1)[:, None]
_OFFSETS = _rng.integers(0, 1 << 32, _MINIMA, dtype=np.uint32)[:, None]
_BAND_SEEDS = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
_BITS = [f"bits{k}" for k in range(_WORDS)]
_CELLS = 1024
_ODD = [f"odd{k}" for k in range(_CELLS // 64)]
_SKETCH = [*_BITS, *_ODD, "size"]
# Sets beyond this size have a finer parity sketch, with at least so many cells for each member.
_CROWDED, _CELLS_PER_MEMBER = 512, 1.4


def minima(members: np.ndarray) -> np.ndarray:
    """The least value of each of 240 hash functions over the set."""
    short, least = (members >> np.uint64(32)).astype(np.uint32), np.full(_MINIMA, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(least, (short[i : i + 2048] * _FACTORS + _OFFSETS).min(axis=1), out=least)
    return least


def pack_bits(least: np.ndarray) -> np.ndarray:
    """Two bits of each minimum, 32 minima to an integer; unused places are zero."""
    two = np.zeros(_WORDS * 32, np.uint64)
    two[:_MINIMA] = (least * np.uint32(0x9E3779B1)) >> np.uint32(30)
    return np.bitwise_or.reduce(two.reshape(_WORDS, 32) << np.arange(0, 64, 2, dtype=np.uint64), axis=1)


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key for each band of six minima."""
    keys = _BAND_SEEDS.copy()
    for column in least.reshape(BANDS, ROWS).T:
        keys = mix(keys + column)
    return keys


def estimated_similarity(left: str, right: str) -> Column:
    """Similarity from the packed bits in the struct columns ``left`` and ``right``; a quarter agree by chance."""
    differ = F.lit(0)
    for name in _BITS:
        x = F.col(f"{left}.{name}").bitwiseXOR(F.col(f"{right}.{name}"))
        differ += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return 1 - differ / (_MINIMA * 0.75)


def parity(members: np.ndarray, cells: int = _CELLS) -> np.ndarray:
    """For each cell whether an odd number of members falls into it, as packed bits; ``cells`` is a power of two."""
    odd = np.bincount((members & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _fine_parity(members: np.ndarray) -> list[int] | None:
    """The sketch of a large set; null for others."""
    if len(members) <= _CROWDED:
        return None
    return parity(members, 1 << int(len(members) * _CELLS_PER_MEMBER).bit_length()).tolist()


def _fine_difference(left: Column, right: Column) -> Column:
    """Cells of two fine sketches that differ, 0 if a set has none.

    Joining the halves of a sketch gives that of half as many cells. Sets that may be linked differ by one halving at most.
    """
    def halved(x: Column) -> Column:
        half = (F.size(x) / 2).cast("int")
        return F.zip_with(F.slice(x, F.lit(1), half), F.slice(x, half + 1, half), lambda a, b: a.bitwiseXOR(b))

    def differ(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)

    a, b = F.size(left), F.size(right)
    return F.coalesce(F.when(a == b, differ(left, right)).when(a == 2 * b, differ(halved(left), right))
                      .when(b == 2 * a, differ(left, halved(right))), F.lit(0))


def may_reach(left: str, right: str, percent: int) -> Column:
    """False only if the sets behind two sketches certainly share less than ``percent`` of their union.

    Every cell whose parity differs holds at least one shingle that only one of the sets has.
    """
    coarse = F.lit(0)
    for name in _ODD:
        coarse += F.bit_count(F.col(f"{left}.{name}").bitwiseXOR(F.col(f"{right}.{name}")))
    a, b = F.col(f"{left}.size"), F.col(f"{right}.size")
    allowed = (a + b) * (100 - percent)
    # The fine sketches are only looked at where the coarse ones leave a pair.
    return ((F.greatest(coarse, F.abs(a - b)) * (100 + percent) <= allowed)
            & (_fine_difference(F.col(f"{left}.fine"), F.col(f"{right}.fine")) * (100 + percent) <= allowed))


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, sketch, bands) of each text; the last three are null for empty sets."""
    types = [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()),
             ("sketch", pa.struct([*[(b, pa.int64()) for b in _SKETCH], ("fine", pa.list_(pa.int64()))])), ("bands", pa.list_(pa.int64()))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                members = shingles(text.as_py(), words)
                row = {"doc_id": doc_id, "n_shingles": len(members)}
                if len(members):
                    least = minima(members)
                    row |= {"set_id": hashlib.blake2b(members.tobytes(), digest_size=16).digest(),
                            "sketch": dict(zip(_SKETCH, [*pack_bits(least).view(np.int64).tolist(),
                                                         *parity(members).tolist(), len(members)])) | {"fine": _fine_parity(members)},
                            "bands": band_keys(least).view(np.int64).tolist()}
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(types))

    sketch = ", ".join([*[f"{b}: bigint" for b in _SKETCH], "fine: array<bigint>"])
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id long, n_shingles long, set_id binary, sketch struct<{sketch}>, bands array<long>")


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least ``percent`` of their union."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            known: dict[int, np.ndarray] = {}
            keep = []
            for a, b, left, right in zip(part["a"], part["b"], part["text_a"], part["text_b"]):
                if a not in known:
                    known = {a: shingles(left, words)}
                other = shingles(right, words)
                shared = len(np.intersect1d(known[a], other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(known[a]) + len(other) - shared))
            yield part.loc[keep, ["a", "b"]]

    both = (pairs.join(texts.select(F.col("v").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("v").alias("a"), F.col("text").alias("text_a")), "a"))
    return both.select("a", "b", "text_a", "text_b").mapInPandas(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, margin: float = 0.14) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): documents linked through pairs that share ``percent`` of their shingles.

    ``component_id`` is the smallest ``doc_id`` that a document reaches over links, and that document is kept. Texts
    without words are linked with nothing, not even with each other. ``margin`` is how far below the threshold an
    estimate may lie (4.5 standard errors) before a pair is discarded unconfirmed. A pair at exactly 80 % shares no band
    with a probability of 5 in a million, more similar ones with less. Rows that repeat a ``doc_id`` share its component.
    """
    signed = staged(signatures(docs, words), "signatures")
    classes = staged(signed.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("v")), "classes")
    vertices = staged(signed.join(classes.select(F.col("v").alias("doc_id")), "doc_id", "left_semi")
                      .select(F.col("doc_id").alias("v"), "sketch", "bands").dropDuplicates(["v"]), "vertices")
    keyed = vertices.select("v", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("v").alias("low"), F.max("v").alias("high")).filter("low < high")
    crowded = staged(keyed.join(shared.select("band"), "band", "left_semi"), "shared-bands")
    sketches = vertices.select("v", "sketch")
    involved = crowded.select(F.col("v").alias("doc_id")).distinct()
    texts = staged(docs.select("doc_id", "text").join(involved, "doc_id", "left_semi")
                   .select(F.col("doc_id").alias("v"), "text").dropDuplicates(["v"]), "candidate-texts")
    close = ((estimated_similarity("sketch_a", "sketch_b") >= percent / 100 - margin)
             & may_reach("sketch_a", "sketch_b", percent))
    components = staged(involved.select(F.col("doc_id").alias("v")).withColumn("component", F.col("v")), "components")
    n_involved = components.count()
    links, searching, turn = None, True, 0
    while True:
        # Bands whose members are still in different components.
        at = crowded.join(components, "v")
        open_bands = at.groupBy("band").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.min(F.struct(F.xxhash64("v", F.lit(turn)).alias("h"), "v", "component")).alias("hub")).filter("low < high")
        if searching:
            pairs = (at.join(open_bands.select("band", F.col("hub.v").alias("a"), F.col("hub.component").alias("other")), "band")
                     .filter("component <> other").select("a", F.col("v").alias("b")).distinct()
                     .join(sketches.select(F.col("v").alias("a"), F.col("sketch").alias("sketch_a")), "a")
                     .join(sketches.select(F.col("v").alias("b"), F.col("sketch").alias("sketch_b")), "b").filter(close)
                     .groupBy("b").agg(F.max_by("a", F.struct(estimated_similarity("sketch_a", "sketch_b"), "a")).alias("a")))
        else:
            sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
            mixed = staged(at.join(open_bands.select("band"), "band", "left_semi").join(sizes, "component")
                           .join(sketches, "v"), "open-bands")
            largest = mixed.groupBy("band").agg(F.max(F.struct("size", "component")).alias("largest"))
            left = (mixed.join(largest, "band").filter("component <> largest.component")
                    .select("band", F.col("v").alias("a"), F.col("component").alias("component_a"), F.col("sketch").alias("sketch_a")))
            right = mixed.select("band", F.col("v").alias("b"), F.col("component").alias("component_b"), F.col("sketch").alias("sketch_b"))
            pairs = (left.join(right, (left["band"] == right["band"]) & (F.col("component_a") != F.col("component_b")) & close)
                     .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        new = staged(confirmed(staged(pairs, "pairs"), texts, words, percent), "links")
        found = new.count()
        if found:
            links = new if links is None else links.unionByName(new)
            components = staged(connected_components(components, links), "components")
        if not searching:
            break
        searching, turn = found * 20 > n_involved, turn + 1
    member = (signed.join(classes, "set_id", "left")
              .join(components.filter("component <> v"), "v", "left"))
    component = F.coalesce("component", "v", "doc_id")
    return member.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each group, with all its columns."""
    dropped = near_duplicate_groups(docs, **options).filter(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=2)
