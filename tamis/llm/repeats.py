"""Removes every byte that lies in a string of a given length that also starts anywhere else in the corpus.

Sorting all suffixes of a corpus takes many times its size on disk, so only sampled suffixes are ordered and the others
are derived from them:

1. Every window of ``length`` bytes picks one anchor inside it, the half-length string with the least hash. Equal
   windows pick equal anchors, so a window whose anchor is unique is unique. About one byte in fifty is an anchor.
2. Neighbouring windows with the same anchor form a run. Runs whose whole text occurs twice are repeated throughout.
3. What is left are the runs at the ends of repeated passages. One run of each distinct text is compared window by
   window.

Groups are counted before they are joined, so a passage shared by a third of all documents is no burden to one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.llm.hashing import SpanHasher, mix
from tamis.llm.staging import staged


def first_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` values (at most 128) the position of its first least value, low bits left out."""
    low = np.uint64(127)
    padded = np.concatenate([values | low, np.full(-len(values) % width, ~np.uint64(0))]).reshape(-1, width)
    tagged = (padded & ~low) | np.arange(width, dtype=np.uint64)
    after = np.minimum.accumulate(tagged[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(tagged, axis=1).ravel()
    n = len(values) - width + 1
    left, right = after[:n], before[width - 1 : width - 1 + n]
    first = np.arange(n)
    here = (left >> np.uint64(7)) <= (right >> np.uint64(7))
    block = np.where(here, first, first + width - 1) // width * width
    return block + (np.where(here, left, right) & low).astype(np.int64)


def window_runs(text: str | None, length: int) -> tuple[np.ndarray, ...]:
    """(anchor, whole, start, windows) of each run of windows: hashes of its anchor and of its whole text, its place."""
    data = (text or "").encode("utf-8", "replace")
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64))
    hasher, size = SpanHasher(data), length // 2
    begins = np.arange(len(data) - size + 1)
    values = hasher(begins, begins + size)
    at = first_minimum(values, length - size + 1)
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    windows = np.diff(starts, append=len(at))
    whole = mix(hasher(starts, starts + windows + length - 1) + (at[starts] - starts).astype(np.uint64))
    return values[at[starts]].view(np.int64), whole.view(np.int64), starts, windows


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(np.full(len(r[0]), doc_id), *r) for doc_id, r in zip(
                batch.column("doc_id").to_pylist(), (window_runs(t.as_py(), length) for t in batch.column("text")))]
            if parts:
                columns = [np.concatenate(c) for c in zip(*parts)]
                # One integer for the place keeps the shuffled rows short.
                columns[3:] = [columns[3] << 8 | columns[4]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "anchor", "whole", "place"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, anchor long, whole long, place long")


def packed_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, packed): each text as compressed UTF-8, which halves what a shuffle of whole texts writes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            sizes, packed = [], []
            for text in batch.column("text"):
                data = (text.as_py() or "").encode("utf-8", "replace")
                sizes.append(len(data))
                packed.append(codec.compress(data, asbytes=True))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())],
                                             ["doc_id", "n_bytes", "packed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_bytes long, packed binary")


def _windows(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, window, settled) with the hashes of all windows of the given runs."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = pa.Codec("zstd")
        for part in parts:
            for doc_id, n_bytes, packed, runs in zip(part["doc_id"], part["n_bytes"], part["packed"], part["runs"]):
                hasher = SpanHasher(codec.decompress(packed, n_bytes, asbytes=True))
                places = [r["place"] for r in runs]
                starts = np.concatenate([np.arange(p >> 8, (p >> 8) + (p & 255)) for p in places])
                yield pd.DataFrame({"doc_id": doc_id, "start": starts.astype(np.int32),
                                    "window": hasher(starts, starts + length).view(np.int64),
                                    "settled": np.repeat([r["settled"] for r in runs], [p & 255 for p in places])})

    runs = runs.groupBy("doc_id").agg(F.collect_list(F.struct("place", "settled")).alias("runs"))
    return (packed_texts(docs).join(runs, "doc_id")
            .mapInPandas(run, "doc_id long, start int, window long, settled boolean"))


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, start, end) byte spans, possibly overlapping, that together cover all repeated strings of ``length``.

    Matches never cross documents. Null texts count as empty. ``doc_id`` must be unique. ``length`` must be even and at
    most 254. Strings are told apart by 64-bit hashes.
    """
    if length % 2 or not 2 <= length <= 254:
        raise ValueError("length must be even and at most 254")
    runs = _runs(docs, length)
    # Written first, so that the join reads two plain shuffles and Spark can split the rows of a frequent anchor.
    shared = staged(runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor"), "shared-anchors")
    candidates = staged(runs.join(shared.hint("merge"), "anchor", "left_semi"), "repeated-anchors")
    texts = staged(candidates.groupBy("anchor", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "place")).alias("one")), "run-texts")
    repeated = candidates.join(texts.filter("n > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi")
    several = texts.groupBy("anchor").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1").select("anchor")
    ends = staged(texts.join(several, "anchor", "left_semi")
                  .select("one.*", (F.col("n") > 1).alias("settled")), "run-ends")
    windows = staged(_windows(docs, ends, length), "windows")
    again = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("window")
    single = windows.filter("not settled").join(again, "window", "left_semi")
    start = F.shiftright("place", 8)
    return (repeated.select("doc_id", start.alias("start"), (start + F.col("place").bitwiseAND(255) + length - 1).alias("end"))
            .unionByName(single.select("doc_id", F.col("start").cast("long").alias("start"), (F.col("start") + length).alias("end"))))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs covered by the spans; touching ones are joined."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every document; ``kept`` holds the remaining UTF-8 bytes."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = pa.Codec("zstd")
        for part in parts:
            rows = []
            for doc_id, n_bytes, packed, spans in zip(part["doc_id"], part["n_bytes"], part["packed"], part["spans"]):
                data = codec.decompress(packed, n_bytes, asbytes=True)
                cut = merge_spans([(s["start"], s["end"]) for s in spans]) if spans is not None else []
                edges = [0, *(x for span in cut for x in span), len(data)]
                rows.append((doc_id, len(data), sum(e - s for s, e in cut), len(cut),
                             b"".join(data[s:e] for s, e in zip(edges[::2], edges[1::2]))))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return (packed_texts(docs).join(spans, "doc_id", "left")
            .mapInPandas(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of each document without strings of 200 bytes that occur elsewhere."""
    left = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
