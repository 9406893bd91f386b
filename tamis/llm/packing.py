"""Packs documents into token sequences of several lengths without a shuffle.

Each task tokenises its documents and works through bounded groups of them:

* every full window of the longest context size becomes a sequence of its own;
* what is left of a document opens a window of the shortest context size that holds it, the longest rests first;
* each gap is filled from the shorter rests, longest first; only the piece that closes a window is cut;
* the last, partly filled window of a task is cut into sequences whose lengths are powers of two.

So no sequence needs padding. ``step`` groups sequences of one length so that every full step trains on the same
number of tokens.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.llm.bpe import read_tokenizer, shared_tokenizer, tokenizer_path

# Sequence and step numbers hold the task's partition above this bit.
_TASK_BITS = 40
CONTEXT_SIZES = (128, 256, 512, 1024)


class _Packer:
    """Places (doc_id, doc_tokens, start, ids) rests into windows of the given sizes."""

    def __init__(self, task: int, windows: Sequence[int], step_tokens: int):
        self.windows, self.step_tokens = sorted(windows), step_tokens
        window = self.window = self.windows[-1]
        self.tiers: list[deque] = [deque() for _ in range(window.bit_length())]
        self.next_id = task << _TASK_BITS
        self.in_tier = [0] * window.bit_length()
        self.task = task
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        n, w = len(ids), self.window
        for start in range(0, n - n % w, w):
            self.close([(doc_id, n, start, ids[start : start + w])])
        if n % w:
            self.route((doc_id, n, n - n % w, ids[n - n % w :]))

    def route(self, piece: tuple) -> None:
        self.tiers[(len(piece[3]) - 1).bit_length()].append(piece)

    def take(self, room: int) -> tuple | None:
        """A rest that fits ``room``, from the longest tier that can hold one; else the longest there is."""
        for tier in self.tiers[room.bit_length() - 1 :: -1]:
            if tier:
                return tier.popleft()
        return next((t.popleft() for t in self.tiers if t), None)

    def pack(self, last: bool) -> None:
        """Fills windows while the rests suffice for a whole one; at the end places all."""
        left = sum(len(p[3]) for t in self.tiers for p in t)
        while left:
            longest = next(t for t in reversed(self.tiers) if t)
            pieces, room = [], next(w for w in self.windows if w >= len(longest[0][3]))
            if left < room and not last:
                break
            piece = longest.popleft()
            while piece:
                doc_id, n, start, ids = piece
                if len(ids) > room:
                    self.route((doc_id, n, start + room, ids[room:]))
                    ids = ids[:room]
                pieces.append((doc_id, n, start, ids))
                room -= len(ids)
                left -= len(ids)
                piece = self.take(room) if room else None
            if room:
                self.split(pieces)
            else:
                self.close(pieces)

    def split(self, pieces: list[tuple]) -> None:
        """Cuts a partly filled window into sequences of powers of two, longest first."""
        total = sum(len(p[3]) for p in pieces)
        for bit in reversed(range(total.bit_length())):
            room, own = total & (1 << bit), []
            while room:
                doc_id, n, start, ids = pieces.pop(0)
                if len(ids) > room:
                    pieces.insert(0, (doc_id, n, start + room, ids[room:]))
                own.append((doc_id, n, start, ids[:room]))
                room -= len(own[-1][3])
            if own:
                self.close(own)

    def close(self, pieces: list[tuple]) -> None:
        length = sum(len(p[3]) for p in pieces)
        tier = length.bit_length() - 1
        step = self.in_tier[tier] * length // self.step_tokens
        self.in_tier[tier] += 1
        offset = 0
        for doc_id, n, start, ids in pieces:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4")), n, self.next_id, offset,
                              length, self.task << _TASK_BITS | step * len(self.tiers) + tier))
            offset += len(ids)
        self.next_id += 1


_PIECES = pa.schema([(c, pa.int64()) for c in (
    "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_length", "step")])


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, window: int | Sequence[int] = CONTEXT_SIZES,
                   step_tokens: int = 1 << 19, group_tokens: int = 1 << 21) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in its sequence.

    ``window`` is one context size or several, each a power of two. A null or empty text is one end id. Rows that repeat a ``doc_id`` are packed
    as documents of their own. Other columns than ``doc_id`` and ``text`` are ignored; no rows give no sequences.
    A task holds at most about ``group_tokens`` ids besides its longest document.
    """
    windows = [window] if isinstance(window, int) else list(window)
    if not windows or any(w < 2 or w & (w - 1) for w in windows):
        raise ValueError("every window must be a power of two")
    definition = read_tokenizer(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, tokenizer, held = None, shared_tokenizer(definition), 0
        end = tokenizer.pack([end_id])

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * len(_PIECES)
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_PIECES)

        for batch in batches:
            packer = packer or _Packer(batch.column("task")[0].as_py(), windows, step_tokens)
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.frombuffer(tokenizer.encode(text) + end, tokenizer.dtype)
                packer.add(doc_id, ids)
                held += len(ids)
                if held >= group_tokens:
                    packer.pack(last=False)
                    held = 0
                    yield rows()
        if packer:
            packer.pack(last=True)
            yield rows()

    return (docs.select("doc_id", "text", F.spark_partition_id().alias("task"))
            .mapInArrow(run, ", ".join(f"{c} long" for c in _PIECES.names)))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 128 to 1024 tokens and a few shorter last ones, each document closed by id 0."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"), end_id=0)
