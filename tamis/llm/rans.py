"""Static range asymmetric numeral coding of token ids, vectorised over interleaved lanes.

Ids are dealt to lanes in turn; every lane keeps a 63-bit state and passes 32-bit words to one common stream.
All blocks share one frequency table, so each can be decoded alone. At fixed intervals a checkpoint holds the
lanes' states, the position in the stream and the checksum of the ids that follow: decoding can start at any
checkpoint.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_MASK32 = np.uint64(0xFFFFFFFF)


class FrequencyTable:
    """Integer frequencies that add up to 2**bits; every id of the vocabulary keeps at least one."""

    def __init__(self, frequencies: np.ndarray, bits: int):
        self.bits = bits
        self.frequencies = np.asarray(frequencies, np.uint64)
        self.starts = np.concatenate([[0], np.cumsum(self.frequencies)[:-1]]).astype(np.uint64)
        self.limits = self.frequencies << np.uint64(63 - bits)
        self._ids: np.ndarray | None = None

    @classmethod
    def from_counts(cls, counts: np.ndarray, bits: int = 20) -> "FrequencyTable":
        """Scales counts of ids to the table's total; ids never seen stay encodable."""
        n = len(counts)
        if n > 1 << bits:
            raise ValueError(f"{n} ids do not fit a table of 2**{bits}")
        counts = np.asarray(counts, np.float64)
        spare = (1 << bits) - n
        share = counts / max(counts.sum(), 1) * spare
        extra = np.floor(share).astype(np.int64)
        left = spare - int(extra.sum())
        extra[np.argsort(extra - share, kind="stable")[: min(left, n)]] += 1
        extra[0] += spare - int(extra.sum())
        return cls(1 + extra, bits)

    @property
    def ids(self) -> np.ndarray:
        if self._ids is None:
            self._ids = np.repeat(np.arange(len(self.frequencies), dtype=np.uint32), self.frequencies.astype(np.int64))
        return self._ids


@dataclass
class Block:
    """An encoded run of ids. ``states`` and ``offsets`` have one entry per checkpoint, as have ``checksums``."""

    n: int
    lanes: int
    interval: int
    words: np.ndarray
    states: np.ndarray
    offsets: np.ndarray
    checksums: np.ndarray


def encode(ids: np.ndarray, table: FrequencyTable, max_lanes: int = 1024, interval: int = 256) -> Block:
    """Encodes ``ids``; a checkpoint precedes every ``interval``-th round of the lanes."""
    n = len(ids)
    lanes = int(min(max_lanes, max(1, n // 64)))
    rounds = -(-n // lanes)
    frequencies, starts, limits = table.frequencies[ids], table.starts[ids], table.limits[ids]
    state = np.full(lanes, _LOW, np.uint64)
    bits = np.uint64(table.bits)
    parts: list[np.ndarray] = []
    states, after = [], []
    written = 0
    for r in range(rounds - 1, -1, -1):
        at = slice(r * lanes, min(n, (r + 1) * lanes))
        f = frequencies[at]
        x = state[: len(f)]
        full = x >= limits[at]
        if full.any():
            out = x[full]
            parts.append((out & _MASK32).astype("<u4"))
            written += len(out)
            x[full] = out >> _WORD
        quotient = x // f
        x[:] = (quotient << bits) + (x - quotient * f) + starts[at]
        if r % interval == 0:
            states.append(state.copy())
            after.append(written)
    words = np.concatenate(parts[::-1]) if parts else np.zeros(0, "<u4")
    packed = np.ascontiguousarray(ids, "<u4")
    step = lanes * interval
    return Block(n, lanes, interval, words, np.array(states[::-1], "<u8").reshape(-1, lanes),
                 np.array([written - a for a in after[::-1]], np.int64),
                 np.array([zlib.crc32(packed[i : i + step]) for i in range(0, n, step)], np.int64))


def decode(block: Block, table: FrequencyTable, checkpoint: int | None = None) -> np.ndarray:
    """The block's ids, or only those from one checkpoint to the next; raises if a checksum differs."""
    if checkpoint is None:
        parts = [decode(block, table, k) for k in range(len(block.offsets))]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)
    lanes, first = block.lanes, checkpoint * block.interval * block.lanes
    n = min(block.n - first, block.interval * lanes)
    ids, at = np.empty(n, np.uint32), int(block.offsets[checkpoint])
    state = block.states[checkpoint].astype(np.uint64)
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    for begin in range(0, n, lanes):
        x = state[: min(lanes, n - begin)]
        slot = x & mask
        out = table.ids[slot]
        x[:] = table.frequencies[out] * (x >> bits) + slot - table.starts[out]
        low = x < _LOW
        k = int(np.count_nonzero(low))
        if k:
            x[low] = (x[low] << _WORD) | block.words[at : at + k]
            at += k
        ids[begin : begin + len(x)] = out
    if zlib.crc32(np.ascontiguousarray(ids, "<u4")) != int(block.checksums[checkpoint]):
        raise ValueError(f"checksum of the ids after checkpoint {checkpoint} differs")
    return ids
