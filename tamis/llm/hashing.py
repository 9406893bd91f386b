"""Vectorised 64-bit hashes of words and of any spans of a byte string."""

from __future__ import annotations

import numpy as np

_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**n modulo 2**64; kept between calls and grown as needed."""
    known = _powers.get(base)
    if known is None or len(known) <= n:
        steps = np.full(max(1 << 16, 2 * n) + 1, base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """Hashes of spans of ``data`` that depend on the spans' bytes only, from one pass over the data."""

    def __init__(self, data: bytes):
        self.data = np.frombuffer(data, np.uint8)
        n = len(self.data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTES[self.data] * _power(_BASE, n)[:n], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each span; equal spans of other strings get the same."""
        return mix((self.sums[ends] - self.sums[starts]) * _power(_INVERSE, len(self.data))[starts])


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of UTF-8 bytes: what lies between spaces, tabs and line ends."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, A-Z lower-cased.

    A text with fewer words gives its whole sequence as one; a null text or one without words gives none.
    """
    hasher = SpanHasher((text or "").encode("utf-8", "replace").lower())
    starts, ends = word_spans(hasher.data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    own = hasher(starts, ends)
    k = min(words, len(own))
    runs = np.zeros(len(own) - k + 1, np.uint64)
    for i in range(k):
        runs = mix(runs + own[i : len(own) - k + 1 + i])
    return np.unique(runs)
