"""Byte-pair tokenisation of whole texts with a bounded cache of words.

Natural text repeats its words, while a tokenizer's own cost is per word. Both supported kinds of tokenizer
(byte-level with spaces kept, and word-end with white space dropped) never merge across a space, so a text is
cut into words at white space, each distinct word is tokenised once, and the ids are joined. The result is the
same as tokenising the whole text.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache

import numpy as np

_SPACE = "\t-\r \x85\xa0  -     　"
_CHUNKS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# Characters that some libraries take for white space and others do not: such texts are encoded whole.
_DISPUTED = ("\x1c", "\x1d", "\x1e", "\x1f", "᠎", "​", "﻿")


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition as text, to be sent to the workers instead of a local path."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class _Words(dict):
    """Encoded ids of a word; stops growing at ``limit`` entries."""

    def __init__(self, encode, limit: int):
        self.encode, self.limit = encode, limit

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(self) < self.limit:
            self[word] = ids
        return ids


class WordTokenizer:
    """Encodes texts to packed little-endian ids (``dtype``), as the tokenizers library does for whole texts."""

    def __init__(self, definition: str, cache_words: int = 800_000):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        self.whole = Tokenizer.from_str(definition)
        self.model = self.whole.model
        self.keeps_spaces = (spec.get("pre_tokenizer") or {}).get("type") == "ByteLevel"
        self.specials = [t["content"] for t in spec.get("added_tokens", [])]
        self.vocab_size = self.whole.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.vocab_size <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.byte_map = {b: c for b, c in enumerate(_byte_characters())}
        self.after_space = _Words(lambda w: self._word(w, " "), cache_words)
        self.as_is = _Words(self._word, cache_words // 4)
        self.stops = {mark: self._letters(mark) for mark in ".,"}

    def pack(self, ids) -> bytes:
        return np.asarray(ids, dtype=self.dtype).tobytes()

    def _whole(self, text: str) -> bytes:
        return self.pack(self.whole.encode(text, add_special_tokens=False).ids)

    def _word(self, chunk: str, before: str = "") -> bytes:
        """Ids of a word; letters with at most one full stop or comma go straight to the merges."""
        if chunk[-1] in self.stops and chunk[:-1].isalpha():
            known = self.after_space if before or not self.keeps_spaces else self.as_is
            return known[chunk[:-1]] + self.stops[chunk[-1]]
        if not chunk.isalpha():
            return self._whole(before + chunk)
        if not chunk.isascii() and not unicodedata.is_normalized("NFC", chunk):
            return self._whole(before + chunk)
        if self.keeps_spaces:
            return self._letters(before + chunk)
        # Lower-casing of these two depends on the letters around them or yields several characters.
        return self._whole(chunk) if "\u03a3" in chunk or "\u0130" in chunk else self._letters(chunk.lower())

    def _letters(self, piece: str) -> bytes:
        symbols = piece.encode("utf-8").decode("latin-1").translate(self.byte_map)
        return array(self.code, [t.id for t in self.model.tokenize(symbols)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Packed ids of the whole text; null counts as empty."""
        if not text:
            return b""
        if any(s in text for s in self.specials) or any(c in text for c in _DISPUTED):
            return self._whole(text)
        if not self.keeps_spaces:
            return b"".join(map(self.after_space.__getitem__, text.split()))
        out = []
        for k, line in enumerate(text.split("\n")):
            words = line.split(" ")
            if "" in words or not line.isprintable():
                # Doubled, leading or trailing white space: cut by the general rule.
                return b"".join(map(self.as_is.__getitem__, _CHUNKS.findall(text)))
            if k:
                out.append(self.as_is["\n"])
            out.append(self.as_is[words[0]])
            out.extend(map(self.after_space.__getitem__, words[1:]))
        return b"".join(out)


@lru_cache(maxsize=2)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs, so that its known words serve the next task, too."""
    return WordTokenizer(definition)
