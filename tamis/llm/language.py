"""Language identification with a Bloom filter whose cells hold one bit per language.

The most frequent letter sequences of each language are entered into one shared filter: a lookup returns a mask of
all languages that contain the sequence. A text is looked up as a whole; the hits of each language are corrected for
the hits that a filter as full as its slice gives by chance, and the language with the largest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.llm.sampling import fold, labelled_sample

UNKNOWN = "und"
_PLAIN = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_GRAM_BYTES = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _grams(text: str) -> np.ndarray:
    """All sequences of five UTF-8 bytes of the lower-cased text, with anything but letters as a space."""
    data = text.lower().encode("utf-8", "replace").translate(_PLAIN)
    padded = b" " + data + b" " * 8
    windows = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    return windows & np.uint64((1 << 8 * _GRAM_BYTES) - 1)


class LanguageFilter:
    """The mask of a cell has the bit of each language that has a sequence in the cell.

    ``masks[w]`` holds the bits of up to 64 languages for all cells, so any number of languages takes as many rows as needed.
    """

    def __init__(self, languages: list[str], bits: int = 20):
        self.languages, self.shift = languages, np.uint64(64 - bits)
        few = len(languages) <= 8
        self.width = 8 if few else 64
        self.masks = np.zeros((-(-len(languages) // self.width), 1 << bits), np.uint8 if few else np.uint64)
        self.chance = np.zeros(len(languages))

    def _cells(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = grams * _MIX
        return mixed >> self.shift, (mixed ^ (mixed >> np.uint64(29))) * _MIX >> self.shift

    def _bit(self, k: int) -> tuple[int, np.generic]:
        """Row and bit of the ``k``-th language."""
        return k // self.width, self.masks.dtype.type(1 << k % self.width)

    def add(self, k: int, grams: np.ndarray) -> None:
        row, bit = self._bit(k)
        for cells in self._cells(grams):
            self.masks[row][cells] |= bit
        self.chance[k] = np.mean(self.masks[row] & bit != 0) ** 2

    def shares(self, text: str) -> np.ndarray:
        """For each language the share of the text's sequences that it holds, beyond chance."""
        first, second = self._cells(_grams(text))
        found = [masks[first] & masks[second] for masks in self.masks]
        hits = np.array([np.count_nonzero(found[row] & bit) for row, bit in map(self._bit, range(len(self.languages)))])
        return np.clip((hits / len(first) - self.chance) / (1 - self.chance), 0, 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of all languages' hits; ``und`` and 0 without letters or model."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        shares = self.shares(text)
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best] / shares.sum()) if shares[best] > 0 else 0.0


def fit_language_filter(labelled: DataFrame, texts_per_language: int = 1500, grams_per_language: int = 12_000
                        ) -> LanguageFilter:
    """Fits the filter on a bounded sample of rows (doc_id, text, lang); null texts and languages are left out."""
    sample = labelled_sample(labelled.filter(F.col("text").isNotNull()), "lang", texts_per_language)
    counts: dict[str, pd.Series] = {}

    def frequent(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for lang, texts in part.groupby("lang")["text"]:
                grams, n = np.unique(np.concatenate([_grams(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": n})

    totals = sample.select("lang", "text").mapInPandas(frequent, "lang string, gram long, n long")
    totals = totals.groupBy("lang", "gram").agg(F.sum("n").alias("n")).filter("n > 1").toPandas()
    for lang, own in totals.groupby("lang"):
        counts[lang] = own.sort_values(["n", "gram"], ascending=[False, True])["gram"].head(grams_per_language)
    model = LanguageFilter(sorted(counts))
    for k, lang in enumerate(model.languages):
        model.add(k, counts[lang].to_numpy(np.uint64))
    return model


def identify_languages(docs: DataFrame, model: LanguageFilter, keep: list[str]) -> DataFrame:
    """``keep`` columns with lang_pred and score, from whole texts; every row gives one row.

    Kept columns of these two names are replaced.
    """
    keep = [c for c in keep if c not in ("lang_pred", "score")]

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [model.predict(t) for t in part.pop("text")]
            yield part.assign(lang_pred=[f[0] for f in found], score=[f[1] for f in found])

    kept = docs.select(*keep, F.col("text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    return kept.mapInPandas(run, f"{schema}, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = (spark.read.parquet(f"{sf_dir}/documents.parquet")
            .withColumn("held_out", fold(F.col("doc_id"), 5) == 0))
    model = fit_language_filter(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model, ["doc_id", "held_out"])
