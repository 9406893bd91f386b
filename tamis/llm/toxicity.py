"""Toxicity scores from a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: letters that look alike and digits written for letters become one form. The lexicon holds
beginnings of words that labelled toxic documents use far more often than clean ones, weighted by their log odds.
Whole words and word pairs that start with an entry, yet are common in clean documents, are exceptions and do not
count. The weights found, relative to the text's length, give the score through a fitted logistic curve.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.llm.sampling import fold, labelled_sample

# Cyrillic and Greek letters that look like Latin ones, and digits or signs written for letters.
_LOOKALIKES = dict(zip("авекмнорстухіјѕԁɡαβεικνορτυχ", "abekmhopctyxijsdgabeikvoptux"))
_WRITTEN = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}


class _Folding(dict):
    """Character table for ``str.translate``; anything that is no letter becomes a space."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        base = unicodedata.normalize("NFKC", c).lower()
        out = "".join(_LOOKALIKES.get(x, x) for x in base if x.isalpha())
        self[code] = out or ("" if unicodedata.category(c) in ("Mn", "Cf") else " ")
        return self[code]


_FOLDING = _Folding({ord(k): v for k, v in _WRITTEN.items()})
_SPACES = re.compile("  +")


def fold_text(text: str) -> str:
    """The folded text with one space before, between and after its words."""
    return _SPACES.sub(" ", f" {text.translate(_FOLDING)} ")


class ToxicityModel:
    """Entries and exceptions start with a space, so they match at word starts only."""

    def __init__(self, weights: dict[str, float], exceptions: set[str]):
        self.weights, self.exceptions = weights, exceptions
        self.curve = (-4.0, 1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), 0.0))
        found.make_automaton()
        return found

    def features(self, text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, float]:
        """Log of the weight found, and of the weight found per 100 words."""
        if not text or not self.weights:
            return 0.0, 0.0
        folded = fold_text(text)
        # Of the matches at one word start the longest counts: an exception replaces the entry it begins with.
        best: dict[int, tuple[int, float]] = {}
        for end, (length, weight) in automaton.iter(folded):
            begin = end - length + 1
            if length > best.get(begin, (0, 0.0))[0]:
                best[begin] = length, weight
        total = sum(w for _, w in best.values())
        return math.log1p(total), math.log1p(100 * total / (folded.count(" ") + 9))

    def score(self, features: tuple[float, float]) -> float:
        a, b, c = self.curve
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * features[0] + c * features[1]))))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method with a small ridge."""
    x, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(beta)), x.T @ (y - p) - 0.05 * beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(beta)


def fit_toxicity(texts: list[str], toxic: list[int], stem_lengths: tuple[int, ...] = (4, 5, 6, 7),
                 least_gain: float = 10.0, least_ratio: float = 5.0) -> ToxicityModel:
    """Learns the lexicon, its exceptions and the curve from labelled texts (held in memory: a bounded sample).

    An entry needs ``least_ratio`` times the odds of clean documents, and a log likelihood gain over equal use of
    at least ``least_gain``, so that words seen in a few toxic documents by chance stay out.
    """
    sides = [t for t, y in zip(texts, toxic) if y], [t for t, y in zip(texts, toxic) if not y]
    n1, n0 = len(sides[0]), len(sides[1])
    if not n1 or not n0:
        return ToxicityModel({}, set())
    stems = [Counter(), Counter()]
    for count, side in zip(stems, sides):
        for text in side:
            count.update({w[:k] for w in set(fold_text(text).split()) for k in stem_lengths if len(w) >= k})

    def odds(a: int, b: int) -> float:
        return math.log((a + 0.5) / (n1 + 1)) - math.log((b + 0.5) / (n0 + 1))

    def gain(a: int, b: int) -> float:
        even = (a + b) / (n1 + n0)
        return a * math.log(a / (even * n1)) + (b * math.log(b / (even * n0)) if b else 0.0)

    weights: dict[str, float] = {}
    for stem, a in sorted(stems[0].items(), key=lambda x: (len(x[0]), x[0])):
        b, weight = stems[1][stem], odds(a, stems[1][stem])
        known = max((weights.get(" " + stem[:k], 0.0) for k in stem_lengths if k < len(stem)), default=0.0)
        if weight > max(math.log(least_ratio), known + 1) and gain(a, b) > least_gain:
            weights[" " + stem] = weight
    forms = [Counter(), Counter()]
    for count, side in zip(forms, sides):
        for text in side:
            words = fold_text(text).split()
            count.update({form for word, after in zip(words, [*words[1:], ""]) for form in (word, f"{word} {after}".rstrip())
                          if any(" " + word[:k] in weights for k in stem_lengths)})
    exceptions = {f" {form} " for form, b in forms[1].items() if b >= 3 and odds(forms[0][form], b) < math.log(2)}
    model = ToxicityModel(weights, exceptions)
    automaton = model.automaton()
    x = np.array([model.features(t, automaton) for t in texts])
    model.curve = _fit_curve(x, np.array(toxic, float))
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, texts_per_label: int = 2500) -> ToxicityModel:
    """Fits on at most about ``texts_per_label`` toxic and as many clean documents; rows without a label are left out."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)")
    chosen = labelled_sample(known, "toxic", texts_per_label)
    rows = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id").toPandas()
    rows = rows.sort_values(["doc_id", "text"])
    return fit_toxicity(list(rows["text"]), list(rows["toxic"]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score): a score from 0 to 1 for each whole text; null and empty texts score as nothing found."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = model.automaton()
        for part in parts:
            yield pd.DataFrame({"doc_id": part["doc_id"],
                                "score": [model.score(model.features(t, automaton)) for t in part["text"]]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows that score below ``threshold``, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            scores = (model.score(model.features(t.as_py(), automaton)) for t in batch.column("text"))
            yield batch.filter(pa.array([s < threshold for s in scores], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = train_toxicity(docs, labels.filter(fold(F.col("doc_id"), 3) != 1))
    return score_toxicity(docs, model).select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                                              (F.col("score") >= threshold).cast("int").alias("predicted"))
