"""License scans with ordered signature rules.

Some 300 regular expressions describe licence texts, notices, tags and names (:mod:`tamis.llm.license_rules`). A rule is
tried only on texts that hold one of its keywords, so texts without a licence cost one pass over their words.

Rules are ordered in levels, from a licence's own sentences to its bare name. Where findings overlap, one that lies
inside another of the same or a stronger level is suppressed: "Apache License, Version 2.0" is one finding, not two.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.llm import license_rules

# Letters, digits and all bytes of other characters make words; A-Z become lower case.
_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Level, how sure a finding of it is.
LEVELS = {"tag": 1.0, "sentence": 0.95, "terms": 0.9, "version": 0.8, "name": 0.6}
# Names that count wherever their words stand, even inside another finding.
PLAIN_NAMES = ("gnu general public license", "apache license", "cc by", "mit license")


@dataclass(frozen=True)
class Rule:
    level: str
    label: str
    pattern: str
    keywords: tuple[str, ...]

    @property
    def plain(self) -> bool:
        return self.pattern in PLAIN_NAMES

    def compiled(self) -> re.Pattern[bytes]:
        return re.compile(f"(?<= )(?:{self.pattern})(?= )".encode())


def default_rules() -> list[Rule]:
    """All rules, strongest level first."""
    rules = []
    for name in license_rules.IDENTIFIERS.split():
        words = re.findall("[a-z0-9]+", name.lower())
        written, key = " ".join(words), max(words, key=len)
        rules.append(Rule("tag", name.lower(), f"spdx license identifier {written}(?: only| or later)?", ("spdx",)))
        rules.append(Rule("terms", name.lower(), f"licensed under (?:the )?(?:terms of the )?{written}(?: licen[cs]e)?", (key,)))
    for level, table in (("sentence", license_rules.SENTENCES), ("version", license_rules.VERSIONS), ("name", license_rules.NAMES)):
        for line in table.strip().splitlines():
            keywords, label, pattern = line.split(None, 2)
            rules.append(Rule(level, label, pattern.replace(" @ ", r" (?:\S+ ){0,3}"), tuple(keywords.split(","))))
    return sorted(rules, key=lambda r: list(LEVELS).index(r.level))


def suppressed(found: list[tuple[int, int, int]]) -> list[bool]:
    """Whether each (start, -end, level) lies inside an earlier one of the same or a lower level number; ``found`` is sorted."""
    reach, out = [0] * len(LEVELS), []
    for _, end, level in found:
        out.append(max(reach[: level + 1]) >= -end)
        reach[level] = max(reach[level], -end)
    return out


class LicenseScanner:
    """Compiles rules when they are first needed."""

    def __init__(self, rules: list[Rule]):
        self.rules = rules
        self.levels = list(LEVELS)
        self.patterns: dict[int, re.Pattern[bytes]] = {}
        self.gates: dict[bytes, list[int]] = {}
        for k, rule in enumerate(rules):
            for word in rule.keywords:
                self.gates.setdefault(word.encode(), []).append(k)

    def scan(self, data: bytes) -> tuple[int, list[tuple]]:
        """(number of words, findings) of a UTF-8 text; see :func:`scan_licenses`."""
        words = data.translate(_WORDS).split()
        text, found = b" " + b" ".join(words) + b" ", []
        for k in {k for word in self.gates.keys() & set(words) for k in self.gates[word]}:
            pattern = self.patterns.get(k) or self.patterns.setdefault(k, self.rules[k].compiled())
            found += [(m.start(), -m.end(), self.levels.index(self.rules[k].level), k) for m in pattern.finditer(text)]
        if not found:
            return len(words), []
        found.sort()
        gone = suppressed([f[:3] for f in found])
        spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
        starts = np.searchsorted(spaces, [f[0] for f in found]).tolist()
        ends = np.searchsorted(spaces, [-f[1] for f in found]).tolist()
        return len(words), [(start - 1, end, self.rules[f[3]].label, self.rules[f[3]].level, self.rules[f[3]].plain, not hidden)
                            for start, end, f, hidden in zip(starts, ends, found, gone)]


_FINDING = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("level", pa.string()),
                      ("plain", pa.bool_()), ("kept", pa.bool_())])


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """(doc_id, n_words, findings), one row per row of ``docs``.

    A finding is a struct of ``start`` and ``end`` (words from 0, end exclusive), ``label``, ``level``, ``plain`` (one of
    ``PLAIN_NAMES``) and ``kept`` (false if another finding suppresses it), in order of their starts. Null texts count as
    empty and have none. Other columns are ignored.
    """
    rules = default_rules() if rules is None else rules
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("findings", pa.list_(_FINDING))])
    names = [f.name for f in _FINDING]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(rules)
        for batch in batches:
            results = [scanner.scan(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in results], pa.int64()),
                 pa.array([[dict(zip(names, f)) for f in found] for _, found in results], pa.list_(_FINDING))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, findings array<struct<start: bigint, end: bigint, label: string, level: string, "
             "plain: boolean, kept: boolean>>")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plain names, labels of all licences and how sure they are, for every document."""
    found = scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    plain = F.filter("findings", lambda f: f["plain"])
    sure = F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair])

    def labels(findings: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(findings, lambda f: f["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(plain).cast("long").alias("n_base"),
        F.array_min(F.transform(plain, lambda f: f["start"])).alias("first_word"),
        F.array_max(F.transform(plain, lambda f: f["start"])).alias("last_word"),
        labels(plain).alias("base_labels"), labels(F.filter("findings", lambda f: f["plain"] | f["kept"])).alias("labels"),
        F.coalesce(F.array_max(F.transform("findings", lambda f: sure[f["level"]])), F.lit(0.0)).alias("score"))
