"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLOTS = 1_000_000


def fold(doc_id, folds: int):
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(rows: DataFrame, label: str, rows_per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``rows_per_label`` rows of each non-null label, chosen by a hash of ``key``; all if there are fewer."""
    rows = rows.filter(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()
    if not counts:
        return rows
    share = F.create_map(*[F.lit(x) for r in counts
                           for x in (r[label], int(min(1.0, rows_per_label / r["count"]) * _SLOTS))])
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(_SLOTS)) < share[F.col(label)])
