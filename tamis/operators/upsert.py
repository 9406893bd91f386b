"""Merging a feed of revised records into a table by key: the latest version of each key wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(updates: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple. Partial aggregation keeps a hot key
    from being gathered in one task."""
    cols = updates.columns
    best = updates.groupBy(*key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_best"))
    return best.select("_best.*")


def upsert_latest(target: DataFrame, updates: DataFrame, key: list[str], order: list[str],
                  columns: list[str], meta: list[str]) -> DataFrame:
    """Replace every target row whose key has an update by that key's latest update.

    Target rows without an update stay (repeated keys included). The result has ``columns``, then
    ``source`` ('export' or 'delivery') and the ``meta`` columns (null for export rows). Applying the
    same updates again changes nothing.
    """
    latest = latest_per_key(updates.select(*columns, *meta), key, order)
    kept = target.join(latest.select(*key), key, "left_anti")
    meta_types = {f.name: f.dataType for f in updates.schema.fields if f.name in meta}
    kept = kept.select(*columns, F.lit("export").alias("source"),
                       *[F.lit(None).cast(meta_types[m]).alias(m) for m in meta])
    return kept.unionByName(latest.select(*columns, F.lit("delivery").alias("source"), *meta))
