"""Mixes sources to target weights by apportioning equal blocks of words.

Each source gets a target number of words from its weight, but never more than a multiple of its own size; the excess
is shared out again. The documents of a source are dealt to shards of bounded size by a seeded hash. The Sainte-Lague
method then gives every shard an integer number of blocks: seats go to the highest quotients of target / 1, 3, 5 and
so on. A shard's documents, in seeded order, form a line of words that is read from its start, a second time if the
quota exceeds its length; what lies inside the quota is taken. So reruns agree, and at most one document per shard
lies across the quota's end; a mix of whole documents takes or leaves it. Sources that aim at a few blocks only are
apportioned in blocks of one word, so that each of many small sources keeps its own weight.

A null text has no words. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tamis.llm.staging import staged
from tamis.runtime import join_sized

WORD = r"[^\x20\x09-\x0D]+"
# Sources with a target below so many blocks are apportioned in single words.
_FEW_BLOCKS = 8
# Sources are dealt to so many chains, each of which carries over what whole documents add to their quotas.
_CHAINS = 64


def ranked(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with ``rank``, their place from 0 in the given order; no task sees more than its own range."""
    parts = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_at", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    offsets = (parts.groupBy(part.alias("_part")).count()
               .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    return (parts.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn("rank", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_part", "_before", "_at"))


def fill_targets(sources: DataFrame, total: float, max_repeats: int) -> DataFrame:
    """Adds ``target``: ``total`` shared by ``weight``, but at most ``max_repeats`` times ``source_size`` each."""
    cap, level = F.col("source_size") * max_repeats, 0.0
    while True:
        full = F.col("weight") * level >= cap
        used, weight = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight or (total - (used or 0)) / weight <= level:
            break
        level = (total - (used or 0)) / weight
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(float(level))))


def apportion(parties: DataFrame, votes: str, seats: int, tie: list[str]) -> DataFrame:
    """Adds ``quota``: ``seats`` dealt to the highest quotients votes / 0.5, votes / 1.5, ... (Sainte-Lague).

    The divisor that gives the right number of seats is found by aggregates over all parties at 16 divisors at a time;
    parties that tie for the last seats get them in the order of ``tie``.
    """
    def quota(divisor):
        return F.floor(F.col(votes) / divisor + 0.5)

    n, total, largest = parties.agg(F.count(F.lit(1)), F.sum(votes), F.max(votes)).first()
    if not n or not total or seats <= 0:
        return parties.withColumn("quota", F.lit(0).cast("long"))
    few, many, above = total / (seats + n / 2 + 1), 2 * largest + 1, 0
    while many - few > 1e-12 * many:
        steps = [few * (many / few) ** (k / 17) for k in range(1, 17)]
        sums = parties.agg(*[F.sum(quota(F.lit(d))).alias(f"s{k}") for k, d in enumerate(steps)]).first()
        if seats in list(sums):
            return parties.withColumn("quota", quota(F.lit(steps[list(sums).index(seats)])))
        enough = [d for d, s in zip(steps, sums) if s > seats]
        short = [(d, s) for d, s in zip(steps, sums) if s < seats]
        few = max(enough, default=few)
        many, above = min(short, default=(many, above))
        if not enough and not short:
            break
    tied = (parties.filter(quota(F.lit(few)) > quota(F.lit(many))).orderBy(*tie).limit(seats - above)
            .select(*[F.col(c).alias(f"_tied_{c}") for c in tie], F.lit(1).alias("_more")))
    same = [F.col(c).eqNullSafe(F.col(f"_tied_{c}")) for c in tie]
    return (parties.join(tied, same, "left")
            .withColumn("quota", quota(F.lit(many)) + F.coalesce("_more", F.lit(0))).select(*parties.columns, "quota"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), total_share: float = 1.5, max_repeats: int = 2,
                block_words: int = 64, shard_words: int = 1 << 18, seed: int = 7,
                whole_documents: bool = True) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row.

    Sources in code point order, null last, take ``weights`` in turn. Together they aim at ``total_share`` of all words.
    With ``whole_documents``, the document at a quota's end is taken whole or not at all; else up to the quota.
    """
    sized = staged(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("long").alias("size")), "document-sizes")
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    order = ranked(by_source, F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = staged(order.withColumn("weight", weight), "sources")
    n_sources, words = sources.agg(F.count(F.lit(1)), F.coalesce(F.sum("source_size"), F.lit(0))).first()
    targets = staged(fill_targets(sources, min(total_share, max_repeats) * words, max_repeats), "targets")
    parties = targets.select(
        F.col("source").alias("_source"), F.col("source").alias("_party"), "source_size", "target",
        (F.col("target") < _FEW_BLOCKS * block_words).alias("_small"),
        # Rows count as well as words, so that many texts without words are spread, too.
        F.ceil(F.greatest("source_size", "_rows") / shard_words).alias("_shards"))
    dealt = (join_sized(sized, parties, sized["source"].eqNullSafe(parties["_source"]), "inner", n_sources)
             .withColumn("_shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("_shards"))).drop("source"))
    shards = staged(dealt.groupBy("_party", "_shard", "_small").agg(
        F.sum("size").alias("_words"),
        (F.first("target") * F.sum("size") / F.greatest(F.first("source_size"), F.lit(1))).alias("_votes")), "shards")
    large = shards.filter("not _small")
    seats = round((large.agg(F.sum("_votes")).first()[0] or 0) / block_words)
    # Among blocks of one word and as many seats as rounded votes, the method gives every party its rounded votes.
    quotas = (apportion(large, "_votes", seats, ["_party", "_shard"]).withColumn("quota", F.col("quota") * block_words)
              .unionByName(shards.filter("_small").withColumn("quota", F.round("_votes").cast("long")))
              .select(F.col("_party").alias("_p"), F.col("_shard").alias("_h"), "_words", F.col("quota").alias("_quota")))
    line = Window.partitionBy("_party", "_shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    placed = dealt.withColumn("_before", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    joined = placed.join(quotas, placed["_party"].eqNullSafe(quotas["_p"]) & (placed["_shard"] == quotas["_h"]))
    readings = [F.greatest(F.lit(0), F.least(F.col("size"), F.col("_quota") - F.col("_words") * k - F.col("_before")))
                for k in range(max_repeats)]
    taken = joined.withColumn("taken", sum(readings[1:], readings[0]))
    if whole_documents:
        taken = _round_to_documents(taken)
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def _round_to_documents(taken: DataFrame) -> DataFrame:
    """Takes the document at each quota's end whole or not at all.

    The words this adds or leaves out are carried over to the source's next shard, then to the next source of the same
    chain, so the totals stay within about one document of the quotas.
    """
    taken = staged(taken.select("doc_id", "size", "source_size", "target", "taken", "_party", "_shard",
                                F.when(F.col("size") > 0, F.col("taken") % F.col("size")).alias("_part")), "taken")
    # At most one row per shard.
    ends = (taken.filter("_part > 0")
            .select(F.pmod(F.xxhash64("_party"), F.lit(_CHAINS)).alias("chain"), "_party", "_shard", "size", "_part"))

    def decide(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chain, carried = None, 0
        for part in parts:
            added = []
            for now, size, cut in zip(part["chain"], part["size"], part["_part"]):
                carried = cut + (carried if now == chain else 0)
                chain = now
                added.append(size if 2 * carried >= size else 0)
                carried -= added[-1]
            yield part[["_party", "_shard"]].assign(_added=added)

    order = ["chain", "_party", "_shard"]
    types = T.StructType([*ends.select("_party", "_shard").schema, T.StructField("_added", T.LongType())])
    added = (ends.repartition("chain").sortWithinPartitions(*order).mapInPandas(decide, types)
             .select(F.col("_party").alias("_p"), F.col("_shard").alias("_h"), "_added"))
    # Only the documents at the ends are joined, so no shard's rows meet in one task.
    cut = taken.filter("_part > 0").join(added, F.col("_party").eqNullSafe(F.col("_p")) & (F.col("_shard") == F.col("_h")))
    return (taken.filter("_part is null or _part = 0")
            .unionByName(cut.withColumn("taken", F.col("taken") - F.col("_part") + F.col("_added")).select(*taken.columns)))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row for every reading of a document, with the columns of ``docs``.

    A document taken twice gives two rows, which lie apart: rows are dealt to partitions by document and reading. Every row
    has its whole text. Documents without words are not part of a mix.
    """
    taken = mix_sources(docs, **options, whole_documents=True).filter("taken > 0").select(
        F.col("doc_id").alias("_id"), F.explode(F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))).alias("_reading"))
    most = options.get("max_repeats", 2)
    readings = docs.withColumn("_again", F.explode(F.sequence(F.lit(1), F.lit(most)))).hint("merge")
    return readings.join(taken, (F.col("doc_id") == F.col("_id")) & (F.col("_again") == F.col("_reading"))).select(*docs.columns)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"), whole_documents=False)
