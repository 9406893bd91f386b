"""Exact deduplication that keeps frequent texts out of the shuffle.

Every text is reduced to its SHA-256 digest. A Misra-Gries summary of the digests (``freqItems``) names all that make
up more than a given share of the rows; their winners, verified by an exact count, are few enough to broadcast, so
the copies of a very frequent text are settled where they are read. All other digests are grouped by a shuffle.
Only DataFrame functions are used.

Null texts count as empty, and all empty texts are equal. Rows with the same ``doc_id`` and text stay or go together.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.llm.staging import staged


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def duplicate_groups(docs: DataFrame, frequent_share: float = 0.001) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per input row.

    Of texts that are equal but for the case of A-Z the largest ``doc_id`` stays. At most ``1 / frequent_share``
    digests are broadcast, whatever the size of the input.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = staged(docs.select("doc_id", F.sha2(lower_ascii(text), 256).alias("text_sha256")), "text-digests")
    winner = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    candidates = (digests.stat.freqItems(["text_sha256"], frequent_share)
                  .select(F.explode("text_sha256_freqItems").alias("text_sha256")))
    frequent = staged(digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
                      .groupBy("text_sha256").agg(*winner), "frequent-digests")
    settled = digests.join(F.broadcast(frequent), "text_sha256")
    rest = digests.join(F.broadcast(frequent.select("text_sha256")), "text_sha256", "left_anti")
    grouped = rest.join(rest.groupBy("text_sha256").agg(*winner), "text_sha256")
    return settled.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    dropped = duplicate_groups(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of equal texts and the fate of every document."""
    return duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
