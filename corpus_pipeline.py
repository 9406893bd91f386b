"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and returns what it keeps; ``run`` writes every stage's result as Parquet in the
shared checkpoint folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamis.llm.bpe import tokenizer_path
from tamis.llm.exact_dedup import drop_exact_duplicates
from tamis.llm.mixing import mixed_documents
from tamis.llm.near_dedup import drop_near_duplicates
from tamis.llm.packing import pack_documents
from tamis.llm.staging import staged
from tamis.llm.toxicity import drop_toxic, train_toxicity


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model trained on the labels of ``sf_dir`` does not reject."""
    return drop_toxic(docs, train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_equal_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target proportions; a document read twice gives two rows."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents that make up each training sequence."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact duplicates", drop_equal_documents),
    ("near duplicates", drop_similar_documents),
    ("source mix", mix_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
