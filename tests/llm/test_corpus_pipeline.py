"""The whole pipeline and the toxicity functions on a small invented corpus."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tamis.llm import language, packing, toxicity
from tamis.llm.bpe import tokenizer_path


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: 400 clean ones, of which some are copies or near copies, and 80 that hold made-up insults."""
    rnd = random.Random(11)
    words = ["".join(rnd.choices("aeiostrnlmd", k=6)) for _ in range(3000)]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(60, 200))) for _ in range(400)]
    for k in range(20):
        texts[20 + k] = texts[k].upper()  # equal but for case
        near = texts[40 + k].split()
        near[rnd.randrange(len(near))] = "changed"
        texts[60 + k] = " ".join(near)
    toxic = [" ".join([*rnd.choices(words, k=50), "zgrobian", "zklotz", "zgrobian"]) for _ in range(80)]
    rows = [(i, t, "en", f"s{i % 4}", len(t)) for i, t in enumerate([*texts, *toxic])] + [(1000, None, None, None, None), (1001, "", "en", "s1", 0)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 400)) for i in range(480) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_keeps_what_it_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus)
        assert docs.columns == columns, name
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean, exact, near, mixed = kept
    assert clean == set(range(400)) | {1000, 1001}
    # The larger doc_id of equal texts stays; null and empty texts are equal.
    assert exact == clean - set(range(20)) - {1000}
    assert near == exact - set(range(60, 80))
    assert mixed <= near - {1001} and len(mixed) > 0.5 * len(near)


def test_pipeline_packs_the_mix(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).toPandas()
    lengths = pieces.groupby("sequence_id")["length"].sum()
    assert len(pieces) and not set(pieces["doc_id"]) & set(range(400, 480))
    assert (lengths <= 1024).all() and all(n & (n - 1) == 0 for n in lengths)


def test_toxicity_model_learns_from_labels_and_rejects(spark, corpus):
    docs, labels = (spark.read.parquet(f"{corpus}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.train_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scores) == 482 and all((scores[i] >= 0.7) == (400 <= i < 480) for i in scores)
    assert {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()} == {i for i, s in scores.items() if s < 0.7}


def test_held_out_documents_follow_their_ids(spark, corpus):
    for report, folds, held in ((language.document_languages, 5, 0), (toxicity.document_toxicity, 3, 1)):
        rows = report(spark, corpus).collect()
        assert len(rows) == 482 and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held) for r in rows)


def test_full_steps_hold_the_same_number_of_tokens(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").coalesce(1)
    rows = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0, window=[64, 128], step_tokens=1024)
    sequences = rows.groupBy("step", "sequence_id").agg(F.first("sequence_length").alias("n")).groupBy("step").agg(
        F.sum("n").alias("tokens"), F.count_distinct("n").alias("lengths")).collect()
    assert all(s.lengths == 1 and s.tokens <= 1024 for s in sequences)
    assert sum(s.tokens == 1024 for s in sequences) >= len(sequences) - 8
