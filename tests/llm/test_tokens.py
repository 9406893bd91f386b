"""Tokenising, encoding and packing: exact round trips against the tokenizers library."""

import zlib

import numpy as np
import pytest

from tamis.llm import packing, rans, token_blocks
from tamis.llm.bpe import WordTokenizer, read_tokenizer, tokenizer_path

ODD_TEXTS = [None, "", " ", "a  b", " a", "a\n\nb", "a \n b ", "x<|endoftext|> y  <|endoftext|>z", "It's 4,5. ÉCOLE école", "\x1cab",
             "tab\tx   y", "Σας ΟΔΟΣ İst", "日本語 テスト。", "word.\nNext, one", "many words here " * 3000]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    return tokenizer_path(request.param)


def whole_ids(tokenizer, text, end_id):
    return np.array([*tokenizer.whole.encode(text or "", add_special_tokens=False).ids, end_id], "<u4")


def test_word_cache_equals_whole_texts(tokenizer_file):
    tokenizer = WordTokenizer(read_tokenizer(tokenizer_file), cache_words=8)
    for text in ODD_TEXTS * 2:
        assert np.array_equal(np.frombuffer(tokenizer.encode(text), tokenizer.dtype), whole_ids(tokenizer, text, 0)[:-1])


def test_coder_round_trip_and_checkpoints():
    rng = np.random.default_rng(1)
    ids = (rng.zipf(1.3, 50_000) % 500).astype(np.uint16)
    table = rans.FrequencyTable.from_counts(np.bincount(ids[:1000], minlength=500), 14)
    for n in (0, 1, 63, 65, 50_000):
        assert np.array_equal(rans.decode(rans.encode(ids[:n], table, 64, 8), table), ids[:n])
    block = rans.encode(ids, table, 64, 8)
    assert np.array_equal(rans.decode(block, table, 3), ids[3 * 512 : 4 * 512])
    block.words ^= np.uint32(0x5A5A5A5A)  # deliberately corrupted for the test
    with pytest.raises(ValueError, match="checksum"):
        rans.decode(block, table)


def documents(spark):
    rows = [(7 * i % 15, t, "x") for i, t in enumerate(ODD_TEXTS)]
    return {i: t for i, t, _ in rows}, spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_token_blocks_round_trip(spark, tokenizer_file, scratch):
    texts, docs = documents(spark)
    token_blocks.write_token_blocks(docs, f"{scratch}/t", tokenizer_file, end_id=1, block_tokens=50)
    tokenizer, start = WordTokenizer(read_tokenizer(tokenizer_file)), 0
    got = {r.doc_id: r for r in token_blocks.read_token_blocks(spark, f"{scratch}/t").collect()}
    for doc_id in sorted(texts):
        ids = whole_ids(tokenizer, texts[doc_id], 1)
        assert (got[doc_id].start, bytes(got[doc_id].ids)) == (start, ids.tobytes())
        start += len(ids)


def test_empty_table_gives_nothing(spark, tokenizer_file, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_blocks.write_token_blocks(docs, f"{scratch}/t", tokenizer_file, end_id=1)
    assert token_blocks.read_token_blocks(spark, f"{scratch}/t").count() == 0
    assert packing.pack_documents(docs, tokenizer_file, end_id=0).count() == 0


def test_packing_places_every_token_once_without_padding(spark, tokenizer_file):
    texts, docs = documents(spark)
    tokenizer = WordTokenizer(read_tokenizer(tokenizer_file))
    rows = packing.pack_documents(docs.coalesce(2), tokenizer_file, end_id=0, window=64, group_tokens=500).toPandas()
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = whole_ids(tokenizer, texts[doc_id], 0)
        assert list(pieces["start"]) == [0, *np.cumsum(pieces["length"])[:-1]] and pieces["length"].sum() == len(ids)
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length]) for p in pieces.itertuples())
    assert set(rows["doc_id"]) == set(texts)
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        total = int(pieces["length"].sum())
        assert total <= 64 and total & (total - 1) == 0 and list(pieces["offset"]) == [0, *np.cumsum(pieces["length"])[:-1]]


def test_each_context_size_has_windows_of_its_own(spark, tokenizer_file):
    tokenizer = WordTokenizer(read_tokenizer(tokenizer_file))
    texts = [" ".join(["a"] * n) for n in [24] * 90 + [58] * 10]
    long = [i for i, t in enumerate(texts) if len(whole_ids(tokenizer, t, 0)) > 32]
    assert len(long) == 10
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = packing.pack_documents(docs, tokenizer_file, end_id=0, window=[32, 64]).toPandas()
    sequences = rows.groupby("sequence_id")["sequence_length"].first().value_counts()
    assert sequences[64] == 10 and sequences[32] > 60 and sequences.drop([32, 64]).sum() <= 5
    assert set(rows[(rows["sequence_length"] == 64) & (rows["offset"] == 0)]["doc_id"]) == set(long)
    assert rows["length"].sum() == sum(len(whole_ids(tokenizer, t, 0)) for t in texts)
