"""A table of entropy-coded token blocks: the ids of all documents in ascending ``doc_id`` order.

Format: Parquet rows, each one block that can be decoded alone with the shared frequency table.

* ``shard``, ``block``: order of the blocks; a shard holds a range of ``doc_id``;
* ``shard_start``: tokens of the shard before the block;
* ``doc_ids``, ``lengths``: the documents of the block and their numbers of tokens, end id included;
* ``lanes``, ``interval``, ``words``, ``states``, ``offsets``, ``checksums``: see :mod:`tamis.llm.rans`.

The frequency table lies beside the blocks, one row per id. A document never spans two blocks, so a very long
one makes a long block. Null texts count as empty and hold only the end id; rows that repeat a ``doc_id`` are
kept, next to each other. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tamis.llm import rans
from tamis.llm.bpe import read_tokenizer, shared_tokenizer, tokenizer_path
from tamis.llm.staging import staged
from tamis.runtime import scratch_path

_BLOCKS = ("shard int, block int, shard_start long, doc_ids array<long>, lengths array<long>, n_tokens long, lanes int, "
           "interval int, words binary, states binary, offsets array<long>, checksums array<long>")
_RAW = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("shard_start", pa.int64()),
                  ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("n_tokens", pa.int64()),
                  ("ids", pa.binary())])
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def _tokenized(docs: DataFrame, definition: str, end_id: int, block_tokens: int) -> DataFrame:
    """Runs of whole documents as packed ids, in ``doc_id`` order within each shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(definition)
        size, end = tokenizer.dtype.itemsize, tokenizer.pack([end_id])
        row = {"block": 0, "shard_start": 0, "doc_ids": [], "lengths": [], "n_tokens": 0}
        parts: list[bytes] = []
        for batch in batches:
            for doc_id, text, shard in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "shard"))):
                ids = tokenizer.encode(text) + end
                parts.append(ids)
                row["shard"] = shard
                row["doc_ids"].append(doc_id)
                row["lengths"].append(len(ids) // size)
                row["n_tokens"] += len(ids) // size
                if row["n_tokens"] >= block_tokens:
                    yield pa.RecordBatch.from_pylist([row | {"ids": b"".join(parts)}], schema=_RAW)
                    row = {"block": row["block"] + 1, "shard_start": row["shard_start"] + row["n_tokens"],
                           "doc_ids": [], "lengths": [], "n_tokens": 0}
                    parts = []
        if parts:
            yield pa.RecordBatch.from_pylist([row | {"ids": b"".join(parts)}], schema=_RAW)

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .withColumn("shard", F.spark_partition_id()))
    return ordered.mapInArrow(run, "shard int, block int, shard_start long, doc_ids array<long>, lengths array<long>, "
                                   "n_tokens long, ids binary")


def _count_ids(runs: DataFrame, dtype: np.dtype, vocab_size: int) -> np.ndarray:
    """How often each id occurs in the whole corpus; the driver gets one row per id of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                counts += np.bincount(np.frombuffer(ids.as_buffer(), dtype), minlength=vocab_size)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    totals = runs.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy(np.int64)] = totals["n"].to_numpy(np.int64)
    return counts


def write_token_blocks(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, block_tokens: int = 1 << 20,
                       table_bits: int = 20) -> None:
    """Tokenises whole texts, appends ``end_id`` to each document and writes the encoded blocks to a new ``path``.

    The frequency table is counted over all documents. An empty input gives an empty table of blocks.
    """
    definition = read_tokenizer(tokenizer_file)
    tokenizer = shared_tokenizer(definition)
    dtype = tokenizer.dtype
    runs = staged(_tokenized(docs, definition, end_id, block_tokens), "token-runs")
    table = rans.FrequencyTable.from_counts(_count_ids(runs, dtype, tokenizer.vocab_size), table_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                b = rans.encode(np.frombuffer(batch.column("ids")[k].as_buffer(), dtype), table)
                coded = [[b.lanes], [b.interval], [b.words.tobytes()], [b.states.tobytes()], [b.offsets], [b.checksums]]
                types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                head = batch.slice(k, 1).columns[:6]
                yield pa.RecordBatch.from_arrays([*head, *map(pa.array, coded, types)], names=names)

    names = [c.split()[0] for c in _BLOCKS.split(", ")]
    spark = docs.sparkSession
    (spark.createDataFrame([(int(f), table_bits, k) for k, f in enumerate(table.frequencies)],
                           "frequency long, bits int, id int").coalesce(1).write.parquet(f"{path}/frequencies"))
    runs.mapInArrow(run, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) decoded from the blocks in ``path``.

    ``start`` is the number of ids of all documents before it; ``ids`` are little-endian unsigned 32-bit integers.
    Fails if a checksum differs.
    """
    stored = spark.read.parquet(f"{path}/frequencies").toPandas().sort_values("id")
    table = rans.FrequencyTable(stored["frequency"].to_numpy(np.uint64), int(stored["bits"].iloc[0]))
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    # One row per shard, that is per partition of the writing job.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shards_before")))
    placed = (blocks.join(F.broadcast(shards), "shard")
              .withColumn("start", F.col("shards_before") + F.col("shard_start"))
              .drop("shard", "block", "shard_start", "shards_before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                states = np.frombuffer(row["states"], "<u8").reshape(-1, row["lanes"])
                ids = rans.decode(rans.Block(row["n_tokens"], row["lanes"], row["interval"],
                                             np.frombuffer(row["words"], "<u4"), states, np.array(row["offsets"]),
                                             np.array(row["checksums"])), table)
                data, lengths = np.ascontiguousarray(ids, "<u4").tobytes(), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths),
                     pa.array([data[4 * (e - n) : 4 * e] for e, n in zip(ends, lengths)], pa.binary())],
                    schema=_DOCUMENTS)

    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents as token blocks, reads them back and returns each document's place and checksum."""
    path = scratch_path(spark, "token-blocks")
    write_token_blocks(spark.read.parquet(f"{sf_dir}/documents.parquet"), path,
                       tokenizer_path("word_bpe_49k.json"), end_id=1)
    return read_token_blocks(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
