"""Fill-in-the-middle transformation of whole texts.

A text is cut at two places into prefix, middle and suffix and written with the middle last, so that a model learns
to fill gaps. Cuts lie between units, a run of the letters A-Z or one other character, so no word is torn.

The places are found without splitting the text. Its UTF-8 bytes are read as 64-bit words, and the bytes that end a
unit are marked in all eight bytes of a word at once. The marks are counted per word; a search in the running counts
gives the word that holds the n-th end, and the marks of that word the byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_EACH = np.uint64(0x0101010101010101)
_TOP = np.uint64(0x8080808080808080)
_BYTE, _SEVEN = np.uint64(8), np.uint64(56)


def unit_marks(words: np.ndarray) -> np.ndarray:
    """The top bit of every byte that ends a unit; ``words`` are little-endian and followed by a zero byte."""
    low = words & ~_TOP | _EACH * np.uint64(0x20)
    # Adding moves bytes from 'a' on, and bytes beyond 'z', into the top bit; no sum reaches the next byte.
    letter = (low + _EACH * np.uint64(0x80 - ord("a"))) & ~(low + _EACH * np.uint64(0x7F - ord("z"))) & ~words & _TOP
    inner = words & ~(words << np.uint64(1)) & _TOP  # bytes 10xxxxxx continue a character

    def after(marks: np.ndarray) -> np.ndarray:
        """Each byte's mark moved to the byte before it."""
        moved = marks >> _BYTE
        moved[:-1] |= marks[1:] << _SEVEN
        return moved

    return ~(after(inner) | letter & after(letter)) & _TOP


class Units:
    """Where the units of a UTF-8 text end."""

    def __init__(self, data: bytes):
        words = np.frombuffer(data + bytes(8 - len(data) % 8), "<u8")
        self.marks = unit_marks(words)
        self.marks.view(np.uint8)[len(data):] = 0
        self.counts = np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)

    def __len__(self) -> int:
        return int(self.counts[-1])

    def end(self, n: int) -> int:
        """The number of bytes that the first ``n`` units take."""
        if n == 0:
            return 0
        word = int(np.searchsorted(self.counts, n))
        marks = int(self.marks[word])
        for _ in range(n - int(self.counts[word - 1] if word else 0) - 1):
            marks &= marks - 1
        return 8 * word + (marks & -marks).bit_length() // 8


def transform_text(data: bytes, key: str, plain_percent: int = 10, suffix_first_percent: int = 20) -> tuple:
    """(units, form, prefix, middle, output) of a UTF-8 text; ``key`` decides on form and cuts."""
    units = Units(data)
    n = len(units)
    first, second, plain, order = np.frombuffer(hashlib.sha256(key.encode()).digest()[:16], ">u4").tolist()
    signs = [s.encode() for s in (PREFIX, SUFFIX, MIDDLE)]
    if not data or plain % 100 >= 100 - plain_percent or any(s in data for s in signs):
        return n, "plain", None, None, data
    start, end = map(units.end, sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = data[:start], data[start:end], data[end:]
    if order % 100 < suffix_first_percent:
        return n, "spm", prefix, middle, b"".join((signs[1], suffix, signs[0], prefix, signs[2], middle))
    return n, "psm", prefix, middle, b"".join((signs[0], prefix, signs[1], suffix, signs[2], middle))


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """(doc_id, n_units, form, prefix_chars, middle_chars, output), one row per row of ``docs``.

    ``form`` tells the order: ``psm`` and ``spm`` begin with prefix and suffix, and ``plain`` texts stay as they are:
    ``plain_percent`` of all, empty ones and those that hold one of the three signs. Null texts count as empty.
    ``seed`` and ``doc_id`` decide, so reruns agree, and rows that repeat both ``doc_id`` and text get the same output.
    Other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_units", pa.int64()), ("form", pa.string()),
                        ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                n, form, prefix, middle, output = transform_text(
                    data, f"{seed}:{'' if doc_id is None else doc_id}", plain_percent, suffix_first_percent)
                chars = [None if part is None else len(part.decode("utf-8", "replace")) for part in (prefix, middle)]
                rows.append((doc_id, n, form, *chars, output))
            columns = zip(*rows) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string")


def transformed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Form, cuts and checksums of every document's output, and of the text restored from it."""
    done = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return done.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
