"""Small helpers that the text operators share."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.session import work_dir

#: Documents are handed to numpy in pieces of about this many bytes, so that a task's memory stays bounded.
CHUNK_BYTES = 4 << 20

#: ASCII letters in lower case, digits and the bytes of other characters stay; the rest separates words.
WORD_BYTES = bytes(b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def fold(modulus: int, doc_id: str = "doc_id") -> Column:
    """The CRC-32 of an id's decimal text, modulo ``modulus``; null ids belong to fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus, F.lit(0))


def raw_text(column: str = "text") -> Column:
    """A text's UTF-8 bytes; Python workers then get bytes without decoding them."""
    return F.col(column).cast("binary")


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and return the stored table.

    Later steps read the files, so a lost executor costs no recomputation of what led to them.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/text/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def chunks(texts: list, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about ``limit`` bytes each; one longer text makes a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if i > start and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def rarity(docs: DataFrame, vocabulary: set[bytes], split: Callable[[bytes | None], list[bytes]]) -> dict[bytes, float]:
    """The inverse document frequency of each word of a bounded ``vocabulary`` over all of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, counts = 0, dict.fromkeys(vocabulary, 0)
        for batch in batches:
            n += batch.num_rows
            for text in batch.column(0):
                for word in vocabulary.intersection(split(text.as_py())):
                    counts[word] += 1
        counts = {word: k for word, k in counts.items() if k}
        yield pa.RecordBatch.from_arrays([pa.array([b"", *counts], pa.binary()), pa.array([n, *counts.values()], pa.int64())],
                                         names=["word", "n"])

    found = docs.select(raw_text().alias("text")).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n"))
    counts = {bytes(w): n for w, n in found.collect()}
    n = counts.pop(b"", 0)
    return {w: math.log((n + 1) / (counts.get(w, 0) + 0.5)) for w in vocabulary}
