"""Removal of byte strings that occur more than once in a corpus, found by bucket-pointer refinement.

Every start of a 200-byte string is a suffix. Suffixes first fall into buckets by a 32-byte string that each of them
contains: the one with the smallest identifier. Neighbouring suffixes that share it travel as one segment. Buckets
with one segment are settled, and so are segments that are equal as a whole. For the rest, segments of a bucket meet
in one task, which ranks their suffixes by 8 bytes and refines the ranks by sorting on the rank at a later offset; each
round reuses the ranks of the one before, so 200 bytes take a few sorts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.shared import raw_text, read_documents, settle

#: Length in bytes of the strings that may not repeat, of those that name buckets, and of the first ranks.
LENGTH, ANCHOR, FIRST = 200, 32, 8
#: Suffixes handled at once; bounds the memory of a very long text.
BLOCK = 1 << 22
#: Bytes of segments that are ranked together, about.
RANKED = 3 << 20
#: A bucket with more different segments than this is not brought together: its suffixes are counted by identifier instead.
CROWD = 50_000


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Identifiers of joined strings from those of their parts."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def first_bytes(text: bytes) -> np.ndarray:
    """The eight bytes at each offset as one number."""
    data = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.as_strided(data, (len(data) - FIRST + 1, FIRST), (1, 1)).copy().view(np.uint64).ravel()


def identifiers(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the ``ANCHOR`` bytes and of the ``LENGTH`` bytes at each offset."""
    name, size, anchor = first_bytes(text), FIRST, None
    while size * 2 <= LENGTH:
        anchor = name if size == ANCHOR else anchor
        name = mixed(name[:-size], name[size:])
        size *= 2
    rest = LENGTH - size
    return anchor, mixed(name[:len(name) - rest], name[rest:])


def segments(text: bytes) -> tuple[np.ndarray, ...]:
    """For each segment of suffixes: its bucket, an identifier of all its bytes, its first suffix and their number."""
    anchor, name = identifiers(text)
    width, low, size = LENGTH - ANCHOR + 1, anchor, 1
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:len(low) - (width - size)], low[width - size:])
    new = np.ones(len(low), bool)
    new[1:] = (low[1:] != low[:-1]) | (anchor[:len(low) - 1] == low[:-1])
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(low)) - 1
    return low[start], mixed(mixed(name[start], name[end]), (end - start).astype(np.uint64)), start, end - start + 1


def repeated(pieces: list[bytes]) -> list[np.ndarray]:
    """For each piece, which of its suffixes of ``LENGTH`` or more bytes start like another suffix of any piece."""
    sizes = np.array([len(p) for p in pieces])
    rank = np.unique(first_bytes(b"".join(pieces) + bytes(2 * LENGTH)), return_inverse=True)[1]
    size = FIRST
    while size * 2 <= LENGTH:
        rank = np.unique(rank[:-size] * len(rank) + rank[size:], return_inverse=True)[1]
        size *= 2
    windows = sizes - LENGTH + 1
    offsets = np.cumsum(windows) - windows
    at = np.arange(windows.sum()) + np.repeat(np.cumsum(sizes) - sizes - offsets, windows)
    _, group, count = np.unique(rank[at] * len(rank) + rank[at + LENGTH - size], return_inverse=True, return_counts=True)
    return np.split(count[group] > 1, offsets[1:])


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First positions and lengths of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2] - edges[::2]


def place(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A range of at most 256 suffixes as one number."""
    return start.astype(np.int64) * 256 + count - 1


def row_key() -> Column:
    """Identifies a row by its id and text, so that repeated and null ids do no harm."""
    return F.xxhash64("doc_id", "text").alias("key")


def batch_of(schema: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=schema.split())


def cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments of all texts. Equal segments of a batch make one row, so copies and repeated lines travel as one."""
    for batch in batches:
        found = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or b""
            for b in range(0, len(text) - LENGTH + 1, BLOCK):
                bucket, whole, start, count = segments(text[b:b + BLOCK + LENGTH - 1])
                found.append((bucket.view(np.int64), whole.view(np.int64), np.full(len(start), key), place(start + b, count)))
        if found:
            bucket, whole, key, at = map(np.concatenate, zip(*found))
            order = np.lexsort((whole, bucket))
            bucket, whole = bucket[order], whole[order]
            first = np.flatnonzero(np.append(True, (bucket[1:] != bucket[:-1]) | (whole[1:] != whole[:-1])))
            edges = np.append(first, len(order))
            refs = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((edges * 16).astype(np.int32)),
                                                                   pa.py_buffer(np.column_stack((key, at))[order])])
            yield batch_of("bucket whole copies refs", bucket[first], whole[first], np.diff(edges), refs)


def unpack(refs: bytes) -> np.ndarray:
    """Rows of key and place."""
    return np.frombuffer(refs, np.int64).reshape(-1, 2)


def all_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        refs = unpack(b"".join(batch.column(0).to_pylist()))
        yield batch_of("key place", refs[:, 0], refs[:, 1])


def first_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        refs = unpack(b"".join(r[:16] for r in batch.column(0).to_pylist()))
        yield batch_of("key place bucket alone different", refs[:, 0], refs[:, 1], *batch.columns[1:])


def rank_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one bucket follow each other; buckets are ranked together up to ``RANKED`` bytes."""
    held: list[tuple] = []
    size = 0

    def ranked(rows: list[tuple]) -> pa.RecordBatch:
        keys, places = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for (_, key, at, alone, _), flags in zip(rows, repeated([r[4] for r in rows])):
            if alone:
                start, count = runs(flags)
                keys.append(np.full(len(start), key))
                places.append(place(start + (at >> 8), count))
        return batch_of("key place", np.concatenate(keys), np.concatenate(places))

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size > RANKED and held[-1][0] != row[0]:
                yield ranked(held)
                held, size = [], 0
            held.append(row)
            size += len(row[4])
    if held:
        yield ranked(held)


def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed segments."""
    for batch in batches:
        rows = [(s["bucket"], key, s["place"], s["alone"], text[s["place"] >> 8:(s["place"] >> 8) + (s["place"] & 255) + LENGTH])
                for key, text, listed in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "listed"))) for s in listed]
        if rows:
            yield batch_of("bucket key place alone piece", *map(list, zip(*rows)))


def name_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each suffix of a segment: bucket, identifier of its ``LENGTH`` bytes, and where it is."""
    for batch in batches:
        for bucket, key, at, alone, piece in zip(*(c.to_pylist() for c in batch.columns)):
            name = identifiers(piece)[1].view(np.int64)
            yield batch_of("bucket name key place alone", np.full(len(name), bucket), name, np.full(len(name), key),
                           place(np.arange(len(name)) + (at >> 8), np.ones(len(name), np.int64)), np.full(len(name), alone))


def keyed(docs: DataFrame) -> DataFrame:
    """key, doc_id and text. Both joins of texts read all three columns, so Spark shuffles the texts once for both."""
    return docs.select(row_key(), F.col("doc_id").cast("long").alias("doc_id"), raw_text().alias("text"))


def repeated_places(docs: DataFrame) -> DataFrame:
    """``key`` (see ``row_key``) and ``places`` for each row of ``docs`` with suffixes that occur elsewhere too."""
    texts = keyed(docs)
    cut = texts.select("key", "text").mapInArrow(cut_segments, "bucket long, whole long, copies long, refs binary").repartition("bucket")
    bucket, whole = Window.partitionBy("bucket"), Window.partitionBy("bucket", "whole")
    found = settle(
        cut.select("*", F.sum("copies").over(whole).alias("all_copies"), F.row_number().over(whole.orderBy("refs")).alias("nth"),
                   F.sum("copies").over(bucket).alias("n")).where("n > 1")
        .select("*", F.count(F.when(F.col("nth") == 1, 1)).over(bucket).alias("different"))
        .select("refs", "different", (F.col("all_copies") == 1).alias("alone"),
                F.when((F.col("nth") == 1) & (F.col("different") > 1), F.col("bucket")).alias("bucket")), "segments")
    listed = found.where("bucket is not null").select("refs", "bucket", "alone", "different").mapInArrow(
        first_places, "key long, place long, bucket long, alone boolean, different long").groupBy("key").agg(
        F.collect_list(F.struct("bucket", "place", "alone", "different")).alias("listed"))
    schema = "bucket long, key long, place long, alone boolean, piece binary"

    def pieces(crowded: bool) -> DataFrame:
        wanted = listed.withColumn("listed", F.filter("listed", lambda s: (s["different"] > CROWD) == F.lit(crowded))).where("size(listed) > 0")
        return texts.join(wanted, "key").select("key", "doc_id", "text", "listed").mapInArrow(pieces_of, schema)

    ranked = pieces(False).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(rank_segments, "key long, place long")
    parts = found.where("not alone").select("refs").mapInArrow(all_places, "key long, place long").union(ranked)
    if found.where(F.col("different") > CROWD).limit(1).count():
        named = settle(pieces(True).mapInArrow(name_suffixes, "bucket long, name long, key long, place long, alone boolean"), "suffixes")
        twice = settle(named.groupBy("bucket", "name").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "twice")
        parts = parts.union(named.where("alone").join(twice, ["bucket", "name"]).select("key", "place"))
    return parts.groupBy("key").agg(F.collect_list("place").alias("places"))


def kept(text: bytes, places: list[int] | None) -> tuple[bytes, int, int]:
    """The bytes that stay, how many go, and in how many spans."""
    if not places:
        return text, 0, 0
    at = np.array(places, np.int64)
    edge = np.zeros(len(text) + 1, np.int64)
    np.add.at(edge, at >> 8, 1)
    np.add.at(edge, (at >> 8) + (at & 255) + LENGTH, -1)
    gone = np.cumsum(edge[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), len(runs(gone)[0])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with ``text`` cut to what occurs once, and n_chars, if there, set to its length.

    A letter of which a byte goes, goes. Null texts stay null; rows whose whole text repeats keep an empty text.
    """
    places = settle(repeated_places(docs), "places").withColumnRenamed("key", "repeated_key")

    @F.pandas_udf("string")
    def cut(text: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else t if p is None else kept(t.encode(), p.tolist())[0].decode("utf-8", "ignore")
                          for t, p in zip(text, places)])

    joined = docs.join(places, F.xxhash64(docs["doc_id"], docs["text"]) == places["repeated_key"], "left")
    done = joined.select(*[cut(docs["text"], places["places"]).alias("text") if c == "text" else docs[c] for c in docs.columns])
    return done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else done


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept_sha256.

    A byte goes if a string of ``LENGTH`` bytes that covers it starts anywhere else too; strings never cross rows, and
    repeated rows count as elsewhere. Null texts are empty. Strings are compared by identifiers of 128 bits. Each row
    gives one row, with null ids too; columns other than doc_id and text are ignored.
    """
    places = repeated_places(docs)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, gone, spans, digests = [], [], [], []
            for text, at in zip(batch.column(1), batch.column(2)):
                text = text.as_py() or b""
                left, n, k = kept(text, at.as_py())
                sizes.append(len(text))
                gone.append(n)
                spans.append(k)
                digests.append(hashlib.sha256(left).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, gone, spans)), pa.array(digests, pa.string())],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return keyed(docs).join(places, "key", "left").select("doc_id", "text", "places").mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of all documents without strings of 200 bytes that occur more than once."""
    return repeated_bytes(read_documents(spark, data_dir))
