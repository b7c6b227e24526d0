"""Benchmark passages in documents, found by an embedding of edit distance and sampled coordinates.

Windows of the length of a benchmark item are embedded by a random walk: at every step the walk copies the word it
stands on and moves on or stays, as a random function of step and word says. Texts that differ by few edits fall back
into step, so their embeddings agree in most coordinates. Items and windows that agree in a few sampled coordinates in
one of many repetitions are compared exactly by edit distance over words.

A window can only match if it still has most of the item's telling words; other windows are not embedded. Items come
in blocks of bounded size, each of which is held against all documents. Characters of scripts without spaces count as
words. Items of very few words must stand in a text without any edit.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.shared import WORD_BYTES, raw_text, read_documents

#: Share of an item's words that must stay unedited, and the fewest words of an item that may be edited.
SIMILARITY, FEWEST = 0.8, 5
#: Items that one pass over the documents looks for, about.
ITEMS = 2_048
#: Sampled coordinates that must agree, and repetitions; together they find nineteen in twenty passages at the limit.
SAMPLED, REPEATS = 3, 32
#: Words of a text handled at once, and windows embedded at once.
BLOCK, WINDOWS = 1 << 16, 1 << 11


#: UTF-8 of Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese characters, which no spaces separate.
UNSPACED = re.compile(rb"\xe0[\xb8-\xbf].|\xe1(?:[\x80\x81\x9e\x9f].|\x82[\x80-\x9f])|\xe3(?:\x80[\x85-\x87]|[\x81-\x83\x87\x90-\xbf].)|[\xe4-\xe9]..|"
                      rb"\xef(?:[\xa4-\xab].|\xbd[\xa6-\xbf]|\xbe[\x80-\x9f])|\xf0[\xa0-\xbf]..", re.DOTALL)
#: UTF-8 of the punctuation that goes with them.
MARKS = re.compile(rb"\xe3\x80[\x80-\x84\x88-\xbf]|\xef\xbc[\x81-\x8f\x9a-\xa0\xbb-\xbf]|\xef\xbd[\x80\x9b-\xa5]")
#: Line breaks and what ends a sentence, also in UTF-8 of Chinese and Japanese.
SENTENCE_ENDS = re.compile(rb"[\n\r.!?]|\xe3\x80\x82|\xef\xbc[\x81\x9f]")


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text in lower case, and each character of scripts without spaces."""
    text = (text or b"").translate(WORD_BYTES)
    if not text.isascii():
        text = UNSPACED.sub(rb" \g<0> ", MARKS.sub(b" ", text))
    return text.split()


def edits_allowed(length: int) -> int:
    return int(length * (1 - SIMILARITY) + 1e-9)


def scrambled(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def signatures(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each row of ``windows`` (word numbers, 0 beyond its length) and repetition, a number that tells its length and
    the sampled coordinates of its embedding."""
    n, repeats = len(windows), np.arange(1, REPEATS + 1, dtype=np.uint64)[:, None]
    # The same shares of the walk are sampled for all lengths; most of the walk is over after two steps a word.
    draws = scrambled(repeats * np.uint64(1_000_003) + np.arange(SAMPLED, dtype=np.uint64))
    sampled = ((draws >> np.uint64(11)).astype(float)[:, :, None] / 2.0 ** 53 * (1.8 * lengths)).astype(np.int64)
    padded = np.hstack([windows, np.zeros((n, 1), windows.dtype)]).astype(np.uint32)
    at, row = np.zeros((REPEATS, n), np.int64), np.arange(n)
    walk = np.empty((int(sampled.max(initial=-1)) + 1, REPEATS, n), np.uint32)
    for step in range(len(walk)):
        walk[step] = padded[row, at]
        turn = scrambled(repeats * np.uint64(65_537) + np.uint64(step)).astype(np.uint32)
        moves = (walk[step] ^ turn) * np.uint32(0x9E3779B1)
        moves = (moves ^ (moves >> np.uint32(15))) * np.uint32(0x85EBCA77)
        at += moves >> np.uint32(31)
        np.minimum(at, lengths, out=at)
    found = scrambled(lengths.astype(np.uint64) + repeats * np.uint64(1 << 20))
    for k in range(SAMPLED):
        found = scrambled(found + walk[sampled[:, k], np.arange(REPEATS)[:, None], row])
    return found


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The fewest word edits between ``item`` and any part of ``text``, and where that part ends."""
    row, order = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    for i, word in enumerate(item, 1):
        new = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (text != word)))
        row = np.minimum.accumulate(new - order) + order
    return int(row.min()), int(row.argmin())


class Items:
    """A block of benchmark items with what finds them: word numbers, telling words and signatures."""

    def __init__(self, rows: list[tuple[int, bytes]]):
        rows = sorted(((item, words) for item, words in ((i, words_of(t)) for i, t in rows) if words),
                      key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        short, rows = [r for r in rows if len(r[1]) < FEWEST], [r for r in rows if len(r[1]) >= FEWEST]
        self.ids, self.sizes = [item for item, _ in rows + short], [len(words) for _, words in rows + short]
        #: Items that must match exactly, by their first word.
        self.short: dict[bytes, list[tuple[int, list[bytes]]]] = {}
        for k, (_, words) in enumerate(short, len(rows)):
            self.short.setdefault(words[0], []).append((k, words))
        self.words = []
        if not rows:
            return
        shared = Counter(w for _, words in rows for w in set(words))
        self.numbers = {w: i for i, w in enumerate(sorted(shared), 1)}
        self.words = [np.array([self.numbers[w] for w in words]) for _, words in rows]
        sizes = np.array([len(w) for w in self.words])
        #: Items of one length share a class; a passage of a class lies within ``widths`` words.
        self.lengths, of_item = np.unique(sizes, return_inverse=True)
        self.widths = self.lengths + [edits_allowed(n) for n in self.lengths]
        #: Words in few items tell. A class needs at least ``least`` of its own within a passage.
        telling = np.array([False] + [shared[w] <= max(2, len(rows) // 50) for w in self.numbers])
        own = [w[telling[w]] for w in self.words]
        self.least = np.full(len(self.lengths), 1 << 30)
        np.minimum.at(self.least, of_item, [len(o) - edits_allowed(n) for o, n in zip(own, sizes.tolist())])
        pairs = np.unique(np.concatenate(own) * len(self.lengths) + np.repeat(of_item, [len(o) for o in own]))
        self.classes = pairs % len(self.lengths)
        self.first = np.searchsorted(pairs // len(self.lengths), np.arange(len(self.numbers) + 2))
        table = np.zeros((len(rows), int(sizes.max())), np.int64)
        for i, words in enumerate(self.words):
            table[i, :len(words)] = words
        found = signatures(table, sizes).ravel()
        order = np.argsort(found, kind="stable")
        self.signatures, self.owners = found[order], np.tile(np.arange(len(rows)), REPEATS)[order]

    def windows(self, numbers: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and classes of the windows that have enough telling words. Texts lie at ``begin`` to ``end``."""
        at = np.flatnonzero(self.first[numbers + 1] > self.first[numbers])
        first = self.first[numbers[at]]
        count = self.first[numbers[at] + 1] - first
        which = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        at, kind = np.repeat(at, count), self.classes[which]
        order = np.lexsort((at, kind))
        at, kind = at[order], kind[order]
        last = np.arange(len(at)) + np.maximum(self.least[kind], 1) - 1
        near = np.flatnonzero(last < len(at))
        near = near[(kind[last[near]] == kind[near]) & (at[last[near]] - at[near] < self.widths[kind[near]])]
        high, kind = at[near], kind[near]
        low = np.maximum(at[last[near]] - self.widths[kind] + 1, begin[np.searchsorted(begin, high, "right") - 1])
        again = np.flatnonzero(kind[1:] == kind[:-1]) + 1
        low[again] = np.maximum(low[again], high[again - 1] + 1)
        for k in np.flatnonzero(self.least <= 0):  # items that may lose all their telling words can be anywhere
            keep = kind != k
            low, high, kind = (np.append(x[keep], y) for x, y in ((low, begin), (high, end - 1), (kind, np.full(len(begin), k))))
        count = np.maximum(high - low + 1, 0)
        return np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count), np.repeat(kind, count)

    def candidates(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a window and an item that agree in the sampled coordinates of a repetition."""
        found = signatures(windows, lengths).ravel()
        first = np.searchsorted(self.signatures, found, "left")
        count = np.searchsorted(self.signatures, found, "right") - first
        hit = np.flatnonzero(count)
        at = np.arange(count.sum()) + np.repeat(first[hit] - np.cumsum(count[hit]) + count[hit], count[hit])
        pairs = np.unique(np.repeat(hit % len(windows), count[hit]) * len(self.ids) + self.owners[at])
        return pairs // len(self.ids), pairs % len(self.ids)

    def search(self, texts: list[bytes | None]) -> list[tuple[int, int, int, int]]:
        """(text, item, edits, first word) of the best match of every text and item."""
        best: dict[tuple[int, int], tuple[int, int]] = {}
        overlap = 2 * int(self.widths[-1]) if self.words else 0
        held, size = [], 0
        for i, text in enumerate(texts):
            words = words_of(text)
            if not self.short.keys().isdisjoint(words):
                for at, word in enumerate(words):
                    for k, item in self.short.get(word, ()):
                        if words[at:at + len(item)] == item:
                            best.setdefault((i, k), (0, at))
            if not self.words:
                continue
            for base in range(0, len(words), BLOCK):
                part = words[base:base + BLOCK + overlap]
                held.append((i, base, np.fromiter(map(self.numbers.get, part, repeat(0)), np.int64, len(part))))
                size += len(part)
                if size >= BLOCK:
                    self._compare(held, best)
                    held, size = [], 0
        if held:
            self._compare(held, best)
        return [(text, item, edits, first) for (text, item), (edits, first) in sorted(best.items())]

    def _compare(self, parts: list[tuple[int, int, np.ndarray]], best: dict) -> None:
        """Find the items in ``parts`` (text, its word that the part starts with, word numbers) and keep the best matches."""
        widest = int(self.lengths[-1])
        gap = np.zeros(2 * widest, np.int64)
        numbers = np.concatenate([x for _, _, part in parts for x in (part, gap)])
        sizes = np.array([len(part) for _, _, part in parts])
        begin = np.cumsum(sizes + len(gap)) - sizes - len(gap)
        starts, kinds = self.windows(numbers, begin, begin + sizes)
        order = np.argsort(starts, kind="stable")
        starts, kinds = starts[order], kinds[order]
        compared: dict[tuple[int, int], int] = {}
        for a in range(0, len(starts), WINDOWS):
            start, length = starts[a:a + WINDOWS], self.lengths[kinds[a:a + WINDOWS]]
            table = numbers[start[:, None] + np.arange(widest)] * (np.arange(widest) < length[:, None])
            for window, item in zip(*(x.tolist() for x in self.candidates(table, length))):
                at, words = int(start[window]), self.words[item]
                k, slack = int(np.searchsorted(begin, at, "right")) - 1, edits_allowed(len(words))
                if at <= compared.get((k, item), -1):
                    continue  # the part compared last holds this window too
                compared[k, item] = at + slack
                low = max(int(begin[k]), at - slack)
                edits, end = edit_distance(words, numbers[low:min(at + len(words) + 2 * slack, int(begin[k] + sizes[k]))])
                text, base, _ = parts[k]
                if edits <= slack and edits < best.get((text, item), (slack + 1,))[0]:
                    best[text, item] = edits, max(0, base + low - int(begin[k]) + end - len(words))


def item_blocks(benchmark: DataFrame) -> Iterator:
    """The items of ``benchmark`` as broadcast blocks of about ``ITEMS``."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), raw_text().alias("text"))
    blocks = max(1, -(-items.count() // ITEMS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(Items([(r.item_id, bytes(r.text)) for r in rows]))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, edits (over words), similarity and first_word (about where the passage starts) for each row of
    ``docs`` and item of ``benchmark`` whose words the text has with at most a fifth of them edited.

    Items of fewer than ``FEWEST`` words match without edits only. Null and empty texts and items match nothing; items without
    an id match under a null one. Repeated rows are searched each; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), raw_text().alias("text"))
    schema = "doc_id long, item_id long, edits long, similarity double, first_word long"

    def one_pass(shared) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for batch in batches:
                found = known.search(batch.column(1).to_pylist()) if known.ids else []
                ids = batch.column(0).to_pylist()
                columns = ([ids[t] for t, _, _, _ in found], [known.ids[i] for _, i, _, _ in found], [e for _, _, e, _ in found],
                           [1 - e / known.sizes[i] for _, i, e, _ in found], [w for _, _, _, w in found])
                types = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 names=["doc_id", "item_id", "edits", "similarity", "first_word"])

        return texts.mapInArrow(run, schema)

    return reduce(DataFrame.union, map(one_pass, item_blocks(benchmark)))


def stands_alone(text: bytes, words: list[bytes]) -> bool:
    """Whether a line or sentence of ``text`` has just these words."""
    return any(words_of(part) == words for part in SENTENCE_ENDS.split(text))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a benchmark passage, with all their columns.

    An item of one word, such as "Yes", only counts where it is a whole line or sentence; inside others it is plain language. Null and empty texts stay, and an empty benchmark drops nothing.
    """

    def without(docs: DataFrame, shared) -> DataFrame:
        @F.pandas_udf("boolean")
        def clean(text: pd.Series) -> pd.Series:
            known, texts = shared.value, text.tolist()
            single = {k: words for items in known.short.values() for k, words in items if len(words) == 1}
            hit = {t for t, k, _, _ in known.search(texts) if k not in single or stands_alone(texts[t], single[k])} if known.ids else ()
            return pd.Series([i not in hit for i in range(len(text))], dtype=bool)

        return docs.where(clean(raw_text()))

    return reduce(without, item_blocks(benchmark), docs)


def document_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_passages(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
