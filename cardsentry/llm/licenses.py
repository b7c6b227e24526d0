"""Licence notices in texts, found through a positional index of rare words.

The index knows where the words of each notice stand in it. Of a text, the rarest words that a notice shares with it are
looked up, and their places are intersected: they must point to one start of the notice. There every key phrase of the
notice is verified word by word.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.license_texts import IDENTIFIERS, PHRASES, REFERENCES, TEXTS
from cardsentry.llm.shared import WORD_BYTES, rarity, raw_text, read_documents

#: Share of a text's rarity weight that has to agree, beside its key phrases.
AGREEMENT = 0.7
#: Rarest words of a whole text, and of a short phrase, whose places are intersected.
TEXT_ANCHORS, PHRASE_ANCHORS = 8, 2
#: Words by which names, years and the like may shift the places in a whole text.
SLACK = 12


def text_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


@dataclass(frozen=True)
class Notice:
    """A licence's wording with the places of its key phrases. In a phrase, all words are key and nothing may shift."""

    label: str
    words: tuple[bytes, ...]
    keys: tuple[range, ...]
    base: bool = False

    @property
    def slack(self) -> int:
        return 0 if len(self.keys[0]) == len(self.words) else SLACK

    def key_words(self) -> set[bytes]:
        return {self.words[i] for key in self.keys for i in key}


def phrase(label: str, text: str, base: bool = False) -> Notice:
    words = tuple(text_words(text.encode()))
    return Notice(label, words, (range(len(words)),), base)


def full_text(label: str, text: str, keys: list[str]) -> Notice:
    words, places = text_words(text.encode()), []
    for key in (text_words(k.encode()) for k in keys):
        at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        places.append(range(at, at + len(key)))
    return Notice(label, tuple(words), tuple(places))


def known_notices() -> list[Notice]:
    found = [phrase(label, text) for label, texts in REFERENCES.items() for text in texts]
    found += [phrase(label, f"SPDX-License-Identifier: {name}") for label, names in IDENTIFIERS.items() for name in names]
    return found + [full_text(*text) for text in TEXTS]


class Index:
    """Notices by their rarest key word, and the places of each notice's words."""

    def __init__(self, notices: list[Notice], idf: dict[bytes, float]):
        self.idf, self.by_key, self.postings = idf, {}, {}
        for notice in notices:
            keys = sorted(notice.key_words(), key=self.rank)
            self.by_key.setdefault(keys[0], []).append((notice, frozenset(keys)))
            places: dict[bytes, list[int]] = {}
            for i, word in enumerate(notice.words):
                places.setdefault(word, []).append(i)
            self.postings[notice] = places
        self.vocabulary = frozenset(word for places in self.postings.values() for word in places)

    def rank(self, word: bytes) -> tuple[float, bytes]:
        return -self.idf[word], word

    def starts(self, notice: Notice, at: dict[bytes, list[int]]) -> Iterator[int]:
        """Where the places of the rarest words that notice and text share agree on a start of the notice."""
        places = self.postings[notice]
        shared = sorted((word for word in places if word in at), key=self.rank)
        if not notice.slack:
            rare = shared[:PHRASE_ANCHORS]
            yield from set.intersection(*({p - i for p in at[word] for i in places[word]} for word in rare))
            return
        rare = shared[:TEXT_ANCHORS]
        needed, held, low, free = (len(rare) + 1) // 2, Counter(), 0, None
        hits = sorted({(p - i, word) for word in rare for p in at[word] for i in places[word]})
        for start, word in hits:
            held[word] += 1
            while hits[low][0] < start - notice.slack:
                held[hits[low][1]] -= 1
                held += Counter()  # drops words that no longer count
                low += 1
            if len(held) >= needed and (free is None or hits[low][0] > free):
                free = start
                yield hits[low][0]

    def agreement(self, notice: Notice, start: int, words: list[bytes], at: dict[bytes, list[int]]) -> float:
        """The share of the notice's rarity weight found from ``start`` on; 0 if a key phrase is missing."""

        def near(word: bytes, i: int) -> Iterator[int]:
            spots = at.get(word, [])
            for k in range(bisect_left(spots, start + i - notice.slack), len(spots)):
                if spots[k] > start + i + 2 * notice.slack:
                    return
                yield spots[k]

        for key in notice.keys:
            wanted = list(notice.words[key.start:key.stop])
            if not any(words[p:p + len(key)] == wanted for p in near(wanted[0], key.start)):
                return 0.0
        if not notice.slack:
            return 1.0
        weights = [self.idf[word] for word in notice.words]
        found = sum(x for i, (word, x) in enumerate(zip(notice.words, weights)) if next(near(word, i), None) is not None)
        return min(1.0, found / sum(weights)) if sum(weights) > 0 else 1.0

    def places(self, words: list[bytes]) -> Iterator[tuple[Notice, int, float]]:
        """Notices in ``words`` with their start and the share of their rarity weight that agrees."""
        held = self.vocabulary.intersection(words)
        likely = [notice for word in held for notice, keys in self.by_key.get(word, ()) if keys <= held]
        if not likely:
            return
        at: dict[bytes, list[int]] = {word: [] for notice in likely for word in notice.words if word in held}
        for i, word in enumerate(words):
            if word in at:
                at[word].append(i)
        for notice in likely:
            for start in self.starts(notice, at):
                share = self.agreement(notice, start, words, at)
                if share >= AGREEMENT:
                    yield notice, start, share


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: list[Notice] | None = None) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_base (places of all phrases), first_word and last_word (their smallest and
    largest start, counted from 0, or null), base_labels, labels (sorted, comma-joined) and score (the best agreement).

    Null and empty texts have no words and no labels. Repeated rows and null ids each give a row; other columns are
    ignored. Of an SPDX line that joins several identifiers, the first gives a label. A task holds the words of one text
    at a time.
    """
    known = [phrase(label, text, base=True) for text, label in (PHRASES if phrases is None else phrases).items()]
    known += known_notices() if notices is None else notices
    index = Index(known, rarity(docs, {w for n in known for w in n.words}, text_words))

    def scan(text: bytes | None) -> tuple:
        words = text_words(text)
        found = list(index.places(words))
        base = [at for notice, at, _ in found if notice.base]
        labels = {notice.label for notice, _, _ in found}
        return (len(words), len(base), min(base, default=None), max(base, default=None),
                ",".join(sorted({notice.label for notice, _, _ in found if notice.base})), ",".join(sorted(labels)),
                max((share for _, _, share in found), default=0.0))

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*(scan(text.as_py()) for text in batch.column(1))) if batch.num_rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], names=["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), raw_text().alias("text")).mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
             "score double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    return scan_licenses(read_documents(spark, data_dir))
