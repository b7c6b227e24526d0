"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over all word stems of the examples; a stem weighs more the better it tells toxic from clean
ones. The examples lie in an index that is cut into blocks. Common stems have a dense table with the largest weight of
each block, so blocks that cannot hold a nearer example are skipped; rare stems have postings. Votes of the nearest
examples count by cosine and are calibrated on the examples.
"""

from __future__ import annotations

import hashlib
import zlib
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.shared import WORD_BYTES, fold, raw_text, read_documents, settle

#: Labelled examples of each class that the classifier is fitted on, at most.
EXAMPLES = 4_096
#: The most common stems, which have a dense table; all others have postings.
COMMON = 2_048
#: A word's stems are its first so many bytes.
STEM_BYTES = (4, 5, 6, 7, 8)
#: Different example vectors that vote, example vectors in a block, and texts compared at once.
NEIGHBOURS, BLOCK, TEXTS = 15, 128, 128
#: Stems given as evidence.
EVIDENCE = 16


def stems(text: bytes | None) -> list[bytes]:
    """The stems of a text's different words; a word shorter than all of them is its own stem."""
    words = set((text or b"").translate(WORD_BYTES).split())
    return [w[:n] for n in STEM_BYTES for w in words if len(w) >= n or n == STEM_BYTES[0]]


class StemNumbers(dict):
    """The numbers of each word's known stems, as bytes; words are looked up once and then remembered."""

    REMEMBERED = 300_000

    def __init__(self, place: dict[bytes, int]):
        super().__init__()
        self.place = place

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > self.REMEMBERED:
            self.clear()
        found = [self.place[s] for s in stems(word) if s in self.place]
        self[word] = held = array("i", found).tobytes()
        return held

    def counts(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of a text's known stems in rising order, and how many of its words have each."""
        words = set((text or b"").translate(WORD_BYTES).split())
        return np.unique(np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32), return_counts=True)


def choose_examples(labels: DataFrame) -> DataFrame:
    """Up to ``EXAMPLES`` rows of each class by id hash; of repeated ids the highest label counts."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").alias("example_id")).agg(
        F.max("toxic").alias("label"))
    parts = [known.where(F.col("label") == c).orderBy(F.xxhash64("example_id"), "example_id").limit(EXAMPLES) for c in (0, 1)]
    return settle(parts[0].union(parts[1]), "toxicity-examples")


def telling(n: np.ndarray, n1: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """How much stems say about the label: the squared standard deviations between their shares among toxic and clean
    examples. ``n`` and ``n1`` count the examples and the toxic examples that have a stem. No stem gets zero."""
    share = n / (toxic + clean)
    apart = (n1 / toxic - (n - n1) / clean) / np.sqrt(np.maximum(share * (1.0001 - share), 1e-12) * (1 / toxic + 1 / clean))
    return (0.1 + np.abs(apart)) ** 2


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``count`` of them, one range after the other."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


class Examples:
    """Labelled texts as numbered stems: text i has the stems ``at[first[i]:first[i + 1]]`` as often as ``n`` says."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, first: np.ndarray, at: np.ndarray, n: np.ndarray):
        self.ids, self.labels, self.first, self.at, self.n = ids, labels, first, at, n

    def counts(self, i: int) -> np.ndarray:
        part = slice(self.first[i], self.first[i + 1])
        return np.column_stack([self.at[part], self.n[part]])


class Neighbours:
    """A block-max index over distinct example vectors with the votes of the examples that share them."""

    def __init__(self, known: list[bytes], worth: np.ndarray, examples: Examples, rows: Iterable[int], toxic: float, clean: float):
        """Index the texts ``rows`` of ``examples``. ``worth`` is the weight of each known stem; ``toxic`` and ``clean`` tell what
        one example of each class stands for."""
        votes: dict[bytes, list] = {}
        for i in rows:
            counts = examples.counts(i)
            key = hashlib.blake2b(counts.astype(np.int32).tobytes(), digest_size=16).digest() if len(counts) else b""
            vote = votes.setdefault(key, [0.0, 0.0, examples.ids[i], i])
            vote[examples.labels[i]] += toxic if examples.labels[i] else clean
            vote[2] = min(vote[2], examples.ids[i])
        none = votes.pop(b"", [clean, 0.0, None])
        #: The score of a text without any known stem.
        self.otherwise = (none[1] + 0.5 * toxic * bool(none[1])) / (none[0] + none[1] + toxic)
        held = list(votes.values())
        seen = np.zeros(len(known), np.int64)
        for vote in held:
            seen[examples.counts(vote[3])[:, 0]] += 1
        order = np.argsort(-seen, kind="stable")
        self.rank = np.argsort(order)
        self.names = [known[i] for i in order.tolist()]
        self.at = {name: k for k, name in enumerate(self.names)}
        self.worth = worth[order]
        seen = seen[order]
        # Examples with the same strongest stem lie side by side, which keeps the bounds of blocks low.
        strongest = [at[weight.argmax()] for at, weight in (self.numbered(examples.counts(v[3])) for v in held)]
        held = [held[i] for i in np.lexsort(([v[2] for v in held], strongest))] if held else []
        self.votes = np.array([v[:2] for v in held]).reshape(-1, 2)
        self.examples = np.array([v[2] for v in held], np.int64)
        blocks, common = max(1, -(-len(held) // BLOCK)), min(COMMON, len(known))
        self.weights = np.zeros((common, blocks * BLOCK), np.float32)
        self.first = np.append(0, np.cumsum(seen[common:]))
        self.column, self.value = np.empty(self.first[-1], np.int32), np.empty(self.first[-1], np.float32)
        free = self.first[:-1].copy()
        for i, vote in enumerate(held):
            at, weight = self.numbered(examples.counts(vote[3]))
            rare = at >= common
            self.weights[at[~rare], i] = weight[~rare]
            stem = at[rare] - common
            self.column[free[stem]], self.value[free[stem]] = i, weight[rare]
            free[stem] += 1
        self.highest = self.weights.reshape(common, blocks, BLOCK).max(2)
        self.slope, self.shift = 1.0, 0.0

    @cached_property
    def numbers(self) -> StemNumbers:
        """Made in each Python worker when first used."""
        return StemNumbers(self.at)

    def numbered(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The vector of a text of ``Examples``."""
        return self.vector(np.column_stack([self.rank[counts[:, 0]], counts[:, 1]]))

    def vector(self, counts) -> tuple[np.ndarray, np.ndarray]:
        """Stem numbers and weights of (stem number, count) pairs."""
        at, n = np.asarray(counts, np.int64).T
        weight = (1 + np.log(n)) * self.worth[at]
        return at, weight / np.sqrt(weight @ weight)

    def nearest(self, at: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The columns with the highest cosines, exactly, and the cosines; ties go to the smaller column."""
        return self.nearest_of([(at, weight)])[0]

    def nearest_of(self, vectors: list) -> list[tuple[np.ndarray, np.ndarray]]:
        """``nearest`` for each of ``vectors``."""
        n, (common, columns) = len(vectors), self.weights.shape
        dense, cosine = np.zeros((n, common), np.float32), np.zeros((n, columns), np.float32)
        for i, (at, weight) in enumerate(vectors):
            rare = at >= common
            dense[i, at[~rare]] = weight[~rare]
            first, last = self.first[at[rare] - common], self.first[at[rare] - common + 1]
            postings = ranges(first, last - first)
            cosine[i] = np.bincount(self.column[postings], self.value[postings] * np.repeat(weight[rare], last - first), columns)
        bounds = dense @ self.highest + cosine.reshape(n, -1, BLOCK).max(2)
        top, compared = np.zeros((n, NEIGHBOURS), np.float32), np.zeros(bounds.shape, bool)
        for block in np.argsort(-bounds.max(0), kind="stable"):
            near = np.flatnonzero(bounds[:, block] > np.maximum(top.min(1) - 1e-5, 0))
            if len(near):
                part = slice(block * BLOCK, (block + 1) * BLOCK)
                found = dense[near] @ self.weights[:, part] + cosine[near, part]
                cosine[near, part], compared[near, block] = found, True
                top[near] = np.partition(np.hstack([top[near], found]), BLOCK, axis=1)[:, BLOCK:]
        out = []
        for row, least, done in zip(cosine, top.min(1), np.repeat(compared, BLOCK, axis=1)):
            best = np.flatnonzero(done & (row > 0) & (row >= least - 1e-5))
            close = np.round(row[best].astype(float), 6)
            order = np.lexsort((best, -close))[:NEIGHBOURS]
            out.append((best[order], close[order]))
        return out

    def vote(self, best: np.ndarray, cosine: np.ndarray) -> float:
        """The log odds of toxic among the votes, each weighted by its cosine cubed."""
        clean, toxic = (cosine ** 3) @ self.votes[best]
        return float(np.log((toxic + 0.5) / (clean + 0.5)))

    def calibration(self, examples: Examples, rows: list[int], toxic: float, clean: float) -> tuple[float, float]:
        """The slope and shift that turn votes into log odds, fitted on texts that are not in the index."""
        odds, slope, shift = [], 1.0, 0.0
        rows = [i for i in rows if len(examples.counts(i))]
        for i in range(0, len(rows), TEXTS):
            found = self.nearest_of([self.numbered(examples.counts(k)) for k in rows[i:i + TEXTS]])
            odds += [self.vote(best, cosine) if len(best) else 0.0 for best, cosine in found]
        if not odds:
            return slope, shift
        x, y = np.array(odds), examples.labels[rows].astype(float)
        n = np.where(y == 1, toxic, clean)
        ridge = 0.01 * n.sum()
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(slope * x + shift, -30, 30)))
            h = n * p * (1 - p)
            step = np.linalg.solve([[h @ (x * x) + ridge, h @ x], [h @ x, h.sum() + 1e-3 * n.sum()]],
                                   [(n * (p - y)) @ x + ridge * (slope - 1), (n * (p - y)).sum() + 1e-3 * n.sum() * shift])
            slope, shift = max(0.05, slope - step[0]), shift - step[1]
        return float(slope), float(shift)

    def scores(self, texts: Iterable[bytes | None]) -> Iterator[tuple[float, list[int], str]]:
        """The score of each text, the ids of the examples nearest to it and the known stems that weigh most in it."""
        texts, numbers = iter(texts), self.numbers
        while part := list(islice(texts, TEXTS)):
            counts = [numbers.counts(t) for t in part]
            some = [i for i, (at, _) in enumerate(counts) if len(at)]
            vectors = [self.vector(np.column_stack(counts[i])) for i in some]
            found = dict(zip(some, zip(vectors, self.nearest_of(vectors)))) if some else {}
            for i in range(len(part)):
                (at, weight), (best, cosine) = found.get(i, ((None, None), ((), ())))
                if not len(best):
                    yield self.otherwise, [], ""
                    continue
                odds = np.clip(self.slope * self.vote(best, cosine) + self.shift, -30, 30)
                why = sorted(self.names[k] for k in at[np.argsort(-weight, kind="stable")[:EVIDENCE]])
                yield float(1 / (1 + np.exp(-odds))), self.examples[best[:3]].tolist(), b" ".join(why).decode("utf-8", "ignore")


def fit_neighbours(docs: DataFrame, labels: DataFrame) -> Neighbours | None:
    """Fit on the labelled rows of ``docs``; None if a class has no example.

    Stems are counted in Spark, so the driver holds each stem once and the examples as numbers. The calibration is fitted on one
    half of the examples with an index and stem weights of the other half: weights that know a text's label would flatter it.
    """
    spark, chosen = docs.sparkSession, F.broadcast(choose_examples(labels))  # at most twice EXAMPLES rows of two numbers

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [Counter(stems(t.as_py())) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([list(c) for c in counted], pa.list_(pa.binary())),
                 pa.array([list(c.values()) for c in counted], pa.list_(pa.int32()))], names=["doc_id", "label", "stems", "n"])

    texts = settle(docs.join(chosen, docs["doc_id"] == chosen["example_id"])
                   .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label"), raw_text().alias("text"))
                   .mapInArrow(count, "doc_id long, label int, stems array<binary>, n array<int>"), "toxicity-stems")
    half = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0).cast("int").alias("half")
    size = {(r.half, r.label): r["count"] for r in texts.groupBy(half, "label").count().collect()}
    toxic, clean = (size.get((0, c), 0) + size.get((1, c), 0) for c in (1, 0))
    if not toxic or not clean:
        return None
    words = texts.select("label", half, F.explode("stems").alias("stem")).groupBy("stem").agg(
        F.count("*").alias("n"), F.sum("label").alias("toxic"), F.sum("half").alias("half"), F.sum(F.col("half") * F.col("label")).alias("half_toxic"))
    table = words.toArrow().sort_by("stem")
    shared = spark.sparkContext.broadcast(table["stem"].combine_chunks())

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many texts have each known stem; number -1 counts all texts."""
        numbers = StemNumbers({s: i for i, s in enumerate(shared.value.to_pylist())})
        seen, n = np.zeros(len(numbers.place), np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for text in batch.column(0):
                seen[numbers.counts(text.as_py())[0]] += 1
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, some)), pa.array(np.append(n, seen[some]))], names=["i", "n"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {s: i for i, s in enumerate(shared.value.to_pylist())}
        for batch in batches:
            rows = [sorted(zip(map(place.get, s.as_py()), n.as_py())) for s, n in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *[pa.array([[p[k] for p in r] for r in rows], pa.list_(pa.int32()))
                                                                                  for k in (0, 1)]], names=["doc_id", "label", "at", "n"])

    seen = docs.select(raw_text().alias("text")).mapInArrow(spread, "i long, n long").groupBy("i").agg(F.sum("n").alias("n")).toArrow()
    in_texts, i = np.zeros(len(table) + 1), seen["i"].to_numpy()
    in_texts[i] = seen["n"].to_numpy()  # number -1 is the last place
    idf = np.log((in_texts[-1] + 1) / (in_texts[:-1] + 0.5))
    found = texts.mapInArrow(number, "doc_id long, label int, at array<int>, n array<int>").toArrow().combine_chunks()
    at, n = found["at"].combine_chunks(), found["n"].combine_chunks()
    examples = Examples(found["doc_id"].to_numpy(), found["label"].to_numpy(), np.append(0, np.cumsum(at.value_lengths().to_numpy())),
                        at.flatten().to_numpy(), n.flatten().to_numpy())
    known, counted = table["stem"].to_pylist(), {c: table[c].to_numpy() for c in table.column_names[1:]}
    del table, found, seen
    all_rows = {r.toxic: r.n for r in labels.where("toxic in (0, 1)").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = max(1.0, all_rows[1] / toxic), max(1.0, all_rows[0] / clean)
    first_half = [zlib.crc32(str(d).encode()) % 2 == 0 for d in examples.ids.tolist()]
    calibration = 1.0, 0.0
    if size.get((1, 1)) and size.get((1, 0)):
        worth = idf * telling(counted["half"], counted["half_toxic"], size[1, 1], size[1, 0])
        index = Neighbours(known, worth, examples, np.flatnonzero(first_half).tolist(), *share)
        calibration = index.calibration(examples, np.flatnonzero(np.logical_not(first_half)).tolist(), *share)
        del index
    model = Neighbours(known, idf * telling(counted["n"], counted["toxic"], toxic, clean), examples, range(len(examples.ids)), *share)
    model.slope, model.shift = calibration
    del model.rank
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score (0 to 1), predicted (score of 0.5 or more), nearest (example ids) and
    evidence (the known stems that weigh most in the text).

    Labels of rows whose id hash falls in fold 0 of 5 are never learned from. Texts without a known stem, null and
    empty ones too, get the share of toxic examples among those without one. Without examples of both classes every
    score is 0. Repeated rows and null ids each give a row; other columns are ignored.
    """
    model = fit_neighbours(docs, labels.where(fold(5) != 0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        neighbours = shared.value
        for batch in batches:
            found = list(neighbours.scores(t.as_py() for t in batch.column(2))) if neighbours else [(0.0, [], "")] * batch.num_rows
            scores, near, why = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores, pa.float64()),
                 pa.array([int(s >= 0.5) for s in scores], pa.int32()), pa.array(near, pa.list_(pa.int64())), pa.array(why, pa.string())],
                names=["doc_id", "held_out", "score", "predicted", "nearest", "evidence"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), (fold(5) == 0).alias("held_out"), raw_text().alias("text")).mapInArrow(
        run, "doc_id long, held_out boolean, score double, predicted int, nearest array<long>, evidence string")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``score_toxicity`` gives less than 0.5, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_neighbours(docs, labels.where(fold(5) != 0)))

    @F.pandas_udf("boolean")
    def clean(text: pd.Series) -> pd.Series:
        return pd.Series([s < 0.5 for s, _, _ in shared.value.scores(text)] if shared.value else [True] * len(text), dtype=bool)

    return docs.where(clean(raw_text()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labels table."""
    return score_toxicity(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
