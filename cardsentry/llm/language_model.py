"""Log-likelihoods of whole texts under a gated recurrent language model.

Word counts come from all training texts. The network learns from all of them too: in each round every task trains a
copy of it on its own texts, and the copies are averaged. The most frequent words travel to the tasks as a table of
bounded size; the counts of all others are joined.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.recurrent import END, ENDINGS, FREQUENT, Network
from cardsentry.llm.shared import chunks, fold, raw_text, read_documents, settle

#: Words whose counts every task holds, at most, and how long they may be.
SHARED_WORDS, SHARED_BYTES = 200_000, 40
#: Bytes of text that the network reads side by side, about.
READ_BYTES = 12 << 20
#: Different words that a task counts before it passes their counts on.
COUNTED = 400_000
#: Training texts are dealt to sixteen parts; each round of averaging takes the next ones.
ROUNDS = ((0, 1), (1, 4), (4, 16))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


@lru_cache(1 << 16)
def ending(letters: bytes) -> int:
    """The class of words with these last two bytes."""
    return zlib.crc32(letters) % ENDINGS


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts; the empty word stands for a text's end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts[b""] += batch.num_rows
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                if len(counts) > COUNTED:
                    yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
                    counts = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    return docs.select(raw_text().alias("text")).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """The shared words with their symbols and log counts, and what each class of other words sums up to."""

    def __init__(self, words: list[bytes], counts: list[int], by_ending: dict[int, int]):
        """``by_ending``: counts plus one, summed over all words of each ending."""
        listed = dict(zip(words, counts))
        top = [b"", *(w for w in words if w)][:FREQUENT]
        self.words = {w: i for i, w in enumerate([*top, *(w for w in words if w and w not in set(top))])}
        count = np.array([listed.get(w, 0) for w in self.words], float)
        self.log_count = np.log10(count + 1)
        symbols = np.array([i if i < len(top) else FREQUENT + ending(w[-2:]) for w, i in self.words.items()], np.int32)
        other = np.array([by_ending.get(k, 0) for k in range(ENDINGS)], float) + 1  # and one for words never seen
        for w in top:
            if w in listed:
                other[ending(w[-2:])] -= listed[w] + 1
        self.symbols = np.append(symbols, -1).astype(np.int16)
        shares = np.zeros(FREQUENT)
        shares[:len(top)] = count[:len(top)] + 1
        self.log_other = np.concatenate([np.zeros(FREQUENT), np.log10(other)])
        total = shares.sum() + other.sum()
        self.start = Network.from_shares(shares / total, other / total).flat

    def read(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """A text's symbols with its end, the numbers of its shared words, and its other words."""
        words = words_of(text)
        numbers = np.fromiter(map(self.words.get, words, repeat(-1)), np.int32, len(words))
        symbols = np.append(self.symbols[numbers], np.int16(END))
        at = np.flatnonzero(numbers < 0)
        rare = [words[i] for i in at.tolist()]
        symbols[at] = [FREQUENT + ending(w[-2:]) for w in rare]
        return symbols, np.append(numbers[numbers >= 0], END), rare


def fit_vocabulary(counts: DataFrame) -> Vocabulary:
    # Words are taken by count: as many of the highest steps of a sixteenth power of two as fit.
    short, step = counts.where(F.length("word") <= SHARED_BYTES), F.floor(16 * F.log2("n"))
    left, least = SHARED_WORDS, 1 << 30
    for r in sorted(short.groupBy(step.alias("step")).agg(F.count("*").alias("words")).collect(), key=lambda r: -r.step):
        left -= r.words
        if left < 0:
            break
        least = r.step
    shared = short.where(step >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    by_ending = counts.groupBy((F.crc32(F.substring("word", -2, 2)) % ENDINGS).alias("k")).agg(F.sum(F.col("n") + 1).alias("n"))
    return Vocabulary(shared.column("word").to_pylist(), shared.column("n").to_pylist(), {r.k: r.n for r in by_ending.collect()})


def fit_network(docs: DataFrame, vocabulary) -> np.ndarray:
    """Train on all of ``docs`` by rounds of local training and averaging; ``vocabulary`` is a broadcast variable."""
    weights = vocabulary.value.start
    spark = docs.sparkSession
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS[-1][1]))
    for first, last in ROUNDS:
        shared = spark.sparkContext.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            network, memory, read = Network(shared.value.copy()), {}, 0
            for batch in batches:
                texts = batch.column(0).to_pylist()
                for a, b in chunks(texts, READ_BYTES):
                    symbols = [vocabulary.value.read(t)[0] for t in texts[a:b]]
                    network.train(symbols, memory)
                    read += sum(map(len, symbols))
            if read:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(Network.SIZE, dtype=np.int32)), pa.array(network.flat.astype(float) * read),
                                                  pa.array(np.full(Network.SIZE, float(read)))], names=["at", "value", "read"])

        found = (docs.where((part >= first) & (part < last)).select(raw_text().alias("text"))
                 .mapInArrow(run, "at int, value double, read double").groupBy("at").agg((F.sum("value") / F.sum("read")).alias("value"))).toArrow()
        if found.num_rows:
            weights = np.empty(Network.SIZE, np.float32)
            weights[found.column("at").to_numpy()] = found.column("value").to_numpy()
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Rows whose id hash falls in fold 2 of 7 are held out: nothing is learned from them. Tokens are words in lower case
    and the text's end. base_score is the log10 probability under smoothed word counts, score that of the network. Null
    texts are empty: only their end is scored. Repeated rows and null ids each give a row; other columns are ignored.
    """
    spark, training = docs.sparkSession, docs.where(fold(7) != 2)
    counts = settle(count_words(training), "word-counts").where("n > 0")
    n, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = spark.sparkContext.broadcast(fit_vocabulary(counts))
    network = spark.sparkContext.broadcast(fit_network(training, vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, reader = vocabulary.value, Network(network.value)
        for batch in batches:
            every = batch.column(2).to_pylist()
            for a, b in chunks(every, READ_BYTES):
                texts = [known.read(t) for t in every[a:b]]
                model = reader.score([symbols for symbols, _, _ in texts]) / np.log(10)
                # Beside its class, a word that is not among the frequent ones has its share of the class's counts.
                model += [known.log_count[numbers[numbers >= FREQUENT]].sum() - known.log_other[symbols].sum() for symbols, numbers, _ in texts]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(a, b - a) for c in batch.columns[:2]), pa.array([len(s) for s, _, _ in texts], pa.int64()),
                     pa.array([int((known.log_count[numbers] > 0).sum()) for _, numbers, _ in texts], pa.int64()),
                     pa.array([known.log_count[numbers].sum() for _, numbers, _ in texts], pa.float64()), pa.array(model, pa.float64()),
                     pa.array([list(Counter(rare).items()) for _, _, rare in texts], pa.map_(pa.binary(), pa.int64()))],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "base", "model", "rare"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (fold(7) == 2).alias("held_out"), raw_text().alias("text")).mapInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, model double, rare map<binary,long>")
    scored = settle(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("word", "times")).join(counts, "word").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_log"), F.sum("times").alias("rare_known"))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + rare_log - F.col("n_tokens") * float(np.log10(n + different + 1))).alias("base_score"),
        (F.col("model") + rare_log).alias("score"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihoods of all documents."""
    return score_texts(read_documents(spark, data_dir))
