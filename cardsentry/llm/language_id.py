"""Language identification with a sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams. The weights are learned with follow-the-regularised-leader
and an elastic-net penalty, which leaves most of them zero; a temperature fitted on examples kept aside makes the
probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.shared import fold, raw_text, read_documents, settle

#: Labelled texts that the classifier is fitted on, at most; languages share them evenly.
EXAMPLES = 6_000
#: N-grams fall into this many buckets (a power of two).
BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
#: Characters taken at once; bounds the memory of a very long text.
BLOCK = 1 << 20
#: Follow-the-regularised-leader: step size, its offset, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
EPOCHS = 3
LETTER = regex.compile(r"\p{L}")


def ngram_counts(text: str) -> np.ndarray:
    """How often the text's 1- to 3-grams of lower-case characters fall into each bucket."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    total = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(codes), BLOCK):
        block = codes[max(0, start - 2):start + BLOCK]
        new = min(2, start)  # characters of the block before, which begin n-grams that end here
        value = np.zeros(len(block), np.uint32)
        for size in range(3):
            value = value[1 if size else 0:] * np.uint32(0x01000193) + block[:len(block) - size] + np.uint32(size + 1)
            own = value[max(0, new - size):]
            total += np.bincount((own * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    return total


def document_shares(docs: DataFrame) -> tuple[int, np.ndarray]:
    """The number of non-null texts, and how many of them have each bucket's n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, seen = 0, np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen += ngram_counts(text.as_py()) > 0
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BUCKETS)), pa.array(np.append(n, seen))], names=["bucket", "n"])

    found = docs.where("text is not null").select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    counts = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in found.collect():
        counts[bucket + 1] = n
    return int(counts[0]), counts[1:]


class LanguageModel:
    """Weights of every bucket for every language, with what turns a text into features."""

    def __init__(self, languages: list[str], idf: np.ndarray):
        self.languages, self.idf = languages, idf
        self.weights = np.zeros((BUCKETS, len(languages)))
        self.temperature = 1.0

    def features(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(counts)
        value = (1 + np.log(counts[at])) * self.idf[at]
        return at, value / max(1e-12, np.sqrt(value @ value))

    def fit(self, examples: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
        """Learn from (buckets, values, language) and set the temperature on every fifth example, which is not learned from."""
        aside, used = examples[::5], [x for i, x in enumerate(examples) if i % 5] or examples
        z, n = np.zeros_like(self.weights), np.zeros_like(self.weights)

        def leader(at):
            return np.where(np.abs(z[at]) <= L1, 0, (np.sign(z[at]) * L1 - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

        draw = np.random.default_rng(1)
        for _ in range(EPOCHS):
            for i in draw.permutation(len(used)):
                at, value, language = used[i]
                w = leader(at)
                p = softmax(value @ w)
                p[language] -= 1
                g = np.outer(value, p)
                grown = n[at] + g * g
                z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
                n[at] = grown
        self.weights = leader(slice(None))
        logits = np.array([value @ self.weights[at] for at, value, _ in aside])
        truth = np.array([language for _, _, language in aside])

        def loss(t):
            return -np.mean(np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12))

        self.temperature = float(min(np.geomspace(0.02, 5, 60), key=loss))

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not LETTER.search(text):
            return "und", 0.0
        at, value = self.features(ngram_counts(text))
        p = softmax(value @ self.weights[at] / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from the rows of ``docs`` that have a text and a lang: n-gram statistics from all of them, weights from a sample."""
    n, seen = document_shares(docs)
    idf = np.log((n + 1) / (seen + 1)) + 1
    known = docs.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    model = LanguageModel(languages, idf)
    if not languages:
        return model
    share = max(1, EXAMPLES // len(languages))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").distinct().withColumn("rank", F.row_number().over(by_hash)).where(
        F.col("rank") <= share).select(F.col("doc_id").alias("chosen_id"), F.col("lang").alias("chosen_lang"))
    chosen = F.broadcast(settle(chosen, "language-examples"))  # at most EXAMPLES ids
    numbers = {x: i for i, x in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for text in batch.column(1):
                counts = ngram_counts(text.as_py())
                at = np.flatnonzero(counts)
                packed.append((at.astype(np.uint16).tobytes(), np.minimum(counts[at], 65_535).astype(np.uint16).tobytes()))
            at, counts = zip(*packed) if packed else ([], [])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(at, pa.binary()), pa.array(counts, pa.binary())],
                                             names=["lang", "doc_id", "at", "counts"])

    rows = (known.join(chosen, (known["doc_id"] == chosen["chosen_id"]) & (known["lang"] == chosen["chosen_lang"]))
            .select("lang", "text", "doc_id").mapInArrow(count, "lang string, doc_id long, at binary, counts binary"))
    examples = []
    for r in sorted(rows.collect(), key=lambda r: (r.doc_id, r.lang, bytes(r.at))):
        counts = np.zeros(BUCKETS, np.int64)
        counts[np.frombuffer(r.at, np.uint16)] = np.frombuffer(r.counts, np.uint16)
        at, value = model.features(counts)
        examples.append((at.astype(np.uint16), value.astype(np.float32), numbers[r.lang]))
    if examples:
        model.fit([examples[i] for i in np.random.default_rng(0).permutation(len(examples))])
    return model


def predict_languages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, lang_pred and score (its probability).

    Rows whose id hash falls in fold 2 of 4 are held out: nothing is learned from them. Texts that are null or have no
    letter are ``und`` with score 0, and so is every text if no row has a lang. Repeated rows and null ids each give a
    row; columns other than doc_id, text and lang are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_languages(docs.where(fold(4) != 2)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict((t.as_py() or b"").decode("utf-8", "replace")) for t in batch.column(2)]
            names, scores = zip(*found) if found else ([], [])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "held_out", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), (fold(4) == 2).alias("held_out"), raw_text().alias("text")).mapInArrow(
        run, "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages of all documents."""
    return predict_languages(read_documents(spark, data_dir))
