"""From raw documents to a training mix: toxic texts, near copies, repeated passages and benchmark leaks go, and the
sources are mixed to their target weights.

Each stage takes (spark, docs, data folder) and works on all rows that the one before kept. Every stage but the last
returns the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.llm.decontaminate import drop_contaminated
from cardsentry.llm.mixture import mix
from cardsentry.llm.repeated_spans import remove_repeats
from cardsentry.llm.shared import read_documents, settle
from cardsentry.llm.simhash import drop_near_duplicates
from cardsentry.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that their nearest labelled examples mark as toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes that occur more than once; what is left of a document stays."""
    return remove_repeats(docs)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources come to their target weights; ``mix_shard`` tells each row's output shard."""
    return mix(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark leaks", without_benchmark_leaks),
    ("mixture", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the result of each but the last is stored before the next reads it."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
