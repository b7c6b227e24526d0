"""Quality rules over whole texts, applied as a short-circuit cascade of column expressions.

On a small sample each rule is timed and its rejections counted; rules then run in order of rejections per cost,
and a text that one rule rejects is not shown to the next. The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.shared import read_documents, settle

#: Rows that rule costs and rejections are estimated on.
SAMPLE_ROWS = 500
WINDOW = 8

#: Each rule names the texts that it rejects. The columns are those of ``with_signals``.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "2 * n_dup_lines > size(split(clean_text, '\\n'))",
    "symbols": "4 * n_symbols > word_chars",
    "word_length": "word_chars > 30 * n_words OR word_chars < 2 * n_words",
    "no_letters": "NOT clean_text RLIKE '\\\\p{L}'",
}
BASE_RULES = ("few_words", "repeated_passages")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """Words that lie in a window of ``size`` words found more than once in the array; windows compare by 64-bit hash."""

    def covered(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(r: Column) -> Column:
            return F.array_sort(F.filter(
                F.transform(r, lambda x, k: F.when((x["h"] == F.get(r, k - 1)["h"]) | (x["h"] == F.get(r, k + 1)["h"]), x["i"])),
                lambda i: i.isNotNull()))

        return F.aggregate(
            let(ranked, positions), F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(size), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"])

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - (size - 1)), lambda i: F.xxhash64(F.slice(w, i, size)))

    return F.when(F.size(words) > size, let(windows(words), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0)


def with_signals(docs: DataFrame) -> DataFrame:
    """doc_id, clean_text (null as empty) and the counts that the rules read."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, "[ \t-\r]+"), "")
    lines = F.filter(F.split(F.col("clean_text"), "\n"), lambda x: F.length(F.translate(x, " \t\x0b\x0c\r", "")) > 0)
    split = docs.select(F.col("doc_id"), text.alias("clean_text"), words.alias("words"))
    return split.select(
        "doc_id", "clean_text", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("clean_text") - F.length(F.translate("clean_text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))


def rule_order(docs: DataFrame, rules: dict[str, str]) -> list[str]:
    """The names of ``rules`` by rejections per second on a few rows of ``docs``."""
    sample = settle(with_signals(docs.select("doc_id", "text").limit(SAMPLE_ROWS)), "rule-sample")
    rows, worth = max(1, sample.count()), {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sample.where(rejects).count()
        worth[name] = rejected / rows / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -worth[name])


def apply_rules(docs: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Per row of ``docs``: doc_id, the counts, base_failed and kept.

    Null and empty texts have no words and are rejected. Repeated rows and null ids each give a row; other columns
    are ignored. ``kept`` is false when any rule rejects the text.
    """
    rules = RULES if rules is None else rules
    signals = with_signals(docs)
    verdict = F.lit(True)
    for name in reversed(rule_order(docs, rules)):
        verdict = F.when(F.expr(rules[name]), F.lit(False)).otherwise(verdict)
    base_failed = F.expr(" OR ".join(f"({RULES[name]})" for name in BASE_RULES))
    return signals.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          base_failed.alias("base_failed"), (~base_failed & verdict).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return apply_rules(read_documents(spark, data_dir))
