"""Token counts of whole texts under a byte-level BPE vocabulary.

Pre-tokens that a task has not met yet are laid out as one ragged array of symbols. In each round every
sequence finds its lowest-ranked adjacent pair and all sequences merge theirs at once; the symbols left in a
sequence when no pair has a rank are its tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.shared import chunks, raw_text, read_documents

#: The split pattern of byte-level BPE vocabularies with 50,000 merges.
PRETOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space before white space or the end belongs to a longer run, which must not be split at the space.
SPACE_RUN = re.compile(r" (?:\s|\Z)")
NO_RANK = np.iinfo(np.int32).max
#: A task forgets the pre-tokens that it has met when there are more than this many.
REMEMBERED = 800_000


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class MergeTable:
    """A vocabulary's merges in a hash table of arrays: pair of symbols, rank, merged symbol.

    Pairs whose slot is taken go to a short sorted list, which is searched only for keys that fall on such a slot.
    """

    BITS = 20

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        letters = byte_letters()
        self.first = np.array([ids[letters[b]] for b in range(256)], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        slots = self.slot(pairs)
        _, holders = np.unique(slots, return_index=True)
        self.keys = np.full(1 << self.BITS, -1, np.int64)
        self.ranks = np.full(1 << self.BITS, NO_RANK, np.int32)
        self.keys[slots[holders]], self.ranks[slots[holders]] = pairs[holders], holders
        rest = np.setdiff1d(np.arange(len(pairs)), holders)
        rest = rest[np.argsort(pairs[rest])]
        self.rest_keys, self.rest_ranks = np.append(pairs[rest], np.iinfo(np.int64).max), np.append(rest, NO_RANK)
        self.crowded = np.zeros(1 << self.BITS, bool)
        self.crowded[slots[rest]] = True

    def slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(64 - self.BITS)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) | right
        slots = self.slot(keys)
        met = self.keys[slots] == keys
        found = np.where(met, self.ranks[slots], NO_RANK)
        again = np.flatnonzero(~met & self.crowded[slots])
        if len(again):
            at = np.searchsorted(self.rest_keys, keys[again])
            found[again] = np.where(self.rest_keys[at] == keys[again], self.rest_ranks[at], NO_RANK)
        return found

    def counts(self, pretokens: list[bytes]) -> np.ndarray:
        """The number of tokens of each pre-token."""
        sizes = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        done = sizes.copy()
        owners = np.arange(len(pretokens))
        symbols = self.first[np.frombuffer(b"".join(pretokens), np.uint8)]
        ranks = np.full(len(symbols), NO_RANK, np.int32)
        ranks[:-1] = self.rank(symbols[:-1], symbols[1:])
        ranks[np.cumsum(sizes) - 1] = NO_RANK
        while len(symbols):
            lowest = np.minimum.reduceat(ranks, np.cumsum(sizes) - sizes)
            open_ = lowest != NO_RANK  # finished sequences leave the arrays
            done[owners[~open_]] = sizes[~open_]
            keep = np.repeat(open_, sizes)
            symbols, ranks = symbols[keep], ranks[keep]
            sizes, owners, lowest = sizes[open_], owners[open_], lowest[open_]
            if not len(symbols):
                break
            at = every_other(np.flatnonzero(ranks == np.repeat(lowest, sizes)))
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(sizes) - 1] = True
            symbols[at] = self.merged[ranks[at]]
            last[at] = last[at + 1]
            stale = np.zeros(len(symbols), bool)
            stale[at] = True
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            sizes = sizes - np.add.reduceat(~keep, np.cumsum(sizes) - sizes, dtype=np.int64)
            symbols, ranks, last, stale = symbols[keep], ranks[keep], last[keep], stale[keep]
            stale[:-1] |= stale[1:]  # the pair before a merged symbol has changed too
            ranks[last] = NO_RANK
            at = np.flatnonzero(stale & ~last)
            ranks[at] = self.rank(symbols[at], symbols[at + 1])
        return done


def every_other(at: np.ndarray) -> np.ndarray:
    """Of each run of neighbouring positions the first, third, fifth and so on: merges may not overlap."""
    fresh = np.ones(len(at), bool)
    fresh[1:] = np.diff(at) != 1
    order = np.arange(len(at))
    return at[(order - np.maximum.accumulate(np.where(fresh, order, 0))) % 2 == 0]


#: A letter word that ends in one of these splits before it.
END_MARKS = (".", ",")


class Counter:
    """Counts a task's texts and remembers the pre-tokens it has met."""

    def __init__(self, table: MergeTable):
        self.table = table
        self.special = re.compile("|".join(map(re.escape, table.special))) if table.special else None
        self.known: dict[str, int] = {}

    def pieces(self, text: str) -> tuple[int, list[str]]:
        """The special tokens in ``text``, and the rest as units that are tokenised on their own."""
        parts = self.special.split(text) if self.special else [text]
        units: list[str] = []
        for part in filter(None, parts):
            if SPACE_RUN.search(part):
                units += PRETOKENS.findall(part)
            else:
                words = part.replace(" ", "\0 ").split("\0") if "\0" not in part else PRETOKENS.findall(part)
                units += words if words[0] else words[1:]
        return len(parts) - 1, units

    def learn(self, units: set[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(units.difference(self.known))
        pretokens, sizes = [], []
        for unit in new:
            word = unit.lstrip(" ")
            if word.isalpha() and len(unit) - len(word) < 2:
                pretokens.append(unit)
                sizes.append(1)
            elif word[-1:] in END_MARKS and word[:-1].isalpha() and len(unit) - len(word) < 2:
                pretokens += unit[:-1], unit[-1]
                sizes.append(2)
            else:
                found = PRETOKENS.findall(unit)
                pretokens += found
                sizes.append(len(found))
        if new:
            found = self.table.counts([p.encode() for p in pretokens])
            self.known.update(zip(new, np.add.reduceat(found, np.cumsum(sizes) - sizes).tolist()))

    def count(self, texts: list[str]) -> list[int]:
        split = [self.pieces(t) for t in texts]
        units = set()
        for _, us in split:
            units.update(us)
        self.learn(units)
        known = self.known
        return [n + sum(map(known.__getitem__, us)) for n, us in split]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens and over_limit.

    A null text counts as empty: no bytes, no tokens. Every row gives one row, repeated and null ids too;
    other columns are ignored. Special tokens inside a text count once each, and none are added around it.
    """
    table = docs.sparkSession.sparkContext.broadcast(MergeTable(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(table.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            tokens: list[int] = []
            for a, b in chunks(texts):
                tokens += counter.count([(t or b"").decode("utf-8", "replace") for t in texts[a:b]])
            sizes = [len(t) if t else 0 for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), raw_text().alias("text")).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and whether each fits a context of 512 tokens."""
    return count_tokens(read_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
