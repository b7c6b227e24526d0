"""Which tokens of two tokenizers cover the same bytes of a text.

All texts of a piece are walked in lockstep: one array holds the current token of each text under tokenizer A, one under B. In
every step each text emits the link between its two tokens, moves on to the next token on the side that ends first, or on both
with a cut where they end together; finished texts leave the arrays.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.shared import chunks, raw_text, read_documents, settle
from cardsentry.llm.token_counts import PRETOKENS, byte_letters

#: Bytes of text that are walked together.
PIECE_BYTES = 3 << 20
#: Pairs of token ids whose counts every task holds, at most; counts of the others are joined.
COMMON_PAIRS = 1 << 20
#: Digits of a token id, at most.
PLACES = 6
#: Tokens that are written as text at once.
WRITTEN = 1 << 18


class Tokenizers:
    """Token ids of texts under a byte-level BPE file (A) and a sentence piece model (B), and the length of each token."""

    def __init__(self, byte_level: str, pieces: str):
        with open(byte_level, encoding="utf-8") as f:
            spec = json.load(f)
        letters = {letter: b for b, letter in byte_letters().items()}
        special = {t["content"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=PRETOKENS.pattern, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.length_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.length_a[list(ranks.values())] = [*map(len, ranks)]
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.length_b = np.fromiter(map(len, self.bytes_b), np.int64, len(names))

    def encode(self, texts: list[str]) -> tuple[list, list]:
        """The ids of each text under A and B; none under either where B does not give back a space and the text."""
        none, found = np.empty(0, np.int32), []
        for text in texts:
            a, b, spaced = self.a.encode_ordinary(" " + text) if text else [], self.b.encode(text), (" " + text).encode()
            same = b"".join(map(self.bytes_b.__getitem__, b)) == spaced  # A gives back every text
            found.append((np.array(a, np.int32), np.array(b, np.int32)) if same else (none, none))
        return [a for a, _ in found], [b for _, b in found]


@cache
def tokenizers_of(byte_level: str, pieces: str) -> Tokenizers:
    """Read once by each Python worker; the files must be readable on all machines."""
    return Tokenizers(byte_level, pieces)


def walk(ends_a: np.ndarray, ends_b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links as positions in both arrays of token ends, and whether each is the last before a cut.

    ``ends_a`` and ``ends_b`` hold where the tokens of all texts end within their text; ``sizes_a`` and ``sizes_b`` their numbers
    per text. Both tokenizers cover the same bytes of each text.
    """
    first_a, first_b = np.cumsum(sizes_a) - sizes_a, np.cumsum(sizes_b) - sizes_b
    some = sizes_a > 0
    at_a, at_b, last = first_a[some], first_b[some], (first_a + sizes_a - 1)[some]
    room = len(ends_a) + len(ends_b)
    links_a, links_b, cuts, n = np.empty(room, np.int32), np.empty(room, np.int32), np.empty(room, bool), 0
    while k := len(at_a):
        ahead = ends_a[at_a] - ends_b[at_b]
        cut = ahead == 0
        links_a[n:n + k], links_b[n:n + k], cuts[n:n + k] = at_a, at_b, cut
        n += k
        done = cut & (at_a == last)
        at_a, at_b = at_a + (ahead <= 0), at_b + (ahead >= 0)
        if done.any():
            left = ~done
            at_a, at_b, last = at_a[left], at_b[left], last[left]
    return links_a[:n], links_b[:n], cuts[:n]


def groups_text(ids: np.ndarray, signs: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Token ids in decimal, each followed by its sign unless that is 0, and the length of each token's part."""
    places, parts, widths = 10 ** np.arange(PLACES - 1, -1, -1, dtype=np.int32), [], []
    for i in range(0, len(ids), WRITTEN):
        digits, sign = ids[i:i + WRITTEN, None] // places, signs[i:i + WRITTEN, None]
        shown = np.hstack([digits > 0, sign > 0])
        shown[:, -2] = True
        parts.append(np.hstack([(digits % 10 + 48).astype(np.uint8), sign])[shown].tobytes())
        widths.append(shown.sum(1, dtype=np.int32))
    return b"".join(parts), np.concatenate([np.empty(0, np.int32), *widths])


def _align(tokenizers: Tokenizers, texts: list[str]) -> tuple:
    """Per text: numbers of tokens, groups and links, the groups as text, and its different id pairs with how often each is linked."""
    n, found = len(texts), tokenizers.encode(texts)
    sizes_a, sizes_b = (np.fromiter(map(len, side), np.int64, n) for side in found)
    ids_a, ids_b = (np.concatenate(side) for side in found)
    text_a, text_b = (np.repeat(np.arange(n, dtype=np.int32), sizes) for sizes in (sizes_a, sizes_b))

    def ends(ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(lengths[ids]))
        return (total[1:] - np.repeat(total[np.cumsum(sizes) - sizes], sizes)).astype(np.int32)

    links_a, links_b, cuts = walk(ends(ids_a, tokenizers.length_a, sizes_a), ends(ids_b, tokenizers.length_b, sizes_b), sizes_a, sizes_b)
    groups, links = np.bincount(text_a[links_a[cuts]], minlength=n), np.bincount(text_a[links_a], minlength=n)
    # Whether a token is its group's last on its side, and how many tokens of the other side come before it in the groups' text.
    last_a, last_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
    last_a[links_a[cuts]] = last_b[links_b[cuts]] = True
    stops_a, stops_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
    place_a = np.arange(len(ids_a)) + np.repeat(np.append(0, stops_b)[:len(stops_a)], np.diff(stops_a, prepend=0))
    place_b = np.arange(len(ids_b)) + np.repeat(stops_a, np.diff(stops_b, prepend=0))
    ids, signs = np.empty(len(place_a) + len(place_b), np.int32), np.full(len(place_a) + len(place_b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = ids_a, ids_b
    signs[place_a[last_a]], signs[place_b[last_b]] = ord("|"), ord(";")
    held = np.cumsum(sizes_a + sizes_b)
    signs[held[held > 0] - 1] = 0  # a text's last token
    letters, widths = groups_text(ids, signs)
    stops = np.append(0, np.append(0, np.cumsum(widths, dtype=np.int64))[held])
    del ids, signs, widths, place_a, place_b
    pairs = np.sort((text_a[links_a].astype(np.int64) << 40) | (ids_a[links_a].astype(np.int64) << 20) | ids_b[links_b])
    fresh = np.flatnonzero(np.diff(pairs, prepend=-1))
    times = np.diff(np.append(fresh, len(pairs)))
    held = np.append(0, np.cumsum(np.bincount(pairs[fresh] >> 40, minlength=n)))
    return (sizes_a, sizes_b, groups, links, pa.StringArray.from_buffers(n, pa.py_buffer(stops.astype(np.int32)), pa.py_buffer(letters)),
            pa.ListArray.from_arrays(held.astype(np.int32), pairs[fresh] & ((1 << 40) - 1)), pa.ListArray.from_arrays(held.astype(np.int32), times))


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_a, n_b, n_groups, n_links, groups, pairs and times.

    Tokenizer A is a byte-level BPE file and reads a space and the text; B is a sentence piece model, which adds the space itself.
    ``groups`` names the token ids between common ends, such as 5,17|9;4|3,8: A's tokens, then B's. ``pairs`` holds the different
    linked pairs of ids, as A's id times 2^20 plus B's, and ``times`` how often each is linked. Null and empty texts, and texts
    that B does not give back unchanged, have no tokens. Every row gives one row, repeated and null ids too; other
    columns are ignored. A task holds some 100 bytes for each byte of its longest text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizers_of(byte_level, pieces)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for i, j in chunks(texts, PIECE_BYTES):
                found = _align(tokenizers, [(t or b"").decode("utf-8", "replace") for t in texts[i:j]])
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:j], *map(pa.array, found[:4]), *found[4:]],
                                                 names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), raw_text().alias("text")).mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>")


def with_link_counts(aligned: DataFrame, common: int = COMMON_PAIRS) -> DataFrame:
    """Replace ``pairs`` and ``times`` by n_best and count_sum.

    A pair's count is the number of rows that link it. ``count_sum`` adds up the counts of a row's links; ``n_best`` counts links
    whose pair has the highest count among all pairs of its A id, ties included. Tasks look up the most common pairs, which would
    otherwise meet in few groups; the others are joined.
    """
    rows = settle(aligned.withColumn("_row", F.monotonically_increasing_id()), "token-links")
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = settle(counts, "token-pairs")
    a_id = F.shiftright("pair", 20)
    highest = counts.groupBy(a_id.alias("a_id")).agg(F.max("n").alias("highest"))
    ranked = counts.join(highest, a_id == F.col("a_id")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    # No more than ``common`` pairs can reach this count.
    least = -(-(counts.agg(F.sum("n")).head()[0] or 0) // common)
    table = ranked.where(F.col("n") >= least).toArrow().sort_by("pair")
    shared = rows.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "n", "best")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in batches:
            pairs, times = (batch.column(i).flatten().to_numpy() for i in (1, 2))
            sizes = batch.column(1).value_lengths().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), sizes)
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            met = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            total, tops = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            np.add.at(total, row[met], times[met] * n[at[met]])
            np.add.at(tops, row[met], times[met] * best[at[met]])
            rest = np.append(0, np.cumsum(np.bincount(row[~met], minlength=batch.num_rows))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tops), pa.array(total), pa.ListArray.from_arrays(rest, pairs[~met]), pa.ListArray.from_arrays(rest, times[~met])],
                names=["_row", "n_best", "count_sum", "pairs", "times"])

    found = settle(rows.select("_row", "pairs", "times").mapInArrow(
        run, "_row long, n_best long, count_sum long, pairs array<long>, times array<long>"), "token-link-counts")
    rare = (found.select("_row", F.inline(F.arrays_zip("pairs", "times"))).withColumnsRenamed({"pairs": "pair"})
            .join(ranked.where(F.col("n") < least), "pair")
            .select("_row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum")))
    both = found.select("_row", "n_best", "count_sum").unionByName(rare).groupBy("_row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("pairs", "times").join(both, "_row").drop("_row")


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, groups and links of all documents under the two vocabularies in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_documents(spark, data_dir), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
