import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cardsentry.llm.token_alignment import align_tokens, with_link_counts
from cardsentry.llm.token_counts import byte_letters
from tests.llm.helpers import ODD, documents, with_clashing_columns


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain(texts, files):
    """Groups by text, and links as (text, a id, b id), by comparing the byte ranges of all tokens of a text."""
    a_side, b_side = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_side.encode_special_tokens = True
    letters = {c: b for b, c in byte_letters().items()}
    groups, links = [], []
    for text in texts:
        spaced = (" " + (text or "")).encode()
        a = [(i, bytes(letters[c] for c in a_side.id_to_token(i))) for i in a_side.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode())
             for i in (b_side.encode(text) if text else []) for p in [b_side.id_to_piece(i)]]
        if any(b"".join(t for _, t in side) != spaced for side in (a, b)):
            a, b = [], []
        spans = []
        for side in (a, b):
            at = 0
            spans.append([])
            for i, t in side:
                spans[-1].append((at, at + len(t), i))
                at += len(t)
        links.append([(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]])
        cuts = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
        parts, start = [], 0
        for cut in cuts:
            parts.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= cut) for side in spans))
            start = cut
        groups.append((len(a), len(b), len(cuts), ";".join(parts)))
    return groups, links


def made_up(n, seed):
    """Made-up texts of word parts, signs and odd characters."""
    draw = random.Random(seed)
    parts = ["the", "token", "ization", "under", "stand", "ing", " ", " ", " ", "  ", "\n", "1234", "é", "漢字", "\U0001f600", "<s>", "<|endoftext|>",
             "<0x41>", "▁", "\t", "'s", "\x00", "ﬁ", "..."]
    return ["".join(draw.choices(parts, [9] * 18 + [0.2] + [9] * 5, k=draw.randrange(1, 60))) for _ in range(n)]


@pytest.mark.parametrize("common", [1 << 20, 40, 1])
def test_equals_a_comparison_of_all_byte_ranges(spark, files, common):
    texts = made_up(150, 7) + [t for t in ODD if len(t or "") < 5000] + ["the token", "the token"]
    groups, links = plain(texts, files)
    aligned = align_tokens(with_clashing_columns(documents(spark, texts)), *files)
    rows = {r.doc_id: r for r in with_link_counts(aligned, common).collect()}
    count = Counter(p for found in links for p in set(found))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    assert len(rows) == len(texts) and sum(g[0] == 0 for g in groups) >= 2
    for i, found in enumerate(links):
        r = rows[i]
        assert (r.n_a, r.n_b, r.n_groups, r.groups) == groups[i], texts[i]
        assert (r.n_links, r.count_sum, r.n_best) == (len(found), sum(count[p] for p in found), sum(count[p] == best[p[0]] for p in found))


def test_long_texts_null_ids_and_empty_tables(spark, files):
    long = " ".join(made_up(3000, 1)).replace("▁", "") + " " * 200_000 + "x" * 100_000
    rows = with_link_counts(align_tokens(documents(spark, [long, None, "a", "a"], ids=[None, None, 3, 3]), *files)).collect()
    assert sorted((r.n_a > 50_000, r.n_links, r.count_sum) for r in rows)[:3] == [(False, 0, 0), (False, 1, 2), (False, 1, 2)]
    assert len(rows) == 4 and max(r.n_a for r in rows) > 50_000
    assert with_link_counts(align_tokens(documents(spark, []), *files)).count() == 0
