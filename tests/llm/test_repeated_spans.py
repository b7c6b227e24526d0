import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from cardsentry.llm import repeated_spans
from cardsentry.llm.repeated_spans import LENGTH, remove_repeats, repeated, repeated_bytes
from tests.llm.helpers import ODD, documents, with_clashing_columns


def plain(texts):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - LENGTH + 1):
            if seen[t[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = True
        left = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), hashlib.sha256(left).hexdigest()))
    return out


def made_up(seed=1):
    """Made-up texts that share passages of lengths around the limit, copies, edited copies and periodic runs."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeé ", k=6))
    prose = lambda n: "".join(word() for _ in range(n))
    shared = [prose(k) for k in (32, 33, 34, 40, 60, 120)]
    texts = ["".join(draw.choice([prose(draw.randrange(30)), draw.choice(shared)]) for _ in range(draw.randrange(1, 6))) for _ in range(60)]
    texts += [prose(150)[:k] for k in (199, 200, 201)] + [texts[0], texts[1][5:], "ab" * 130, "q" * 205, "q" * 200, "x" * 199]
    edited = prose(200)
    return texts + [edited[:k] + "#" + edited[k + 1:] for k in (10, 300, 500, 503)] + [t for t in ODD if len(t or "") < 2000]


@pytest.mark.parametrize("crowd", [repeated_spans.CROWD, 3])
def test_removed_bytes_equal_a_plain_search(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_spans, "CROWD", crowd)
    texts = made_up()
    rows = {r.doc_id: r for r in repeated_bytes(with_clashing_columns(documents(spark, texts))).collect()}
    for i, expected in enumerate(plain(texts)):
        assert tuple(rows[i])[1:] == expected, i


def test_refined_ranks_find_equal_suffixes():
    draw = np.random.default_rng(0)
    base = bytes(draw.integers(97, 99, 900, dtype=np.uint8))
    pieces = [base[a:a + n] for a, n in ((0, 260), (30, 300), (400, 230), (200, 330), (700, 200))]
    seen = Counter(p[i:i + LENGTH] for p in pieces for i in range(len(p) - LENGTH + 1))
    for piece, flags in zip(pieces, repeated(pieces)):
        assert flags.tolist() == [seen[piece[i:i + LENGTH]] > 1 for i in range(len(piece) - LENGTH + 1)]


def test_texts_are_cut_and_other_columns_stay(spark):
    passage = " ".join(f"é{i}" for i in range(90))
    docs = with_clashing_columns(documents(spark, ["one " + passage, passage + " two", None, "", "short"]))
    rows = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert [rows[i].text for i in range(5)] == ["one ", " two", None, "", "short"]
    assert remove_repeats(docs).columns == docs.columns and rows[0].n_chars == 4


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    docs = documents(spark, ["a1 " * 100, "a1 " * 100, None], ids=[None, None, 2])
    assert sorted(r.n_removed for r in repeated_bytes(docs).collect()) == [0, 300, 300]
    assert repeated_bytes(docs.limit(0)).count() == 0
