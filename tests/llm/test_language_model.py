import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cardsentry.llm import language_model
from cardsentry.llm.language_model import Vocabulary, ending, score_texts
from cardsentry.llm.recurrent import END, ENDINGS, FREQUENT, Network
from tests.llm.helpers import ODD, documents, with_clashing_columns


def made_up(n, seed):
    """Made-up texts in two vocabularies, so that what came before tells much about the next word."""
    draw = random.Random(seed)
    sets = [[a + b for a in s for b in "aeiou"] for s in ("bcdfghjklm", "npqrstvwxz")]
    return [" ".join(draw.choices(draw.choice(sets), k=draw.randrange(5, 60))).title() for _ in range(n)]


@pytest.mark.parametrize("shared", [language_model.SHARED_WORDS, 30])
def test_counts_are_exact_and_the_network_beats_them(spark, monkeypatch, shared):
    monkeypatch.setattr(language_model, "SHARED_WORDS", shared)
    texts = made_up(2500, 1) + ODD
    rows = {r.doc_id: r for r in score_texts(with_clashing_columns(documents(spark, texts))).collect()}
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")) + [""] for t in texts]
    held_out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(w for t, h in zip(tokens, held_out) if not h for w in t)
    n, v = sum(counts.values()), len(counts)
    for i, t in enumerate(tokens):
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[i], len(t), sum(counts[w] > 0 for w in t), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t), rel_tol=1e-9)
        assert r.score < 0
    if shared > 1000:
        aside = [i for i in range(2500) if held_out[i]]
        assert sum(rows[i].score for i in aside) > 0.95 * sum(rows[i].base_score for i in aside)


def test_probabilities_of_all_next_words_sum_to_one():
    words, counts = [b"", b"aa", b"ba", b"xyz"], [3, 9, 2, 1]
    sums = Counter()
    for w, n in zip(words, counts):
        sums[ending(w[-2:])] += n + 1
    known = Vocabulary(words, counts, sums)
    network = Network(known.start)
    ends = [np.array([s, END], np.int32) for s in [*range(4), *range(FREQUENT, FREQUENT + ENDINGS)]]
    first = [network.score([np.array([s, END], np.int32)])[0] for s in range(FREQUENT, FREQUENT + 2)]
    assert len(ends) == ENDINGS + 4 and np.isfinite(first).all()
    states = np.zeros((FREQUENT + ENDINGS, 16), np.float32)
    found, _ = network._predict(states, np.arange(FREQUENT + ENDINGS))
    assert abs(np.exp(found).sum() - 1) < 1e-4


def test_state_is_carried_through_a_whole_text():
    network = Network(np.random.default_rng(0).normal(0, 0.3, Network.SIZE))
    draw = np.random.default_rng(1)
    texts = [np.append(draw.integers(1, FREQUENT, n), END).astype(np.int32) for n in (3, 500, 70, 24, 23)]
    alone = [network.score([t])[0] for t in texts]
    assert np.allclose(network.score(texts), alone, rtol=1e-4)
    assert not np.isclose(alone[1], network.score([texts[1][:250], texts[1][250:]]).sum(), rtol=1e-6)


def test_null_ids_repeats_and_an_empty_table(spark):
    docs = documents(spark, ["a b", "a b", None], ids=[None, None, 3])
    assert sorted(r.n_tokens for r in score_texts(docs).collect()) == [1, 3, 3]
    assert score_texts(docs.limit(0)).count() == 0
