import random

import numpy as np
import pytest

from cardsentry.llm import toxicity
from cardsentry.llm.toxicity import Examples, Neighbours, score_toxicity
from tests.llm.helpers import ODD, documents, with_clashing_columns


def made_up(n, seed):
    """Made-up texts of nonsense words; every fourth has words that stand for insults, and is labelled toxic."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abdegiklmnorst", k=5)) for _ in range(300)]
    texts, marks = [], []
    for i in range(n):
        text = draw.choices(words, k=draw.randrange(20, 120))
        if i % 4 == 0:
            text[draw.randrange(len(text))] = draw.choice(["zzrude", "zzrudely", "qqmean"])
        texts.append(" ".join(text))
        marks.append(int(i % 4 == 0))
    return texts, marks


def labels_of(spark, marks):
    return spark.createDataFrame([(i, 1, m) for i, m in enumerate(marks)], "doc_id long, quality int, toxic int")


def test_held_out_texts_are_told_apart(spark):
    texts, marks = made_up(800, 1)
    docs = with_clashing_columns(documents(spark, texts + ODD))
    rows = {r.doc_id: r for r in score_toxicity(docs, labels_of(spark, marks)).collect()}
    assert len(rows) == len(texts) + len(ODD)
    held_out = [i for i in range(len(texts)) if rows[i].held_out]
    assert len(held_out) > 100
    assert np.mean([rows[i].predicted == marks[i] for i in held_out]) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows.values())
    assert all(rows[i].predicted == 0 for i in range(len(texts), len(rows)))


@pytest.mark.parametrize("common", [2048, 10])
def test_blocks_skip_no_near_example(monkeypatch, common):
    draw = np.random.default_rng(0)
    known = [b"s%d" % i for i in range(40)]
    rows = [np.unique(draw.integers(0, 40, 4)) for _ in range(900)]
    examples = Examples(np.arange(900), draw.integers(0, 2, 900), np.append(0, np.cumsum([len(r) for r in rows])), np.concatenate(rows),
                        draw.integers(1, 5, sum(map(len, rows))))
    worth = draw.uniform(0.5, 5, 40)
    monkeypatch.setattr(toxicity, "COMMON", common)
    index = Neighbours(known, worth, examples, range(900), 1.0, 1.0)
    vectors = np.zeros((900, 40))
    for i in range(900):
        at, n = examples.counts(i).T
        vectors[i, at] = (1 + np.log(n)) * worth[at]
    vectors = np.unique(np.round(vectors / np.linalg.norm(vectors, axis=1)[:, None], 9), axis=0)
    assert len(index.votes) == len(vectors) and index.votes.sum() == 900
    for _ in range(50):
        stems = np.unique(draw.integers(0, 40, 5))
        at, weight = index.vector(np.column_stack([index.rank[stems], np.full(len(stems), 2)]))
        _, cosine = index.nearest(at, weight)
        plain = vectors[:, stems] @ worth[stems] / np.linalg.norm(worth[stems])
        assert np.allclose(cosine, np.sort(plain)[::-1][:toxicity.NEIGHBOURS], atol=1e-5)


def test_random_labels_give_scores_near_their_share(spark):
    texts, _ = made_up(1500, 9)
    marks = [random.Random(i).randrange(2) for i in range(1500)]
    scores = [r.score for r in score_toxicity(documents(spark, texts), labels_of(spark, marks)).collect() if r.held_out]
    assert abs(np.mean(scores) - 0.5) < 0.06 and np.std(scores) < 0.15


def test_an_insult_of_few_examples_counts(spark):
    texts, marks = made_up(3200, 5)
    draw = random.Random(6)
    for i in range(0, 3200, 320):  # made-up insult of a source with one in 80 of the toxic examples
        texts[i] = " ".join(["".join(draw.choices("uvwxyz", k=6)) for _ in range(30)] + ["ggfoul"])
    others = [" ".join(["".join(draw.choices("uvwxyz", k=6)) for _ in range(30)] + w) for w in ([["ggfoul"]] * 20 + [[]] * 20)]
    rows = {r.doc_id: r for r in score_toxicity(documents(spark, texts + others), labels_of(spark, marks)).collect()}
    assert [rows[len(texts) + i].predicted for i in range(40)] == [1] * 20 + [0] * 20
    assert all(rows[len(texts) + i].nearest and "ggfoul" in rows[len(texts) + i].evidence for i in range(20))


def test_no_labels_null_ids_and_empty_tables(spark):
    docs = documents(spark, ["a b", None, None], ids=[1, None, None])
    none = labels_of(spark, [0]).limit(0)
    assert [r.score for r in score_toxicity(docs, none).collect()] == [0.0] * 3
    assert score_toxicity(docs.limit(0), labels_of(spark, [0, 1])).count() == 0
