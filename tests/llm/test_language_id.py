import random

import numpy as np

from cardsentry.llm.language_id import BLOCK, ngram_counts, predict_languages
from tests.llm.helpers import ODD, documents, with_clashing_columns

#: A few common words of three languages, which the made-up texts repeat in random order.
WORDS = {"en": "the and of that with this from have which their", "de": "der die und nicht mit auch einem werden über sich",
         "fr": "le les des une pour dans avec est qui être"}


def made_up(n, seed):
    draw = random.Random(seed)
    langs = [draw.choice(sorted(WORDS)) for _ in range(n)]
    return [" ".join(draw.choices(WORDS[x].split(), k=draw.randrange(4, 40))).title() for x in langs], langs


def test_held_out_languages_are_found(spark):
    texts, langs = made_up(600, 1)
    docs = with_clashing_columns(documents(spark, texts + ODD, lang=langs + [None] * len(ODD)))
    rows = {r.doc_id: r for r in predict_languages(docs).collect()}
    assert len(rows) == len(texts) + len(ODD)
    held_out = [i for i in range(600) if rows[i].held_out]
    right = np.array([rows[i].lang_pred == langs[i] for i in held_out])
    assert len(held_out) > 80 and right.mean() > 0.98
    assert abs(np.mean([rows[i].score for i in held_out]) - right.mean()) < 0.05
    odd = [rows[600 + i].lang_pred for i in range(len(ODD))]
    assert odd[:3] == ["und"] * 3 and all(x in WORDS for x in odd[3:])


def test_long_texts_are_counted_whole():
    text = "abcdefg" * (BLOCK // 5)
    counts = ngram_counts(text)
    assert counts.sum() == 3 * (len(text) + 2) - 3


def test_no_languages_null_ids_and_an_empty_table(spark):
    docs = documents(spark, ["a b", None, "c"], ids=[None, None, 1])
    assert [r.lang_pred for r in predict_languages(docs).collect()] == ["und"] * 3
    assert predict_languages(docs.limit(0)).count() == 0
