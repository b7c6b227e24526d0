import os
import random

import pytest
from tokenizers import Tokenizer

from cardsentry.llm.token_counts import count_tokens
from tests.llm.helpers import ODD, documents, with_clashing_columns

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def test_counts_equal_the_tokenizer_library(spark, tokenizer):
    draw = random.Random(5)
    parts = ["a", "b", "the", " ", "  ", "\n", "\t", "'s", "'re", "12", "é", "漢", "<|endoftext|>", "!", " hello", "aaaa",
             "\r\n", "\x1f", "\x85", "٣", "\U0001f600", ".", ",", "ing", "​"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(3000)] + [t for t in ODD if t is not None]
    rows = count_tokens(documents(spark, texts), FILE).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.n_bytes == len(texts[r.doc_id].encode())
        assert r.n_tokens == len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids), texts[r.doc_id][:80]
        assert r.over_limit == (r.n_tokens > 512)


def test_null_empty_repeated_and_clashing_rows(spark):
    docs = with_clashing_columns(documents(spark, [None, "", "one", "one"], ids=[None, 1, 2, 2]))
    rows = sorted(map(tuple, count_tokens(docs, FILE).collect()), key=str)
    assert rows == sorted([(None, 0, 0, False), (1, 0, 0, False), (2, 3, 1, False), (2, 3, 1, False)], key=str)
    assert count_tokens(docs.limit(0), FILE).count() == 0
