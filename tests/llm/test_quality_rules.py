import random
import re

from cardsentry.llm.quality_rules import apply_rules
from tests.llm.helpers import ODD, documents, with_clashing_columns


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_a_plain_version(spark):
    draw = random.Random(2)
    pool = ["a", "b", "The", "é#", "|", "\n", "\t", "\x0b", "x y", "漢字", "&&"]
    texts = [" ".join(draw.choices(pool[:draw.randrange(2, 12)], k=draw.randrange(80))) for _ in range(300)] + ODD
    rows = apply_rules(with_clashing_columns(documents(spark, texts))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = plain(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n, texts[r.doc_id]
        assert r.base_failed == (n[0] < 20 or 100 * n[4] > 30 * n[0])
        assert not (r.base_failed and r.kept)


def test_rules_keep_prose_and_reject_noise(spark):
    prose = " ".join(f"word{i} and others" for i in range(30))
    noise = " ".join(f"w{i}%%%" for i in range(60))
    rows = {r.doc_id: r.kept for r in apply_rules(documents(spark, [prose, noise, None, "short"])).collect()}
    assert rows == {0: True, 1: False, 2: False, 3: False}


def test_repeated_null_ids_and_an_empty_table(spark):
    docs = documents(spark, ["x", "x"], ids=[None, None])
    assert [r.kept for r in apply_rules(docs).collect()] == [False, False]
    assert apply_rules(docs.limit(0)).count() == 0
