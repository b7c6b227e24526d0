import random

import numpy as np

from cardsentry.llm import decontaminate
from cardsentry.llm.decontaminate import FEWEST, drop_contaminated, edit_distance, edits_allowed, find_passages
from tests.llm.helpers import ODD, documents, with_clashing_columns


def made_up(seed=1):
    """Made-up items, and texts that hold one each with up to the allowed number of edited words."""
    draw = random.Random(seed)
    common = ["the", "of", "and", "to", "in"]
    word = lambda: draw.choice(common) if draw.random() < 0.4 else "".join(draw.choices("abdeiknorst", k=draw.randrange(3, 7)))
    items = [" ".join(word() for _ in range(draw.randrange(12, 60))) for _ in range(60)]
    texts, truth = [], []
    for k in range(400):
        item = items[k % 60].split()
        for _ in range(draw.randrange(edits_allowed(len(item)) + 1)):
            at = draw.randrange(len(item))
            item[at:at + draw.choice([0, 1, 1])] = [word()] * draw.choice([0, 1])
        texts.append(" ".join([word() for _ in range(draw.randrange(80))] + item + [word() for _ in range(draw.randrange(80))]).title())
        truth.append(k % 60)
    clean = [" ".join(word() for _ in range(200)) for _ in range(200)]
    return items, texts + clean, truth


def table(spark, items):
    return spark.createDataFrame(list(enumerate(items)), "item_id long, text string")


def test_recall_against_all_comparisons_and_no_false_match(spark):
    items, texts, _ = made_up()
    split = lambda t: np.array(t.lower().split())
    truth = set()
    for i, text in enumerate(texts):
        for k, item in enumerate(items):
            words = split(item)
            if len(set(words) & set(split(text))) >= 0.5 * len(set(words)) and edit_distance(words, split(text))[0] <= edits_allowed(len(words)):
                truth.add((i, k))
    rows = find_passages(with_clashing_columns(documents(spark, texts + ODD)), table(spark, items)).collect()
    found = {(r.doc_id, r.item_id) for r in rows}
    assert len(rows) == len(found) and found <= truth and len(truth) >= 380
    assert len(found) >= 0.95 * len(truth)
    assert all(r.similarity >= 0.8 for r in rows)


def test_blocks_of_items_give_the_same_matches(spark, monkeypatch):
    items, texts, _ = made_up(3)
    docs = documents(spark, texts[:60])
    whole = {tuple(r) for r in find_passages(docs, table(spark, items)).select("doc_id", "item_id", "edits").collect()}
    monkeypatch.setattr(decontaminate, "ITEMS", 20)
    parts = {tuple(r) for r in find_passages(docs, table(spark, items)).select("doc_id", "item_id", "edits").collect()}
    assert len(whole ^ parts) <= 0.05 * len(whole)


def test_clean_rows_stay_and_odd_tables_work(spark):
    item = "what is the name of the largest moon of the ringed planet"
    docs = documents(spark, [f"so {item} then", None, "", "the name of a moon", item.upper()], ids=[0, 1, None, 3, 4])
    items = table(spark, [item, None, "", "a b", item])
    assert sorted(str(r.doc_id) for r in drop_contaminated(docs, items).collect()) == ["1", "3", "None"]
    assert find_passages(docs, items.limit(0)).count() == 0 and find_passages(docs.limit(0), items).count() == 0
    assert FEWEST == 5


def test_scripts_without_spaces_and_short_items(spark):
    items = ["太阳系中最大的行星是哪一颗？它有多少颗卫星？", "日本で一番高い山は何ですか", "ประเทศไทยมีกี่จังหวัด", "Who wrote Hamlet?", "最高峰"]
    texts = [f"前文，{items[0]}后文", f"問い：{items[1].replace('高', '長')}。", f"ถาม {items[2]} ตอบ", "So: who wrote 'Hamlet'? He did.", "世界最高峰在哪里",
             "Who never wrote Hamlet?", "太阳很大，行星很多", "最高的山峰"]
    rows = find_passages(documents(spark, texts), table(spark, items)).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in rows) == [(0, 0, 0), (1, 1, 1), (2, 2, 0), (3, 3, 0), (4, 4, 0)]
    assert sorted(r.doc_id for r in drop_contaminated(documents(spark, texts), table(spark, items[3:])).collect()) == [0, 1, 2, 5, 6, 7]


def test_items_without_an_id_are_found(spark):
    items = ["one two three four five six", "seven eight nine ten eleven twelve", "red green"]
    benchmark = spark.createDataFrame([(None, items[0]), (4, items[1]), (None, items[2])], "item_id long, text string")
    found = find_passages(documents(spark, [*items, "none of these words is there"]), benchmark).collect()
    assert sorted((r.doc_id, r.item_id or 0) for r in found) == [(0, 0), (1, 4), (2, 0)]
    assert [r.doc_id for r in drop_contaminated(documents(spark, [*items, "none of these words is there"]), benchmark).collect()] == [3]


def test_a_single_word_drops_only_whole_lines_and_sentences(spark):
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "是")], "item_id long, text string")
    texts = ["yes it is plain language", "He asked. Yes! Then he left.", "one\nYES\ntwo", "他是老师", "他来了。是。", None, ""]
    assert sorted(r.doc_id for r in drop_contaminated(documents(spark, texts), benchmark).collect()) == [0, 3, 5, 6]
