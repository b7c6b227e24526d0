import random

import numpy as np
import xxhash

from cardsentry.llm import simhash
from cardsentry.llm.components import components
from tests.llm.helpers import ODD, documents, with_clashing_columns


def plain_fingerprint(text, size=3):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        dict.fromkeys(map(ord, "\t\n\v\f\r"), " ")).split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, distance):
    root = list(range(len(values)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in range(len(values)):
        for j in range(i):
            if bin(values[i] ^ values[j]).count("1") <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(values))]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    words = ["ab", "Cd", "É", "xy", "qq", "漢", "foo", "bar"]
    texts = [" ".join(draw.choices(words, k=draw.randrange(60))) for _ in range(120)]
    for i in range(80):  # made-up near copies: a long text with one changed word
        base = [words[(i % 4 + k * k) % 8] + str(k % 97) for k in range(400)]
        base[draw.randrange(400)] = "changed"
        texts.append(" ".join(base))
    texts += ODD
    rows = {r.doc_id: r for r in simhash.near_duplicates(with_clashing_columns(documents(spark, texts))).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [int(rows[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == plain_groups(prints, 2)


def test_tree_shards_miss_no_pair(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 100)
    monkeypatch.setattr(simhash, "LEAF", 16)
    draw = random.Random(9)
    seeds = [draw.getrandbits(64) for _ in range(500)]
    values = [draw.choice(seeds) ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(4))) for _ in range(1500)]
    values = sorted(set(values))
    signed = [(int(np.uint64(v).view(np.int64)),) for v in values]
    links = simhash.print_links(spark.createDataFrame(signed, "print long"), 2)
    roots = {r.node: r.root for r in components(links).collect()}
    groups = plain_groups(values, 2)
    got = [roots.get(s[0], s[0]) for s in signed]
    assert len(set(zip(got, groups))) == len(set(got)) == len(set(groups))


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (200, 150)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(61)} | {100: 100, 101: 100, 150: 150, 200: 150}


def test_null_ids_repeats_and_an_empty_table(spark):
    docs = documents(spark, ["a b c d", "a b c d", None, ""], ids=[4, 4, None, 9])
    rows = sorted((str(r.doc_id), str(r.component_id)) for r in simhash.near_duplicates(docs).collect())
    assert rows == [("4", "4"), ("4", "4"), ("9", "9"), ("None", "9")]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    texts = ["a b c d", "a b c d", "e f g h", "e f g h", "i j k l", "i j k l", "i j k l", "m n o p"]
    docs = documents(spark, texts, ids=[4, 4, None, None, None, 8, 7, None])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [("a b c d", 4), ("e f g h", None), ("i j k l", 7), ("m n o p", None)]


def test_a_column_of_any_name_keeps_its_values(spark):
    docs = documents(spark, ["a b c d", "a b c d", "other words here now"]).selectExpr("*", "'mine' AS near_copy_row", "'own' AS row")
    rows = simhash.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.near_copy_row, r["row"]) for r in rows) == [(0, "mine", "own"), (2, "mine", "own")]


def test_shards_stay_few_until_they_are_large():
    assert [round(simhash.shard_count(n)) for n in (0, 81_920, 4_000_000, 60_000_000, 2_000_000_000)] == [0, 10, 32, 32, 1000]
