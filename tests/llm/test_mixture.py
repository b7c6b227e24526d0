import random
from collections import Counter

import numpy as np

from cardsentry.llm import mixture
from cardsentry.llm.mixture import mix, mixture_shares, split_quotas, targets
from tests.llm.helpers import ODD, documents, with_clashing_columns


def test_targets_stop_at_twice_the_size():
    assert targets([100, 100, 100]) == [200.0, 250 / 3, 500 / 3]
    assert targets([10, 1000, 1000])[0] == 20
    assert abs(sum(targets([5, 70, 900, 3, 2])) - 1.5 * 980) < 1e-9
    assert targets([]) == [] and targets([0, 0]) == [0, 0]


def test_sources_come_near_their_targets(spark):
    draw = random.Random(1)
    sources = [draw.choice(["a", "a", "a", "b", "c", "é", None]) for _ in range(3000)]
    texts = ["w " * int(draw.lognormvariate(4, 1)) for _ in sources] + ODD
    docs = with_clashing_columns(documents(spark, texts, source=sources + ["a"] * len(ODD)))
    rows = mixture_shares(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert rows and sorted(map(tuple, rows)) == sorted(map(tuple, mixture_shares(docs.repartition(7)).collect()))
    taken, size, target = Counter(), Counter(), {}
    for r in rows:
        source = (sources + ["a"] * len(ODD))[r.doc_id]
        assert r.size == len((texts[r.doc_id] or "").split()) or r.doc_id >= len(sources)
        assert r.taken in (0, r.size, 2 * r.size)
        taken[source] += r.taken
        size[source] += r.size
        target[source] = r.target
    order = sorted(size, key=lambda s: (s is None, s or ""))
    assert [target[s] for s in order] == targets([size[s] for s in order])
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in order)


def test_quotas_are_split_exactly():
    quotas = np.array([1000, 0, 37, 5])
    parts = split_quotas(quotas, 7, 0)
    assert (sum(parts) == quotas).all() and len(parts) == 7
    assert max(p.sum() for p in parts) - min(p.sum() for p in parts) <= 3


def test_the_mix_repeats_rows_as_planned(spark, monkeypatch):
    monkeypatch.setattr(mixture, "SHARD_WORDS", 300)
    docs = documents(spark, [f"word {i} " * (i % 9) for i in range(400)], source=["x", "y"] * 200)
    planned = {r.doc_id: r.taken // r.size if r.size else 0 for r in mixture_shares(docs).collect()}
    rows = mix(docs).collect()
    assert Counter(r.doc_id for r in rows) == Counter({k: n for k, n in planned.items() if n})
    assert len({r.mix_shard for r in rows}) > 5


def test_null_ids_repeats_and_an_empty_table(spark):
    docs = documents(spark, ["a b", "a b", None], ids=[None, None, 3])
    assert mixture_shares(docs).count() == 3
    assert mixture_shares(docs.limit(0)).count() == 0 and mix(docs.limit(0)).count() == 0


def test_null_and_repeated_ids_take_no_more_than_planned(spark):
    texts = [f"word{i} " * 10 if i % 2 else "" for i in range(600)]
    docs = documents(spark, texts, ids=[None] * 300 + [5] * 300, source=["a", "b", "c"] * 200)
    planned = sum(r.taken for r in mixture_shares(docs).collect())
    texts = [r.text for r in mix(docs).collect()]
    assert all(texts) and sum(len(t.split()) for t in texts) == planned
    assert abs(planned - 1.5 * 3000) <= 30


def test_columns_keep_their_names_and_values(spark):
    docs = documents(spark, [f"some words {i}" for i in range(50)])
    for name in ("shards", "block", "row", "copy", "number", "mix_shard", "in_source"):
        docs = docs.selectExpr("*", f"'clash' AS {name}")
    rows = mix(with_clashing_columns(docs)).collect()
    assert rows and all(r["shards"] == r["block"] == r["row"] == r["size"] == r["key"] == "clash" for r in rows)
    assert all(isinstance(r.mix_shard, int) for r in rows)


def test_parts_of_the_tree_agree_with_the_whole(spark, monkeypatch):
    monkeypatch.setattr(mixture, "SUBTREE", 3)
    quotas = np.array([40, 0, 7, 13])
    rows = mixture.shard_positions(spark, quotas, 11, 5).collect()
    assert Counter((r.number, r.position) for r in rows) == Counter((k, i) for k, n in enumerate(quotas) for i in range(n))
    whole = split_quotas(quotas, 11, 5)
    assert Counter((r.shard, r.number) for r in rows) == Counter({(s, k): n for s, q in enumerate(whole) for k, n in enumerate(q) if n})
