import random

from corpus_pipeline import STAGES, run
from tests.llm.helpers import documents


def test_every_stage_acts_and_clean_documents_stay(spark, tmp_path):
    draw = random.Random(1)
    word = lambda: "".join(draw.choices("abdegiklmnorst", k=5))
    prose = lambda n: " ".join(word() for _ in range(n))
    clean = [prose(60) for _ in range(240)]
    toxic = [" ".join([prose(20), "zzrude qqmean", prose(20)]) for _ in range(80)]  # made-up words that stand for insults
    passage, item, around = prose(60), prose(25), [c + prose(70) + c for c in "uvyz"]
    texts = clean + toxic + [clean[0], f"{around[0]} {passage} {around[1]}", f"{around[2]} {passage} {around[3]}", f"{prose(30)} {item} {prose(30)}", None]
    n = len(clean) + len(toxic)
    documents(spark, texts, source=["a", "b"] * (len(texts) // 2) + ["a"] * (len(texts) % 2)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= len(clean))) for i in range(n)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = docs.columns, [set(range(len(texts)))]
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.collect()})
    assert kept[1] == kept[0] - set(range(len(clean), n))
    assert kept[2] == kept[1] - {n} and kept[3] == kept[2]
    assert kept[4] == kept[3] - {n + 3}
    left = {r.doc_id: r.text for r in docs.collect()}
    assert left[1] == clean[1] and left[n + 1] == around[0] + around[1] and left[n + 2] == around[2] + around[3] and left[n + 4] is None
    mixed = run(spark, str(tmp_path))
    assert "mix_shard" in mixed.columns and {r.doc_id for r in mixed.collect()} <= kept[4]


def test_texts_stored_twice_stay_once(spark, tmp_path):
    draw = random.Random(2)
    prose = [" ".join("".join(draw.choices("abdegiklmnorst", k=5)) for _ in range(60)) for _ in range(6)]
    texts, ids = prose + [prose[0], prose[5], prose[5]], [0, 1, 2, 3, 4, None, 0, None, None]
    documents(spark, texts, ids=ids, source=["a"] * len(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted(r.text for r in docs.collect()) == sorted(prose)
