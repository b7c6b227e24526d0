import pytest

from cardsentry.operators import sampling
from cardsentry.plans import sampling as jobs
from tests.conftest import assert_same, duck, spark_pdf

CASES = [
    (jobs.stratified_split, jobs.STRATIFIED_SPLIT_SQL),
    (jobs.undersample_training, jobs.UNDERSAMPLE_TRAINING_SQL),
    (jobs.out_of_fold_target_encoding, jobs.OUT_OF_FOLD_TARGET_ENCODING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(spark_pdf(job(spark, data_dir)), duck(data_dir, sql))


def test_split_sizes_and_partition_independence(spark):
    df = spark.range(0, 1003).selectExpr("id", "cast(id % 7 = 0 as int) as is_fraud")
    a = {r.id: r.split for r in sampling.stratified_split(df).collect()}
    b = {r.id: r.split for r in sampling.stratified_split(df.repartition(5)).collect()}
    assert a == b
    for label in (0, 1):
        ids = [i for i in range(1003) if (i % 7 == 0) == bool(label)]
        n_train = sum(1 for i in ids if a[i] == "train")
        assert n_train == int(0.8 * len(ids) + 0.5)


def test_three_way_split(spark):
    df = spark.range(0, 100).selectExpr("id", "0 as is_fraud")
    out = sampling.stratified_split(df, cuts=[("train", 3, 5), ("validation", 4, 5)])
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 60, "validation": 20, "test": 20}


def test_folds_non_empty(spark):
    df = spark.range(0, 5).selectExpr("id")
    assert sorted(r.fold for r in sampling.assign_folds(df).collect()) == [0, 1, 2, 3, 4]
