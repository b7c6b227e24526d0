import os
import subprocess
import sys

from pyspark.sql import functions as F

from cardsentry.session import cut_lineage, scoped_dir

JOB = """
import sys
from cardsentry.plans import streams
from cardsentry.session import build_session
spark = build_session("local[2]", shuffle_partitions=2, extra={"spark.checkpoint.dir": sys.argv[1], "spark.driver.memory": "1g"})
rows = streams.payment_ledger_stream(spark, sys.argv[2])
print("ROWS", rows.count(), rows.agg({"processed_at": "max"}).first()[0])
"""


def test_a_second_session_resumes_from_what_the_first_one_saved(sf001, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": root}
    runs = [subprocess.run([sys.executable, "-c", JOB, str(tmp_path), sf001], env=env, capture_output=True, text=True, timeout=300)
            .stdout.rpartition("ROWS")[2] for _ in range(2)]
    assert runs[0].strip() and runs[0] == runs[1]  # processed_at shows that no delivery was written again


def test_remote_folders_do_not_depend_on_where_the_driver_runs(spark, tmp_path, monkeypatch):
    first = scoped_dir(spark, "tables", source="hdfs://store/data/")
    monkeypatch.chdir(tmp_path)
    assert scoped_dir(spark, "tables", source="hdfs://store/data") == first


def test_stored_rows_come_in_as_many_partitions_as_they_fill(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        stored = cut_lineage(spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count())
        assert stored.rdd.getNumPartitions() < 16
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, stored.collect())) == [(k, 10) for k in range(100)]
