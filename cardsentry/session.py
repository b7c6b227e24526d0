"""Session construction and the shared working folder.

Jobs that persist tables, bundles or streaming checkpoints write under the
folder named by ``spark.checkpoint.dir``. On a cluster that setting points at
shared storage; it is only filled in here when a session has none (local
runs and tests).
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", app: str = "cardsentry",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC: every time in the data is UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def large_state(spark: SparkSession):
    """Streams started inside keep their state on the executors' disks instead of in memory; other streams keep their store."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, written tables and model bundles.

    This is the value of ``spark.checkpoint.dir`` itself, so a later session
    with the same setting finds what an earlier one saved. Only a local run may
    leave it unset; it then gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that driver and executors share")
        current = tempfile.mkdtemp(prefix="cardsentry-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def scoped_dir(spark: SparkSession, *parts: str, source: str | None = None) -> str:
    """A folder under the working folder, keyed by the source data folder.

    Outputs derived from different source folders never overwrite each other.
    """
    base = work_dir(spark)
    if source is not None:
        place = source.rstrip("/") if ":/" in source else os.path.abspath(source)
        tag = hashlib.sha1(place.encode()).hexdigest()[:12]
        base = f"{base}/cardsentry/{tag}"
    else:
        base = f"{base}/cardsentry"
    return "/".join([base, *parts])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it in the shared working folder and return the stored rows.

    The rows are kept as Parquet: later steps read only the columns they use, and Spark adapts partitions, joins and skewed
    keys while it writes them, which it does not do for a frame that is persisted.
    """
    path = scoped_dir(df.sparkSession, "steps", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
