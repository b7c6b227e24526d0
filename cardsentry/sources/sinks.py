"""Writing tables: plain overwrite, load-if-empty, and reject tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return fs.exists(hpath)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a file that readers see only once it is complete."""
    fs, hpath = _fs_and_path(spark, path)
    unfinished = hpath.getParent().suffix(f"/.{hpath.getName()}")
    out = fs.create(unfinished, True)
    out.write(bytearray(text.encode()))
    out.close()
    fs.rename(unfinished, hpath)


def table_is_empty(spark: SparkSession, path: str) -> bool:
    """True when the table at ``path`` is absent or has no rows; an unreadable table raises."""
    return not path_exists(spark, path) or spark.read.parquet(path).isEmpty()


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def load_if_empty(df: DataFrame, path: str) -> bool:
    """Write ``df`` to ``path`` only when the target is absent or empty.

    Returns True when rows were written. Repeating the load never duplicates a
    dimension.
    """
    spark = df.sparkSession
    if not table_is_empty(spark, path):
        return False
    write_table(df, path)
    return True


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    partitions: int = 1) -> DataFrame:
    """Read a relational table; with ``partition_column`` the read is split into ranges."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                     mode: str = "append", batch_size: int = 1000) -> None:
    """Write rows to a relational table from the executors, ``batch_size`` rows per insert batch."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)
