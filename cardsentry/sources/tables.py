"""Reading source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.schemas import SOURCE_SCHEMAS
from cardsentry.sources.sinks import path_exists


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema (never inferred)."""
    reader = spark.read
    schema = SOURCE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def source_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    return path_exists(spark, table_path(data_dir, name))


def read_csv_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV export by header name and cast each column to its declared type.

    Every column is read as text first and bound by name, so column order in the
    file does not matter; a leading byte-order mark on the header is removed.
    Quoted values may hold quotes (doubled), commas and line breaks and keep their outer
    spaces; values of white space alone become NULL, and so do values that do not convert.
    A file is read by one task, so large exports should come as several files in a folder.
    """
    raw = spark.read.options(header=True, inferSchema=False, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False,
                             ignoreTrailingWhiteSpace=False).csv(path)
    renamed = raw.toDF(*[c.lstrip("﻿").strip() for c in raw.columns])
    cols = []
    for field in schema.fields:
        if field.name in renamed.columns:
            text = F.when(~F.col(field.name).rlike(r"^\s*$"), F.col(field.name))
            cols.append((text if field.dataType.simpleString() == "string"
                         else text.try_cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return renamed.select(*cols)
