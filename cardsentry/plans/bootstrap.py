"""First start: from exported source files to loaded tables, the customer map and the views."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators.profile import distinct_profile
from cardsentry.plans import geography, loading
from cardsentry.plans.streams import rollup_sink
from cardsentry.schemas import SOURCE_SCHEMAS
from cardsentry.sources.regions import read_regions
from cardsentry.sources.sinks import load_if_empty, path_exists
from cardsentry.sources.tables import read_csv_table, table_path
from cardsentry.streaming.rollups import create_tables, resolved_rollups

log = logging.getLogger(__name__)
TABLES = ["cardholders", "cards", "merchants", "payments", "fraud_labels"]


def import_files(spark: SparkSession, files: str, data_dir: str) -> None:
    """Turn the exports ``<table>.csv`` and ``state_shapes.geojson`` in ``files`` into the source tables of ``data_dir``.

    Columns are matched by name and read with their declared types. Tables that hold rows already stay as they are. A missing
    table file is skipped with a notice and leaves an empty table; without the region file the import fails.
    """
    if not path_exists(spark, f"{files}/state_shapes.geojson"):
        raise FileNotFoundError(f"region file {files}/state_shapes.geojson is missing")
    for name in TABLES:
        path = f"{files}/{name}.csv"
        if path_exists(spark, path):
            rows = read_csv_table(spark, path, SOURCE_SCHEMAS[name])
        else:
            log.warning("source file %s is missing; %s stays empty", path, name)
            rows = spark.createDataFrame([], SOURCE_SCHEMAS[name])
        load_if_empty(rows, table_path(data_dir, name))
    load_if_empty(read_regions(spark, f"{files}/state_shapes.geojson"), table_path(data_dir, "state_shapes"))


def first_start(spark: SparkSession, files: str, data_dir: str) -> DataFrame:
    """Load all source files, place customers in regions, create the views, and report what each table holds.

    One row per column of each table: its rows, its non-NULL values and its different values.
    """
    import_files(spark, files, data_dir)
    tables = {"cardholders": loading.load_cardholders, "cards": loading.load_cards, "merchants": loading.load_merchants,
              "payments": loading.load_payments, "fraud_labels": loading.load_fraud_labels, "regions": loading.load_state_shapes,
              "customer_states": geography.map_customers_to_states, "vw_customer_marketing": geography.customer_marketing_view}
    create_tables(spark, rollup_sink(spark, data_dir))
    resolved_rollups(spark, rollup_sink(spark, data_dir))
    reports = [distinct_profile(load(spark, data_dir).drop("updated_at")).withColumn("table_name", F.lit(name)) for name, load in tables.items()]
    return reduce(DataFrame.unionByName, reports).select("table_name", "column_name", "row_count", "non_null_count", "distinct_count")
