"""Customer geography: region map, coverage, marketing view and regional fraud rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions import age_group, debt_to_income
from cardsentry.operators.geo import assign_regions
from cardsentry.plans.inputs import (LABELLED_PAYMENTS_SQL_CTE, TYPED_CARDHOLDERS_SQL,
                                     TYPED_CARDS_SQL, Inputs)
from cardsentry.session import scoped_dir
from cardsentry.sources.sinks import write_table
from cardsentry.sources.tables import source_exists

MARKETING_COLUMNS = ["client_id", "current_age", "age_group", "gender", "address", "latitude",
                     "longitude", "per_capita_income", "yearly_income", "total_debt", "dti_ratio",
                     "credit_score", "num_credit_cards", "state_code", "state_name", "card_id",
                     "card_brand", "card_type", "credit_limit"]


def region_map(src: Inputs) -> DataFrame:
    """Cardholder -> region assignments (no write)."""
    mapped = assign_regions(src.cardholders, src.regions)
    return mapped.select(F.col("id").alias("client_id"), "state_code", "state_name")


def map_customers_to_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the cardholder-to-region map table and return it."""
    src = Inputs(spark, data_dir)
    path = scoped_dir(spark, "tables", "user_state_map", source=data_dir)
    write_table(region_map(src).withColumn("updated_at", F.current_timestamp()), path)
    return spark.read.parquet(path)


def region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cardholders with coordinates, how many were placed in a region, and how many were not."""
    src = Inputs(spark, data_dir)
    mapped = region_map(src).select(F.col("client_id").alias("id"), F.lit(1).alias("_mapped"))
    both = src.cardholders.select("id", "latitude", "longitude").join(mapped, "id", "left").agg(
        F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("users_with_point"),
        F.count("_mapped").alias("mapped_users"))
    return both.select("users_with_point", "mapped_users",
                       (F.col("users_with_point") - F.col("mapped_users")).alias("unmapped_users"))


def marketing_view(cardholders: DataFrame, state_map: DataFrame, cards: DataFrame) -> DataFrame:
    """Each cardholder with age band, debt ratio, region and each owned card."""
    card_cols = cards.select(F.col("client_id").alias("id"), F.col("id").alias("card_id"),
                             "card_brand", "card_type", "credit_limit")
    joined = (cardholders.join(state_map.select(F.col("client_id").alias("id"), "state_code", "state_name"),
                               "id", "left")
              .join(card_cols, "id", "left"))
    return joined.select(
        F.col("id").alias("client_id"), "current_age", age_group(F.col("current_age")).alias("age_group"),
        "gender", "address", "latitude", "longitude", "per_capita_income", "yearly_income", "total_debt",
        debt_to_income(F.col("total_debt"), F.col("yearly_income"), scale=5).alias("dti_ratio"),
        "credit_score", "num_credit_cards", "state_code", "state_name", "card_id", "card_brand",
        "card_type", "credit_limit")


def register_views(spark: SparkSession, tables: dict[str, DataFrame | None]) -> list[str]:
    """Register each table as a temporary view; name every missing input instead of failing silently."""
    missing = [name for name, df in tables.items() if df is None]
    if missing:
        raise ValueError(f"cannot register views, missing input tables: {', '.join(sorted(missing))}")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def customer_marketing_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marketing view, registered as vw_customer_marketing."""
    src = Inputs(spark, data_dir)
    missing = [n for n in ("cardholders", "cards", "state_shapes") if not source_exists(spark, data_dir, n)]
    if missing:
        raise ValueError(f"marketing view inputs are missing: {', '.join(missing)}")
    view = marketing_view(src.cardholders, region_map(src), src.cards)
    register_views(spark, {"vw_customer_marketing": view})
    return spark.table("vw_customer_marketing")


def customer_state_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rates of labelled payments by the cardholder's mapped region (NULL when unmapped)."""
    src = Inputs(spark, data_dir)
    rows = src.labelled.select("id", "client_id", "is_fraud").join(region_map(src), "client_id", "left")
    agg = rows.groupBy("state_code").agg(
        F.count_distinct("client_id").alias("clients"), F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("is_fraud") == 1).alias("frauds"))
    return agg.select("state_code", "clients", "payments", "frauds",
                      (F.col("frauds") / F.col("payments")).cast("double").alias("fraud_rate"))


# Reference SQL (DuckDB): ray casting over exploded ring edges.
REGION_MAP_SQL = TYPED_CARDHOLDERS_SQL + """,
kept AS (
  SELECT feature_no, properties.STUSPS AS stusps, properties.NAME AS name, geometry
  FROM state_shapes
  WHERE coalesce(length(properties.STUSPS), 0) > 0 AND coalesce(length(properties.NAME), 0) > 0
    AND geometry IS NOT NULL AND geometry.coordinates IS NOT NULL
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stusps ORDER BY feature_no DESC) AS rn FROM kept)
  WHERE rn = 1
),
polys AS (
  SELECT stusps, name, unnest(CASE WHEN geometry.type = 'Polygon'
                                    THEN [json_transform(geometry.coordinates, '[[["DOUBLE"]]]')]
                                    ELSE json_transform(geometry.coordinates, '[[[["DOUBLE"]]]]') END) AS poly,
         generate_subscripts(CASE WHEN geometry.type = 'Polygon'
                                  THEN [json_transform(geometry.coordinates, '[[["DOUBLE"]]]')]
                                  ELSE json_transform(geometry.coordinates, '[[[["DOUBLE"]]]]') END, 1) AS poly_no
  FROM latest
),
rings AS (SELECT stusps, name, poly_no, unnest(poly) AS ring, generate_subscripts(poly, 1) AS ring_no FROM polys),
pts AS (SELECT stusps, name, poly_no, ring_no, ring, unnest(ring) AS p1, generate_subscripts(ring, 1) AS k FROM rings),
edges AS (
  SELECT stusps, name, poly_no, ring_no, p1[1] AS x1, p1[2] AS y1,
         ring[(k % len(ring)) + 1][1] AS x2, ring[(k % len(ring)) + 1][2] AS y2
  FROM pts
),
users AS (SELECT id, longitude AS x, latitude AS y FROM typed_cardholders
          WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
ring_tests AS (
  SELECT u.id, e.stusps, e.name, e.poly_no, e.ring_no,
         sum(CASE WHEN ((e.y1 > u.y) <> (e.y2 > u.y))
                   AND u.x < e.x1 + (u.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) AS crossings,
         bool_or((e.x2 - e.x1) * (u.y - e.y1) - (e.y2 - e.y1) * (u.x - e.x1) = 0
                 AND u.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND u.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
  FROM users u CROSS JOIN edges e
  GROUP BY u.id, e.stusps, e.name, e.poly_no, e.ring_no
),
poly_tests AS (
  SELECT id, stusps, name, poly_no,
         bool_and(CASE WHEN ring_no = 1 THEN crossings % 2 = 1 AND NOT on_edge
                       ELSE crossings % 2 = 0 AND NOT on_edge END) AS inside
  FROM ring_tests GROUP BY id, stusps, name, poly_no
),
region_map AS (
  SELECT id AS client_id, min(stusps) AS state_code, arg_min(name, stusps) AS state_name
  FROM poly_tests WHERE inside GROUP BY id
)"""

REGION_COVERAGE_SQL = "WITH " + REGION_MAP_SQL + """
SELECT (SELECT count(*) FROM typed_cardholders WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
         AS users_with_point,
       (SELECT count(*) FROM region_map) AS mapped_users,
       (SELECT count(*) FROM typed_cardholders WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
         - (SELECT count(*) FROM region_map) AS unmapped_users"""

CUSTOMER_MARKETING_VIEW_SQL = "WITH " + REGION_MAP_SQL + "," + TYPED_CARDS_SQL + """
SELECT h.id AS client_id, h.current_age,
       CASE WHEN h.current_age < 20 THEN '<20' WHEN h.current_age < 30 THEN '20s'
            WHEN h.current_age < 40 THEN '30s' WHEN h.current_age < 50 THEN '40s'
            WHEN h.current_age < 60 THEN '50s' ELSE '60+' END AS age_group,
       h.gender, h.address, h.latitude, h.longitude, h.per_capita_income, h.yearly_income, h.total_debt,
       CASE WHEN h.yearly_income IS NULL OR h.yearly_income = 0 THEN NULL
            ELSE round(h.total_debt::DOUBLE / h.yearly_income, 5) END AS dti_ratio,
       h.credit_score, h.num_credit_cards, m.state_code, m.state_name, c.id AS card_id, c.card_brand,
       c.card_type, c.credit_limit
FROM typed_cardholders h
LEFT JOIN region_map m ON m.client_id = h.id
LEFT JOIN typed_cards c ON c.client_id = h.id"""

CUSTOMER_STATE_FRAUD_RATES_SQL = "WITH " + LABELLED_PAYMENTS_SQL_CTE + "," + REGION_MAP_SQL + """
SELECT m.state_code, count(DISTINCT l.client_id) AS clients, count(*) AS payments,
       count(*) FILTER (WHERE l.is_fraud = 1) AS frauds,
       (count(*) FILTER (WHERE l.is_fraud = 1))::DOUBLE / count(*) AS fraud_rate
FROM labelled l LEFT JOIN region_map m ON m.client_id = l.client_id
GROUP BY m.state_code"""

MAP_CUSTOMERS_TO_STATES_SQL = "WITH " + REGION_MAP_SQL + " SELECT client_id, state_code, state_name FROM region_map"
