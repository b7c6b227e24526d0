"""Region shapes from GeoJSON features.

Coordinates arrive as GeoJSON text; they are decoded by geometry type into
one uniform nested array: polygons -> rings -> points -> [x, y], x being
longitude.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.schemas import POLYGON, POLYGONS, STATE_SHAPES_FILE


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    """The features of a GeoJSON file in file order, with their coordinates as text."""
    properties, geometry = (STATE_SHAPES_FILE[c].dataType.simpleString() for c in ("properties", "geometry"))
    schema = f"features array<struct<properties:{properties},geometry:{geometry}>>"
    found = spark.read.schema(schema).json(path, multiLine=True).select(F.posexplode("features").alias("feature_no", "_f"))
    return found.select("feature_no", "_f.properties", "_f.geometry")


def type_state_shapes(features: DataFrame) -> DataFrame:
    """One row per region code with all its polygons.

    Features without a code, a name or a geometry are skipped. When a code
    appears on several kept features the one latest in the file replaces the
    earlier ones entirely.
    """
    props, geom = F.col("properties"), F.col("geometry")
    kept = features.filter(
        (F.length(F.coalesce(props["STUSPS"], F.lit(""))) > 0)
        & (F.length(F.coalesce(props["NAME"], F.lit(""))) > 0)
        & geom.isNotNull() & geom["coordinates"].isNotNull())
    gtype, text = geom["type"], geom["coordinates"]
    polygons = (F.when(gtype == "Polygon", F.array(F.from_json(text, POLYGON)))
                .when(gtype == "MultiPolygon", F.from_json(text, POLYGONS)))
    shaped = kept.select(
        "feature_no",
        props["STUSPS"].alias("stusps"), props["NAME"].alias("name"),
        props["STATEFP"].alias("statefp"), gtype.alias("geometry_type"),
        polygons.alias("polygons"))
    latest = (shaped.groupBy("stusps")
              .agg(F.max_by(F.struct("name", "statefp", "geometry_type", "polygons"),
                            "feature_no").alias("f")))
    return latest.select("stusps", "f.name", "f.statefp", "f.geometry_type", "f.polygons")
