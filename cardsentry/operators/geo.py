"""Point-in-polygon assignment of customers to regions.

Spark has no spatial join, so the join is an equi-join on grid cells: every
polygon's bounding box is expanded into the cells it covers, every point
falls in exactly one cell, and only the candidates sharing a cell are tested
exactly. The exact test counts ray crossings over each ring (an odd count is
inside) with an explicit on-edge check, all as native higher-order array
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CELL_DEGREES = 1.0


def _ring_expr(ring: str, x: str, y: str, mode: str) -> str:
    """SQL over one ring (array of [x, y]): crossing count or on-edge test."""
    n = f"size({ring})"
    x1, y1 = f"{ring}[i][0]", f"{ring}[i][1]"
    x2, y2 = f"{ring}[(i + 1) % {n}][0]", f"{ring}[(i + 1) % {n}][1]"
    if mode == "crossings":
        cond = (f"(({y1} > {y}) <> ({y2} > {y})) AND "
                f"({x} < {x1} + ({y} - {y1}) * ({x2} - {x1}) / ({y2} - {y1}))")
        return f"aggregate(sequence(0, {n} - 1), 0, (acc, i) -> acc + IF({cond}, 1, 0))"
    cond = (f"(({x2} - {x1}) * ({y} - {y1}) - ({y2} - {y1}) * ({x} - {x1}) = 0) AND "
            f"{x} BETWEEN least({x1}, {x2}) AND greatest({x1}, {x2}) AND "
            f"{y} BETWEEN least({y1}, {y2}) AND greatest({y1}, {y2})")
    return f"exists(sequence(0, {n} - 1), i -> {cond})"


def strictly_inside(polygon: str, x: str, y: str) -> Column:
    """True when (x, y) is strictly inside the outer ring and neither inside nor on any hole."""
    outer = f"{polygon}[0]"
    in_outer = (f"({_ring_expr(outer, x, y, 'crossings')}) % 2 = 1 "
                f"AND NOT ({_ring_expr(outer, x, y, 'edge')})")
    holes = (f"forall(slice({polygon}, 2, greatest(size({polygon}) - 1, 0)), h -> "
             f"({_ring_expr('h', x, y, 'crossings')}) % 2 = 0 AND NOT ({_ring_expr('h', x, y, 'edge')}))")
    return F.expr(f"size({polygon}) > 0 AND size({polygon}[0]) > 0 AND ({in_outer}) "
                  f"AND (size({polygon}) = 1 OR {holes})")


def polygon_cells(regions: DataFrame, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """One row per (region, polygon, covered grid cell); empty holes and polygons without an outline cover nothing."""
    polys = (regions.select("stusps", "name", F.posexplode("polygons").alias("poly_no", "polygon"))
             .filter("size(get(polygon, 0)) > 0").withColumn("polygon", F.filter("polygon", lambda ring: F.size(ring) > 0)))
    xs = F.expr("transform(polygon[0], p -> p[0])")
    ys = F.expr("transform(polygon[0], p -> p[1])")
    boxed = polys.select("stusps", "name", "poly_no", "polygon",
                         F.floor(F.array_min(xs) / cell).alias("x0"), F.floor(F.array_max(xs) / cell).alias("x1"),
                         F.floor(F.array_min(ys) / cell).alias("y0"), F.floor(F.array_max(ys) / cell).alias("y1"))
    return (boxed.withColumn("cell_x", F.explode(F.sequence("x0", "x1")))
            .withColumn("cell_y", F.explode(F.sequence("y0", "y1")))
            .select("cell_x", "cell_y", "stusps", "name", "poly_no", "polygon"))


def assign_regions(points: DataFrame, regions: DataFrame, key: str = "id", x: str = "longitude",
                   y: str = "latitude", cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Each point strictly inside some region, with that region (lowest code on overlaps).

    Points with a NULL coordinate, outside every region, or on a boundary get no row.
    """
    pts = (points.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
           .select(F.col(key).alias("_key"), F.col(x).alias("_x"), F.col(y).alias("_y"))
           .withColumn("cell_x", F.floor(F.col("_x") / cell))
           .withColumn("cell_y", F.floor(F.col("_y") / cell)))
    candidates = pts.join(polygon_cells(regions, cell), ["cell_x", "cell_y"], "inner")
    inside = candidates.filter(strictly_inside("polygon", "_x", "_y"))
    best = inside.groupBy("_key").agg(F.min(F.struct("stusps", "name")).alias("r"))
    return best.select(F.col("_key").alias(key), F.col("r.stusps").alias("state_code"),
                       F.col("r.name").alias("state_name"))


def _edges(regions: DataFrame, cell: float) -> DataFrame:
    """One row per edge of any ring and grid cell that its bounding box covers, with exact decimal ends."""
    exact = lambda point: [point[i].cast("decimal(15,9)") for i in (0, 1)]

    def edge(ring: Column, i: Column) -> Column:
        ends = [*exact(ring[i]), *exact(ring[(i + 1) % F.size(ring)])]
        return F.struct(*[c.alias(name) for c, name in zip(ends, ("x1", "y1", "x2", "y2"))])

    rings = regions.select("stusps", F.explode(F.flatten("polygons")).alias("ring")).where("size(ring) > 0")
    edges = rings.select("stusps", F.explode(F.transform(F.sequence(F.lit(0), F.size("ring") - 1), lambda i: edge(F.col("ring"), i))).alias("e"))
    cells = lambda a, b: F.explode(F.sequence(F.floor(F.least(a, b) / cell), F.floor(F.greatest(a, b) / cell)))
    return edges.select("stusps", "e.*").withColumn("cell_x", cells("x1", "x2")).withColumn("cell_y", cells("y1", "y2"))


def _edges_meet() -> Column:
    """Whether the edges ``a`` and ``b`` share a point: their boxes overlap, and neither lies wholly on one side of the other."""
    c = lambda side, name: F.col(f"{side}.{name}")

    def side(line: str, other: str, end: int) -> Column:
        dx, dy = c(line, "x2") - c(line, "x1"), c(line, "y2") - c(line, "y1")
        return F.signum(dx * (c(other, f"y{end}") - c(line, "y1")) - dy * (c(other, f"x{end}") - c(line, "x1")))

    overlap = [F.greatest(F.least(c("a", f"{v}1"), c("a", f"{v}2")), F.least(c("b", f"{v}1"), c("b", f"{v}2")))
               <= F.least(F.greatest(c("a", f"{v}1"), c("a", f"{v}2")), F.greatest(c("b", f"{v}1"), c("b", f"{v}2"))) for v in "xy"]
    return overlap[0] & overlap[1] & (side("a", "b", 1) * side("a", "b", 2) <= 0) & (side("b", "a", 1) * side("b", "a", 2) <= 0)


def neighbouring_regions(regions: DataFrame, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Pairs ``region`` and ``neighbour``, in both directions, whose areas share a point, edges and corners included.

    A hole isn't part of the area, but its edge is. Edges are compared exactly for coordinates of up to nine decimals.
    Areas without a common edge point still meet where one lies inside the other, which any corner of it tells.
    """
    edges = _edges(regions, cell)
    touching = edges.alias("a").join(edges.alias("b"), (F.col("a.cell_x") == F.col("b.cell_x")) & (F.col("a.cell_y") == F.col("b.cell_y"))
                                     & (F.col("a.stusps") < F.col("b.stusps"))).where(_edges_meet())
    corners = regions.select(F.col("stusps").alias("inner"), F.explode("polygons").alias("p")).where("size(get(p, 0)) > 0").select(
        "inner", F.expr("p[0][0][0]").alias("_x"), F.expr("p[0][0][1]").alias("_y"))
    placed = corners.withColumn("cell_x", F.floor(F.col("_x") / cell)).withColumn("cell_y", F.floor(F.col("_y") / cell))
    inside = placed.join(polygon_cells(regions.withColumn("name", F.lit("")), cell), ["cell_x", "cell_y"]).where("inner <> stusps").where(
        strictly_inside("polygon", "_x", "_y"))
    pairs = touching.select(F.col("a.stusps").alias("region"), F.col("b.stusps").alias("neighbour")).union(inside.select("inner", "stusps"))
    return pairs.union(pairs.select("neighbour", "region")).distinct()
