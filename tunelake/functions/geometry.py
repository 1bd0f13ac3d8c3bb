"""Point-in-polygon tests over a grid, as JVM-side column expressions.

Rings are arrays of ``struct<lat: double, lon: double>`` vertices, taken as
plane coordinates (lon as x, lat as y, no wrap at 180). A point is inside
when it lies on an edge or vertex, or when a ray cast from it to the right
crosses the ring's edges an odd number of times (even-odd rule).

The grid spares a point all edges but those near its cell. Add to the crossings
of the ray, for both ends of every edge, 1 if that end lies above the point and
beyond the cell's right border. Each vertex ends two edges, so this adds an even
number. But now an edge that does not touch the cell adds the same number
wherever in the cell the point lies: 1 if it runs above the cell and across the
line of its right border, else an even number. These are counted once per cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RING_SCHEMA = "array<struct<lat: double, lon: double>>"


def parse_ring(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, RING_SCHEMA)


def ring_edges(rings: DataFrame, keys: list[str], ring: str = "ring") -> DataFrame:
    """``keys`` and the ends x1, y1, x2, y2 of every edge. The last vertex is
    joined to the first; vertices without both coordinates are left out."""
    known = rings.select(*keys, F.filter(ring, lambda v: v["lat"].isNotNull() & v["lon"].isNotNull()).alias("a"))
    after = F.concat(F.slice("a", 2, F.greatest(F.size("a") - 1, F.lit(0))), F.slice("a", 1, 1))
    edges = known.withColumn("b", after).select(*keys, F.explode(F.arrays_zip("a", "b")).alias("edge"))
    return edges.select(*keys, F.col("edge.a.lon").alias("x1"), F.col("edge.a.lat").alias("y1"),
                        F.col("edge.b.lon").alias("x2"), F.col("edge.b.lat").alias("y2"))


def ring_cells(edges: DataFrame, keys: list[str], cell: float) -> DataFrame:
    """The grid cells that each ring touches or covers: ``keys``, cx, cy, the
    ``edges`` that touch the cell, and ``odd``, whether the others add an odd number.

    ``cell`` is the width of a cell, a power of two, so that borders are exact.
    """
    def first(v) -> Column:  # the first cell that reaches v, its borders included
        return F.ceil(F.col(v) / cell) - 1

    def last(v) -> Column:
        return F.floor(F.col(v) / cell)

    edges = edges.withColumns({"left": F.least("x1", "x2"), "right": F.greatest("x1", "x2"),
                               "low": F.least("y1", "y2"), "high": F.greatest("y1", "y2"),
                               "edge": F.struct("x1", "y1", "x2", "y2")})
    column = F.explode(F.sequence(first("left"), last("right"))).alias("cx")
    touched = edges.select(*keys, "low", "high", "edge", column).select(
        *keys, "cx", F.explode(F.sequence(first("low"), last("high"))).alias("cy"), "edge", F.lit(0).alias("across"))
    end = F.ceil(F.col("right") / cell) - 2
    across = edges.where(end >= first("left")).select(
        *keys, F.explode(F.sequence(first("left"), end)).alias("cx"), first("low").alias("cy"),
        F.lit(None).cast(edges.schema["edge"].dataType).alias("edge"), F.lit(1).alias("across"))
    box = edges.groupBy(*keys).agg(F.min("left").alias("left"), F.max("right").alias("right"),
                                   F.min("low").alias("low"), F.max("high").alias("high"))
    covered = box.select(*keys, "low", "high", column).select(
        *keys, "cx", F.explode(F.sequence(first("low"), last("high"))).alias("cy"),
        F.lit(None).cast(edges.schema["edge"].dataType).alias("edge"), F.lit(0).alias("across"))
    cells = touched.union(across).union(covered).groupBy(*keys, "cx", "cy").agg(
        F.collect_list("edge").alias("edges"), F.sum("across").alias("across"))
    higher = Window.partitionBy(*keys, "cx").orderBy(F.desc("cy")).rowsBetween(Window.unboundedPreceding, -1)
    odd = F.coalesce(F.sum("across").over(higher), F.lit(0)) % 2 == 1
    return cells.select(*keys, "cx", "cy", "edges", odd.alias("odd")).where((F.size("edges") > 0) | F.col("odd"))


def point_in_ring(cell: float, lat: str = "lat", lon: str = "lon") -> Column:
    """Whether (lat, lon) lies inside or on the ring of its row's grid cell (see ``ring_cells``)."""
    x, y, border = F.col(lon), F.col(lat), (F.col("cx") + 1) * cell

    def on_edge(e: Column) -> Column:
        return (((e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"]) == 0)
                & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
                & y.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))

    def added(e: Column) -> Column:
        meets = F.when((e["y1"] > y) != (e["y2"] > y),
                       x < (e["x2"] - e["x1"]) * (y - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]).otherwise(False)
        ends = [(e[f"x{i}"] > border) & (e[f"y{i}"] > y) for i in (1, 2)]
        return meets.cast("int") + ends[0].cast("int") + ends[1].cast("int")

    count = F.aggregate("edges", F.col("odd").cast("int"), lambda total, e: total + added(e))
    return F.exists("edges", on_edge) | (count % 2 == 1)
