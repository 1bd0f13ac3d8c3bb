"""Enrichment joins: country from border polygons, tags from saved replies.

Country lookup works on distinct points, never on rows: each distinct
(latitude, longitude) is matched to the border rings that touch or cover its
grid cell (an equi-join on the cell, no nested loop), tested exactly against
the edges in that cell, and the result joined back to the rows.

Lookups keep every row. Rows without a usable key (null or NaN coordinates,
null names) get a salted join key so they spread over all partitions instead
of landing on one; hot keys on the large side are split by adaptive
execution's skew-join handling, and small dimension sides are turned into
broadcasts at runtime when their measured size allows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.geometry import parse_ring, point_in_ring, ring_cells, ring_edges
from tunelake.functions.numeric import present


def _valid_point(df: DataFrame, lat: str, lon: str) -> Column:
    return present(df, lat) & present(df, lon)


def border_edges(borders: DataFrame) -> DataFrame:
    """The edges of each distinct ring: ring_id, country and both ends."""
    rings = borders.select("country", "ring").distinct()
    return ring_edges(rings.select(F.xxhash64("country", "ring").alias("ring_id"), "country", parse_ring("ring").alias("ring")),
                      ["ring_id", "country"])


def cell_width(edges: DataFrame, per_cell: int = 8, least: float = 0.125, most: float = 8.0) -> float:
    """The width in degrees, a power of two, at which a cell on a border holds about
    ``per_cell`` edges: the more detailed the borders, the finer the grid."""
    length = F.avg(F.greatest(F.abs(F.col("x2") - F.col("x1")), F.abs(F.col("y2") - F.col("y1"))))
    wanted = per_cell * (edges.agg(length).first()[0] or most)
    return 2.0 ** math.floor(math.log2(min(max(wanted, least), most)))


def point_countries(points: DataFrame, borders: DataFrame, lat: str = "lat", lon: str = "lon",
                    cell: float | None = None) -> DataFrame:
    """Country of each distinct valid point: the alphabetically first country
    with a ring containing it (edges included); null when none. ``cell`` is the
    width of the grid, a power of two; by default it follows from the borders."""
    pts = (points.select(F.col(lat).alias("lat"), F.col(lon).alias("lon"))
           .where(_valid_point(points, lat, lon)).distinct())
    edges = border_edges(borders)
    cell = cell or cell_width(edges)
    keyed = pts.withColumns({"cx": F.floor(F.col("lon") / cell), "cy": F.floor(F.col("lat") / cell)})
    hits = keyed.join(ring_cells(edges, ["ring_id", "country"], cell), ["cx", "cy"]).where(point_in_ring(cell))
    found = hits.groupBy("lat", "lon").agg(F.min("country").alias("country"))
    return pts.join(found, ["lat", "lon"], "left")


def salted_left_join(left: DataFrame, right: DataFrame, keys: list[str], valid: Column,
                     null_safe: bool = False) -> DataFrame:
    """Left join on ``keys``; rows where ``valid`` is false keep nulls and are
    spread by a hash of the row instead of sharing the null key's partition. With
    ``null_safe``, keys compare with ``<=>`` (null matches null)."""
    scalars = [F.col(f.name) for f in left.schema.fields if f.dataType.typeName() not in ("array", "map", "struct")]
    spread = F.xxhash64(*scalars).bitwiseOR(F.lit(1))
    salt = F.when(valid, F.lit(0).cast("long")).otherwise(spread)
    l2 = left.withColumn("__salt", salt)
    if not null_safe:
        r2 = right.withColumn("__salt", F.lit(0).cast("long"))
        return l2.join(r2, keys + ["__salt"], "left").drop("__salt")
    renamed = {k: f"__r_{k}" for k in keys}
    r2 = right.withColumnsRenamed(renamed).withColumn("__r_salt", F.lit(0).cast("long"))
    cond = F.col("__salt") == F.col("__r_salt")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(renamed[k]))
    return l2.join(r2, cond, "left").drop("__salt", "__r_salt", *renamed.values())


def country_enrich(songs: DataFrame, borders: DataFrame, lat: str = "artist_latitude",
                   lon: str = "artist_longitude") -> DataFrame:
    """Every row with ``country``, the country at its coordinates (each
    distinct point is looked up once)."""
    lookup = point_countries(songs, borders, lat, lon).withColumnRenamed("lat", lat).withColumnRenamed("lon", lon)
    return salted_left_join(songs, lookup, [lat, lon], _valid_point(songs, lat, lon))


def tag_enrich(songs: DataFrame, dimension: DataFrame, name: str = "artist_name") -> DataFrame:
    """Every row with ``artist_genre``, the tags of exactly its artist name;
    null when the name is null or has no usable reply."""
    dim = dimension.select(F.col("artist_name").alias(name), F.col("tags").alias("artist_genre"))
    return salted_left_join(songs, dim, [name], F.col(name).isNotNull())


def enrich_artist_keys(songs: DataFrame, borders: DataFrame, dimension: DataFrame,
                       name: str = "artist_name", lat: str = "artist_latitude",
                       lon: str = "artist_longitude") -> DataFrame:
    """Country and tags for every row, with one join of the rows.

    Both lookups depend only on artist-level keys, so they are made on the
    distinct (name, latitude, longitude) keys, a table about as large as the
    set of artists, and the rows are joined to that table once; the wide
    rows are not shuffled once per lookup.
    """
    keys = songs.select(name, lat, lon).distinct()
    located = country_enrich(keys, borders, lat, lon)
    tagged = tag_enrich(located, dimension, name)
    valid = F.col(name).isNotNull() | _valid_point(songs, lat, lon)
    return salted_left_join(songs, tagged, [name, lat, lon], valid, null_safe=True)


def location_audit(songs: DataFrame, borders: DataFrame) -> DataFrame:
    """Per artist with at least one row whose stored country ('' and null
    both mean none) differs from the country its coordinates fall in:
    its rows and its mismatching rows."""
    enriched = country_enrich(songs.select("artist_id", "artist_location", "artist_latitude", "artist_longitude"),
                              borders)
    stored = F.when(F.col("artist_location") != "", F.col("artist_location"))
    mismatch = ~stored.eqNullSafe(F.col("country"))
    per = enriched.groupBy("artist_id").agg(F.count(F.lit(1)).alias("rows"),
                                            F.count_if(mismatch).alias("mismatches"))
    return per.where(F.col("mismatches") > 0)


# Expected-result SQL (DuckDB) over views "songs" and "country_borders": the same
# containment rule, tested point by ring without any index.
def duck_point_countries(points_sql: str) -> str:
    """CTEs ending in ``pc(px, py, country)`` for the distinct points of
    ``points_sql`` (a query with columns py, px)."""
    return f"""
rings AS (SELECT country, from_json(ring, '[{{"lat":"DOUBLE","lon":"DOUBLE"}}]') AS r FROM country_borders),
pts AS (SELECT DISTINCT py, px FROM ({points_sql}) WHERE py IS NOT NULL AND NOT isnan(py)
          AND px IS NOT NULL AND NOT isnan(px)),
edges AS (SELECT country, px, py, r[i].lon AS x1, r[i].lat AS y1, r[(i % len(r)) + 1].lon AS x2,
                 r[(i % len(r)) + 1].lat AS y2
          FROM pts, rings, range(1, len(r) + 1) t(i)),
inside AS (SELECT country, px, py FROM edges GROUP BY country, px, py
           HAVING bool_or((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) = 0
                          AND px BETWEEN least(x1, x2) AND greatest(x1, x2)
                          AND py BETWEEN least(y1, y2) AND greatest(y1, y2))
               OR sum(CASE WHEN (y1 > py) <> (y2 > py) AND px < (x2 - x1) * (py - y1) / (y2 - y1) + x1
                           THEN 1 ELSE 0 END) % 2 = 1),
pc AS (SELECT px, py, min(country) AS country FROM inside GROUP BY px, py)"""


_DUCK_RINGS = duck_point_countries("SELECT artist_latitude AS py, artist_longitude AS px FROM songs")

COUNTRY_ENRICH_SQL = f"""
WITH {_DUCK_RINGS}
SELECT s.song_id, s.artist_id, s.artist_latitude, s.artist_longitude, pc.country
FROM songs s LEFT JOIN pc ON s.artist_latitude = pc.py AND s.artist_longitude = pc.px
"""

LOCATION_AUDIT_SQL = f"""
WITH {_DUCK_RINGS},
e AS (SELECT s.artist_id, nullif(s.artist_location, '') AS stored, pc.country AS computed
      FROM songs s LEFT JOIN pc ON s.artist_latitude = pc.py AND s.artist_longitude = pc.px)
SELECT artist_id, count(*) AS rows, count(*) FILTER (WHERE stored IS DISTINCT FROM computed) AS mismatches
FROM e GROUP BY artist_id HAVING count(*) FILTER (WHERE stored IS DISTINCT FROM computed) > 0
"""
