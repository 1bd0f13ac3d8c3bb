"""Recommendations from an artist clustering or by nearest sound, and how well they recover the
known similar-artist lists.

Inputs are an assignment table ``(artist_id, cluster)`` from any clustering,
the artist profile (names) and the parsed known lists. Cluster-level tables
hold at most ``cap + 1`` ids per cluster: a ``row_number`` filter that Spark
plans as a per-task group limit before the shuffle, so even a cluster holding
a third of all artists never gathers more than ``cap + 1`` ids per task. Those
tables have one row per cluster; adaptive execution measures them, broadcasts
them to the artists if they are small and otherwise splits hot clusters. Overlap
uses an edge join, linear in the known pairs; it never builds peer lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.operators.artists import ARTIST_NEIGHBORS_SQL, ARTIST_PROFILE_SQL, PROFILE_FEATURES
from tunelake.operators.nearest import nearest_neighbours


def cluster_members(assign: DataFrame, key: str = "artist_id", cluster: str = "cluster") -> DataFrame:
    """Size and ascending member ids of each non-empty cluster.

    The output holds each cluster's full member list in one row, so a row is
    as large as its cluster.
    """
    return assign.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("size"),
        F.array_sort(F.collect_list(key)).alias("members"),
    )


def cluster_membership(assign: DataFrame, key: str = "artist_id", cluster: str = "cluster") -> DataFrame:
    """One row per member with the size of its cluster; unlike ``cluster_members``
    it holds clusters of any size."""
    sizes = assign.groupBy(cluster).agg(F.count(F.lit(1)).alias("size"))
    return assign.select(cluster, key).join(sizes, cluster)


def cluster_size_mean(assign: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Number of non-empty clusters and mean members per cluster."""
    sizes = assign.groupBy(cluster).agg(F.count(F.lit(1)).alias("n"))
    return sizes.agg(F.count(F.lit(1)).alias("clusters"),
                     (F.sum("n") / F.count(F.lit(1))).alias("mean_size"))


def _smallest_per_cluster(df: DataFrame, value: str, n: int, cluster: str = "cluster") -> DataFrame:
    """The n smallest values per cluster as an ascending array (bounded)."""
    w = Window.partitionBy(cluster).orderBy(F.col(value).asc())
    top = df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n)
    return top.groupBy(cluster).agg(F.array_sort(F.collect_list(value)).alias("__top"))


def cluster_peers(assign: DataFrame, cap: int = 100, key: str = "artist_id", cluster: str = "cluster") -> DataFrame:
    """Per artist: its cluster, the cluster's size and up to ``cap`` peers, the
    smallest ids of the cluster other than itself."""
    tops = _smallest_per_cluster(assign, key, cap + 1, cluster)
    sizes = assign.groupBy(cluster).agg(F.count(F.lit(1)).alias("cluster_size"))
    per_cluster = tops.join(sizes, cluster)
    joined = assign.join(per_cluster, cluster)
    peers = F.slice(F.array_remove(F.col("__top"), F.col(key)), 1, cap)
    return joined.select(key, F.col(cluster).cast("int").alias("cluster"), "cluster_size", peers.alias("peers"))


def cluster_peer_names(assign: DataFrame, names: DataFrame, cap: int = 100, key: str = "artist_id",
                       cluster: str = "cluster", name: str = "artist_name") -> DataFrame:
    """Per artist: the ``cap`` smallest non-null names of its cluster, its own
    included, ascending; equal names all stay."""
    named = assign.join(names.select(key, name), key)
    tops = _smallest_per_cluster(named.where(F.col(name).isNotNull()), name, cap, cluster)
    joined = assign.join(tops, cluster, "left")
    empty = F.array().cast("array<string>")
    return joined.select(key, F.coalesce(F.col("__top"), empty).alias("names"))


def neighbor_overlap(assign: DataFrame, neighbors: DataFrame, key: str = "artist_id",
                     cluster: str = "cluster") -> DataFrame:
    """Per artist: cluster, known (distinct listed ids), found (listed ids that
    are other artists of the same cluster) and overlap = 100 * found / known
    (0 when the list is empty or missing).

    Edges are joined to the assignment on both ends; skewed targets are
    split by adaptive skew-join handling.
    """
    lists = neighbors.select(key, F.array_distinct("similar_artists").alias("__list"))
    edges = lists.select(F.col(key).alias("__src"), F.explode("__list").alias("__dst"))
    src = assign.select(F.col(key).alias("__src"), F.col(cluster).alias("__sc"))
    dst = assign.select(F.col(key).alias("__dst"), F.col(cluster).alias("__dc"))
    found = (edges.join(src, "__src").join(dst, "__dst")
             .where((F.col("__sc") == F.col("__dc")) & (F.col("__src") != F.col("__dst")))
             .groupBy("__src").agg(F.count(F.lit(1)).alias("found"))
             .withColumnRenamed("__src", key))
    # size() of a missing list is null (or -1 under legacy settings): no items.
    size = F.size("__list")
    known = lists.select(key, F.when(size > 0, size).otherwise(F.lit(0)).cast("long").alias("known"))
    out = assign.select(key, F.col(cluster).cast("int").alias("cluster")).join(known, key, "left").join(found, key, "left")
    k = F.coalesce(F.col("known"), F.lit(0)).cast("long")
    f = F.coalesce(F.col("found"), F.lit(0)).cast("long")
    overlap = F.when(k > 0, f * 100.0 / k).otherwise(F.lit(0.0))
    return out.select(key, "cluster", k.alias("known"), f.alias("found"), overlap.alias("overlap"))


def overlap_summary(overlap: DataFrame) -> DataFrame:
    """Artists, unweighted mean and maximum overlap."""
    return overlap.agg(F.count(F.lit(1)).alias("artists"),
                       F.avg("overlap").alias("mean_overlap"),
                       F.max("overlap").alias("max_overlap"))


def confirmed_recommendations(points: DataFrame, neighbors: DataFrame, cols: list[str], k: int = 10,
                              key: str = "artist_id") -> DataFrame:
    """Each artist's ``k`` nearest other artists over ``cols``, and whether its known
    similar-artist list names them (``known``)."""
    found = nearest_neighbours(points, key, cols, k).withColumnRenamed("neighbour", "similar_id")
    listed = found.join(neighbors.select(key, "similar_artists"), key, "left")
    known = F.coalesce(F.array_contains("similar_artists", F.col("similar_id")), F.lit(False))
    return listed.select(key, "position", "similar_id", "distance", known.alias("known"))


def _scaled_sql(c: str) -> str:
    return f"CASE WHEN stddev_samp({c}) OVER () > 0 THEN ({c} - avg({c}) OVER ()) / stddev_samp({c}) OVER () ELSE 0 END AS {c}"


CONFIRMED_RECOMMENDATIONS_SQL = f"""
WITH p AS ({ARTIST_PROFILE_SQL}), n AS ({ARTIST_NEIGHBORS_SQL}),
z AS (SELECT artist_id, {", ".join(map(_scaled_sql, PROFILE_FEATURES))} FROM p),
d AS (SELECT a.artist_id, b.artist_id AS similar_id, sqrt({" + ".join(f"(a.{c} - b.{c}) ** 2" for c in PROFILE_FEATURES)}) AS distance
      FROM z a, z b WHERE a.artist_id <> b.artist_id),
r AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY round(distance, 12), similar_id) AS position FROM d)
SELECT artist_id, position, similar_id, distance, coalesce(list_contains(similar_artists, similar_id), false) AS known
FROM r LEFT JOIN n USING (artist_id) WHERE position <= 10
"""
