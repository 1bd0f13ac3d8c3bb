"""Connected components of an edge table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.lineage import durable

#: A component that holds more than one in so many nodes is looked up by
#: broadcasting; there are at most so many of them.
BROADCAST_COMPONENTS = 10_000


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b of one
    orderable type), the component being its smallest node.

    Alternates two star contractions until the edges stop changing: first each
    node's larger neighbours, then its smaller ones, are tied to the smallest
    node around it. Both are joins and grouped minima, so a node with very
    many neighbours never sits in one task, and the number of passes grows with
    the logarithm of the longest path.
    """
    edges = durable(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = durable(small.union(low.select("a", "low")).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def smallest_in_component(nodes: DataFrame, value: str) -> DataFrame:
    """Add ``smallest``, the least ``value`` of each component, to a table with one row per ``node``.

    Nodes of a large component never meet in one task: their component is
    broadcast, and in the join of all others each of them stands for itself.
    """
    groups = durable(nodes.groupBy("component").agg(F.min(value).alias("least"), F.count(F.lit(1)).alias("held")))
    total = groups.agg(F.sum("held")).first()[0] or 0
    large = groups.where(F.col("held") * BROADCAST_COMPONENTS > total).where("held > 1").select(
        "component", F.col("least").alias("_large"), F.lit(True).alias("_found"))
    found = nodes.join(F.broadcast(large), "component", "left").withColumn(
        "_lookup", F.when(F.col("_found"), F.col("node")).otherwise(F.col("component")))
    found = found.join(groups.select(F.col("component").alias("_lookup"), "least"), "_lookup", "left")
    return found.withColumn("smallest", F.when(F.col("_found"), F.col("_large")).otherwise(F.col("least"))).drop(
        "_lookup", "_large", "_found", "least")
