"""Durable intermediate results, bounded broadcasts and numbering of rows in groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.session import checkpoint_root, new_work_dir

#: Most rows of a narrow table that may be copied to every executor.
BROADCAST_ROWS = 500_000


def durable(df: DataFrame) -> DataFrame:
    """Compute a narrow result once and keep it in the shared checkpoint
    folder, so that later steps neither repeat it nor depend on the executors
    that made it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """As ``durable``, but as a compressed table, for wider or larger results."""
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a durable narrow table for broadcasting if it has at most
    ``max_rows`` rows; otherwise leave the join strategy to Spark."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def number_rows(df: DataFrame, group: Sequence[str], levels: Sequence[Column], order: Sequence[Column],
                to: str) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... without sorting a group in one task.

    ``levels`` cut a group into nested slices, outermost first; rows are
    numbered in slice order, and by ``order`` within the innermost slice. Only
    the counts per slice are summed up across slices, so a group that holds
    most of the table is still numbered by many tasks. Groups and slices must
    not be null.
    """
    group, names = list(group), [f"_slice{i}" for i in range(len(levels))]
    df = df.withColumns(dict(zip(names, levels, strict=True)))
    counts = df.groupBy(*group, *names).agg(F.count(F.lit(1)).alias("_rows"))
    starts = counts
    for depth in range(len(names)):
        # The total of every slice at this depth, then the rows before it within its parent.
        kept = [*group, *names[: depth + 1]]
        before = Window.partitionBy(*group, *names[:depth]).orderBy(names[depth]).rowsBetween(
            Window.unboundedPreceding, -1)
        sums = counts.groupBy(*kept).agg(F.sum("_rows").alias("_rows"))
        sums = sums.select(*kept, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias(f"_before{depth}"))
        starts = starts.join(sums, kept)
    start = sum((F.col(f"_before{i}") for i in range(len(names))), F.lit(0))
    df = df.join(starts.select(*group, *names, start.alias("_start")), [*group, *names])
    within = F.row_number().over(Window.partitionBy(*group, *names).orderBy(*order))
    return df.withColumn(to, (F.col("_start") + within - 1).cast("long")).drop(*names, "_start")
