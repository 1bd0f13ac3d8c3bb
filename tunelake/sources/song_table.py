"""The stored catalogue as a table that can be updated in parts.

Songs lie in buckets by a hash of their id, one folder each. An update reads and
writes only the buckets of the songs it brings; all other files stay as they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.session import checkpoint_root
from tunelake.sources.song_files import latest_version

#: Songs that share a bucket, on average, and the fewest buckets of a table.
BUCKET_SONGS, LEAST_BUCKETS = 200_000, 16
#: The columns that name a song's folder.
LAYOUT = ("buckets", "bucket")


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _write(songs: DataFrame, path: str) -> None:
    """Write whole buckets, replacing those that exist and no others."""
    songs.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*LAYOUT).parquet(path)


def create_song_table(songs: DataFrame, path: str, key: str = "song_id", buckets: int | None = None) -> None:
    """Store one row per ``key`` at ``path``, with ``source`` 'catalogue'.

    Of differing rows for a key the smallest stays. The number of buckets follows
    the number of rows unless given, and holds for the table's whole life.
    """
    columns = [c for c in songs.columns if c not in (key, "source", *LAYOUT)]
    buckets = buckets or max(LEAST_BUCKETS, math.ceil(songs.count() / BUCKET_SONGS))
    rows = songs.select(key, *columns).groupBy(key).agg(F.min(F.struct(*columns)).alias("row")).select(key, "row.*")
    _write(rows.withColumns({"source": F.lit("catalogue"), "buckets": F.lit(buckets), "bucket": _bucket(key, buckets)}), path)


def update_song_table(spark: SparkSession, path: str, incoming: DataFrame, key: str = "song_id",
                      order: tuple[str, ...] = ("modified_at", "path")) -> None:
    """Bring the newest incoming row of each ``key`` into the table, with ``source`` 'file'.

    Only the buckets of those keys are read and written. An update that breaks off
    can be repeated: the same rows give the same table.
    """
    stored = spark.read.parquet(path)
    buckets = stored.select("buckets").first()["buckets"]
    columns = [c for c in stored.columns if c not in ("source", *LAYOUT)]
    checkpoint_root(spark)
    newest = latest_version(incoming.select(*columns, *order), key, order).select(*columns)
    newest = newest.withColumns({"source": F.lit("file"), "buckets": F.lit(buckets), "bucket": _bucket(key, buckets)}).checkpoint()
    touched = [r["bucket"] for r in newest.select("bucket").distinct().collect()]
    if touched:
        kept = stored.where(F.col("bucket").isin(touched)).join(newest.select(key), key, "left_anti")
        _write(kept.unionByName(newest), path)
