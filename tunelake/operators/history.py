"""The history of each song: every version with the period in which it held."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_VALUES = ["artist_id", "title", "duration", "tempo", "loudness", "year"]


def song_history(versions: DataFrame, values: list[str] = VERSION_VALUES) -> DataFrame:
    """One row per change of a song, valid from its time to the song's next change.

    ``versions`` holds song_id, modified_at, path, song_index and ``values``, in any
    order. Of versions of the same time, the one with the greatest path and place in
    its file counts. A version that changes no value is left out.
    """
    latest = versions.groupBy("song_id", "modified_at").agg(
        F.max_by(F.struct("path", *values), F.struct("path", "song_index")).alias("version"))
    in_time = Window.partitionBy("song_id").orderBy("modified_at")
    before = latest.select("song_id", "modified_at", "version.*", F.lag("version").over(in_time).alias("before"))
    same = F.col("before").isNotNull()
    for name in values:
        same = same & F.col(name).eqNullSafe(F.col(f"before.{name}"))
    changes = before.where(~same).withColumnRenamed("modified_at", "valid_from")
    return changes.select("song_id", "valid_from",
                          F.lead("valid_from").over(Window.partitionBy("song_id").orderBy("valid_from")).alias("valid_to"), "path", *values)


def songs_at(history: DataFrame, time: datetime.datetime) -> DataFrame:
    """The songs as they were at a given time."""
    held = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time))
    return history.where((F.col("valid_from") <= F.lit(time)) & held).drop("valid_from", "valid_to")
