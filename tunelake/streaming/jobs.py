"""Incremental jobs on Structured Streaming.

Each reads a folder of arriving Parquet files as a stream, keeps its progress in
a checkpoint, and writes with ``foreachBatch`` what a micro-batch adds (see
``tables``). Results do not depend on how files are split into micro-batches or
on stops and restarts:

* the newest reply or file version per key wins, whenever it arrives, so a late
  older one never replaces it;
* counts per day are sums over batches, so a late file still counts on its day.

``run_*`` functions start a query and return its handle; the ``streaming_*``
functions run one to completion over what is present (``availableNow``) and
return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.schema import SONG_FILES_SCHEMA, TAG_RESPONSES_SCHEMA
from tunelake.session import file_system, new_work_dir
from tunelake.sources import responses, song_files
from tunelake.streaming import tables

CATALOG_COLUMNS = ["path", "modified_at", "artist_id", "title", "duration", "tempo", "loudness", "year"]


def stream_files(spark: SparkSession, folder: str, schema, glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` (matching ``glob``) as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(df: DataFrame, sink, checkpoint: str, available_now: bool):
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# --- artist tags ---------------------------------------------------------

def newest_tags(replies: DataFrame) -> DataFrame:
    """Latest usable reply per exact artist name (ties: highest request id)."""
    order = F.struct("fetched_at", "request_id")
    return (replies.groupBy("artist_name")
            .agg(F.max_by(F.struct("tags", "fetched_at", "request_id"), order).alias("r"))
            .select("artist_name", "r.*"))


def run_tag_refresh(spark: SparkSession, folder: str, table: str, checkpoint: str, glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the artist-to-tags dimension at ``table`` current as replies land."""
    replies = stream_files(spark, folder, TAG_RESPONSES_SCHEMA, glob, max_files_per_trigger)
    dimension = tables.ChangeTable(table, newest_tags)
    return _start(responses.usable_tag_replies(replies), dimension.write, checkpoint, available_now)


def read_tags(spark: SparkSession, table: str) -> DataFrame:
    """The artist-to-tags dimension as of now."""
    return tables.read_table(spark, table, newest_tags).drop("request_id")


# --- daily arrivals ------------------------------------------------------

def arrival_counts(files: DataFrame) -> DataFrame:
    """Files, readable files and their songs per UTC day of modification.
    Readable here: '.h5' path, three groups present, equal song counts."""
    return daily_sums(arrivals(files))


def arrivals(files: DataFrame) -> DataFrame:
    """What each file adds to the counts of its day."""
    checked = song_files.decode_groups(files)
    counts = [F.size(F.col(f"g_{g}.songs")) for g in song_files.GROUPS]
    readable = (F.col("path").endswith(song_files.SONG_EXTENSION)
                & F.col("g_metadata").isNotNull() & F.col("g_analysis").isNotNull()
                & F.col("g_musicbrainz").isNotNull()
                & F.col("g_metadata.songs").isNotNull()
                & (counts[0] == counts[1]) & (counts[0] == counts[2]))
    # The UTC calendar day, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("modified_at") / 86_400_000_000).cast("int"))
    return checked.select(day.alias("day"), F.lit(1).cast("long").alias("files"),
                          F.when(readable, 1).otherwise(0).cast("long").alias("readable_files"),
                          F.when(readable, counts[0]).otherwise(0).cast("long").alias("songs"))


def daily_sums(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("files", "readable_files", "songs")])


def run_daily_arrivals(spark: SparkSession, folder: str, table: str, checkpoint: str, glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the counts per day at ``table`` current as song files land."""
    files = stream_files(spark, folder, SONG_FILES_SCHEMA, glob, max_files_per_trigger)
    return _start(arrivals(files), tables.ChangeTable(table, daily_sums).write, checkpoint, available_now)


def read_arrivals(spark: SparkSession, table: str) -> DataFrame:
    """The counts per day as of now."""
    return tables.read_table(spark, table, daily_sums)


# --- song ingest ---------------------------------------------------------

def newest_songs(versions: DataFrame) -> DataFrame:
    """Newest version per song id (latest file, then greatest path) with the
    number of readable songs carrying the id."""
    return (versions.groupBy("song_id")
            .agg(F.max_by(F.struct(*CATALOG_COLUMNS), F.struct("modified_at", "path")).alias("r"),
                 F.sum("n_versions").alias("n_versions"))
            .select("song_id", "r.*", "n_versions"))


def run_song_ingest(spark: SparkSession, folder: str, table: str, quarantine: str, checkpoint: str,
                    glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                    available_now: bool = True):
    """Ingest landing song files: upsert the newest version of each song into
    ``table`` and log unreadable files (with the reason) in ``quarantine``."""
    files = stream_files(spark, folder, SONG_FILES_SCHEMA, glob, max_files_per_trigger)
    catalogue = tables.ChangeTable(table, newest_songs)
    songs = song_files.readable_songs(files, rejected=True).select(
        F.col("m.song_id").alias("song_id"), "path", "modified_at",
        F.col("m.artist_id").alias("artist_id"), F.col("m.title").alias("title"),
        F.col("a.duration").alias("duration"), F.col("a.tempo").alias("tempo"),
        F.col("a.loudness").alias("loudness"), F.col("b.year").alias("year"),
        F.lit(1).cast("long").alias("n_versions"), "reason")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # both tables come from one decoding
        try:
            catalogue.write(batch.where("reason is null").drop("reason"), batch_id)
            tables.append_batch(batch.where("reason is not null").select("path", "reason", "modified_at"), quarantine, batch_id)
        finally:
            batch.unpersist()

    return _start(songs, sink, checkpoint, available_now)


def read_songs(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of every song as of now."""
    return tables.read_table(spark, table, newest_songs)


# --- one-shot runs over a folder of tables ---------------------------------

def _table_files(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """(folder, glob) of a table's files, be it one file or a folder of part files."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    fs, p = file_system(spark, path)
    return (path, "*.parquet") if fs.getFileStatus(p).isDirectory() else (tables_dir, f"{name}.parquet")


def streaming_tag_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the tag refresh over the saved replies and return the dimension."""
    work = new_work_dir(spark, "tag-refresh")
    folder, glob = _table_files(spark, tables_dir, "tag_responses")
    q = run_tag_refresh(spark, folder, f"{work}/dimension", f"{work}/checkpoint", glob)
    q.awaitTermination()
    return read_tags(spark, f"{work}/dimension")


def streaming_daily_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily arrival counts over the inbox table and return them."""
    work = new_work_dir(spark, "arrivals")
    folder, glob = _table_files(spark, tables_dir, "song_files")
    q = run_daily_arrivals(spark, folder, f"{work}/days", f"{work}/checkpoint", glob)
    q.awaitTermination()
    return read_arrivals(spark, f"{work}/days")


def streaming_song_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the song ingest over the inbox table and return the catalogue."""
    work = new_work_dir(spark, "ingest")
    folder, glob = _table_files(spark, tables_dir, "song_files")
    q = run_song_ingest(spark, folder, f"{work}/catalog", f"{work}/quarantine", f"{work}/checkpoint", glob)
    q.awaitTermination()
    return read_songs(spark, f"{work}/catalog")


# Expected-result SQL (DuckDB) over a view "song_files": the final state after all
# files, whatever the batching.
STREAMING_DAILY_ARRIVALS_SQL = """
WITH d AS (
  SELECT CAST(modified_at AT TIME ZONE 'UTC' AS DATE) AS day, path,
    CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' THEN json_array_length(metadata, '$.songs') END AS m,
    CASE WHEN json_valid(analysis) AND json_type(analysis) = 'OBJECT' THEN json_array_length(analysis, '$.songs') END AS a,
    CASE WHEN json_valid(musicbrainz) AND json_type(musicbrainz) = 'OBJECT' THEN json_array_length(musicbrainz, '$.songs') END AS b
  FROM song_files),
r AS (SELECT day, coalesce(ends_with(path, '.h5') AND m IS NOT NULL AND m = a AND m = b, false) AS ok, m FROM d)
SELECT day, count(*) AS files, count(*) FILTER (WHERE ok) AS readable_files,
  coalesce(sum(CASE WHEN ok THEN m END), 0)::BIGINT AS songs
FROM r GROUP BY day
"""
