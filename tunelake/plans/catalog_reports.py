"""Jobs over the stored catalogue: cleaning, profiles, counts and terms.

Each job takes the session and the folder holding the tables and returns a
DataFrame; jobs that must store their result (repeat removal) write it under
a fresh folder of the session's checkpoint root and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.functions.lists import duckdb_normalize_terms, duckdb_string_list
from tunelake.operators import cleaning, stats, tags
from tunelake.plans.tables import songs_text, table_path
from tunelake.session import new_work_dir
from tunelake.sources import catalog


def load_catalog(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """The catalogue with every list-text column as a real array. The count of
    values per list column that failed to parse is written first, one row per
    column, to ``<report_dir>/parse_failures.parquet``."""
    report_dir = report_dir or new_work_dir(spark, "load")
    path = table_path(tables_dir, "songs")
    failures = catalog.list_parse_failures(catalog.read_songs_text(spark, path))
    failures.write.mode("overwrite").parquet(f"{report_dir}/parse_failures.parquet")
    return catalog.load_catalog(spark, path)


def normalize_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's cleaned term list, in the song's own order."""
    return tags.normalized_terms(songs_text(spark, tables_dir))


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose four model features are all present."""
    kept = cleaning.drop_incomplete(songs_text(spark, tables_dir))
    return kept.select("song_id", "artist_id", "loudness", "tempo", "duration", "time_signature")


def drop_sentinel_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows without a 0 standing for unknown in year, time signature or tempo."""
    kept = cleaning.drop_sentinels(songs_text(spark, tables_dir))
    return kept.select("song_id", "artist_id", "year", "time_signature", "tempo")


def duration_range_filter(spark: SparkSession, tables_dir: str, lo: float = 30.0, hi: float = 900.0) -> DataFrame:
    """Rows with a duration between lo and hi seconds, inclusive."""
    kept = cleaning.duration_range(songs_text(spark, tables_dir), lo, hi)
    return kept.select("song_id", "artist_id", "duration")


def drop_repeated_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each distinct catalogue row once (all 26 columns compared), written
    with all its columns to ``<out_dir>/songs.parquet`` and read back."""
    out_dir = out_dir or new_work_dir(spark, "dedup")
    path = f"{out_dir}/songs.parquet"
    cleaning.drop_repeated_rows(songs_text(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("artist_id", "song_id", "title", "artist_name", "duration",
                                           "loudness", "tempo", "year", "artist_terms")


def duplicate_song_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs stored more than once, exact repeats told from conflicting versions."""
    return cleaning.duplicate_song_report(songs_text(spark, tables_dir))


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the catalogue, in one pass."""
    return stats.missing_value_profile(songs_text(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of the model features."""
    return stats.numeric_summary(songs_text(spark, tables_dir))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored locations, null included."""
    return stats.distinct_values(songs_text(spark, tables_dir), "artist_location")


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs per time signature, most frequent first."""
    return stats.value_counts(songs_text(spark, tables_dir), "time_signature").select(
        "time_signature", "songs", "rank")


def songs_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs per known release year, ranked."""
    return stats.songs_per_year(songs_text(spark, tables_dir)).select("year", "songs", "rank")


def artists_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries ranked by distinct artists, with song counts."""
    return stats.artists_per_country(songs_text(spark, tables_dir)).select("country", "artists", "songs", "rank")


def approx_artists_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct artists per country from a sketch, exact where counts are small."""
    return stats.approx_artists_per_country(songs_text(spark, tables_dir))


def group_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each numeric measure per known release year."""
    return stats.group_means(songs_text(spark, tables_dir))


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of tempo, loudness and duration."""
    return stats.approx_feature_quantiles(songs_text(spark, tables_dir))


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs per cleaned genre term."""
    return tags.tag_counts(songs_text(spark, tables_dir))


def top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent genre terms."""
    return tags.top_tags(songs_text(spark, tables_dir))


def tag_tempo_loudness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean tempo and loudness of the ten most frequent genre terms."""
    return tags.tag_metric_means(songs_text(spark, tables_dir))


def approx_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent genre terms and their song counts from bounded summaries."""
    return tags.approx_tag_counts(songs_text(spark, tables_dir))


def genre_tag_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per primary genre, how often the artist's looked-up tags agree with it."""
    return tags.genre_tag_agreement(songs_text(spark, tables_dir))


def catalog_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs, artists and means per year, country and term, with all subtotals."""
    return tags.catalog_cube(songs_text(spark, tables_dir))


def catalog_overview(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """Top years, countries and terms in one report, from one scan.

    Every row contributes its (kind, value) pairs to a single aggregation;
    the top values per kind come from a row_number filter that Spark turns
    into a per-task group limit before the final sort.
    """
    songs = songs_text(spark, tables_dir)
    year = F.when(F.col("year").isNotNull() & (F.col("year") != 0),
                  F.array(F.struct(F.lit("year").alias("kind"), F.col("year").cast("string").alias("value"))))
    loc = F.col("artist_location")
    country = F.when(loc.isNotNull() & (loc != ""),
                     F.array(F.struct(F.lit("country").alias("kind"), loc.alias("value"))))
    terms = F.transform(tags.terms_column(songs), lambda t: F.struct(F.lit("term").alias("kind"), t.alias("value")))
    empty = F.array().cast("array<struct<kind:string,value:string>>")
    pairs = F.concat(F.coalesce(year, empty), F.coalesce(country, empty), F.coalesce(terms, empty))
    counts = (songs.select(F.explode(pairs).alias("p")).select("p.*")
              .groupBy("kind", "value").agg(F.count(F.lit(1)).alias("songs")))
    rank = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("songs"), F.asc("value")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= top).select("kind", "rank", "value", "songs")


_TERMS = duckdb_normalize_terms(duckdb_string_list("artist_terms"))

CATALOG_OVERVIEW_SQL = f"""
WITH pairs AS (
  SELECT 'year' AS kind, CAST(year AS VARCHAR) AS value FROM songs WHERE year IS NOT NULL AND year <> 0
  UNION ALL SELECT 'country', artist_location FROM songs WHERE artist_location IS NOT NULL AND artist_location <> ''
  UNION ALL SELECT 'term', unnest({_TERMS}) FROM songs),
counts AS (SELECT kind, value, count(*) AS songs FROM pairs GROUP BY kind, value),
ranked AS (SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY songs DESC, value)::INT AS rank, value, songs
           FROM counts)
SELECT * FROM ranked WHERE rank <= 20
"""
