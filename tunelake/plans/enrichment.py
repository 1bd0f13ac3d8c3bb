"""Jobs that build lookup dimensions from saved replies and enrich songs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.lists import duckdb_number_list, duckdb_string_list
from tunelake.functions.numeric import nan_to_null
from tunelake.operators import cleaning, enrich
from tunelake.plans.tables import read, songs_text
from tunelake.schema import NUMBER_LIST_COLUMNS, SONG_COLUMN_NAMES, STRING_LIST_COLUMNS
from tunelake.session import new_work_dir
from tunelake.sources import catalog, responses


def artist_tags_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist-to-tags dimension from the saved tag replies."""
    return responses.artist_tags(read(spark, tables_dir, "tag_responses"))


def country_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate-to-country table from the saved geocoding replies."""
    return responses.country_from_replies(read(spark, tables_dir, "place_responses"))


def country_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every song with the country at its artist's coordinates."""
    songs = songs_text(spark, tables_dir).select("song_id", "artist_id", "artist_latitude", "artist_longitude")
    out = enrich.country_enrich(songs, read(spark, tables_dir, "country_borders"))
    return out.select("song_id", "artist_id", "artist_latitude", "artist_longitude", "country")


def tag_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every song with its artist's latest looked-up tags."""
    songs = songs_text(spark, tables_dir).select("song_id", "artist_id", "artist_name")
    dim = responses.artist_tags(read(spark, tables_dir, "tag_responses"))
    return enrich.tag_enrich(songs, dim).select("song_id", "artist_id", "artist_name", "artist_genre")


def location_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists whose stored country disagrees with their coordinates."""
    return enrich.location_audit(songs_text(spark, tables_dir), read(spark, tables_dir, "country_borders"))


def lookup_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tag and place lookups the catalogue still needs."""
    return responses.lookup_worklist(songs_text(spark, tables_dir), read(spark, tables_dir, "tag_responses"),
                                     read(spark, tables_dir, "place_responses"))


def catalog_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mend the catalogue of an older build and store it: real arrays instead of
    text, countries and tags looked up again, unknown coordinates null, exact
    repeats removed. Stored tags stay where the lookup has none for the artist."""
    songs = catalog.type_catalog(songs_text(spark, tables_dir)).withColumnRenamed("artist_genre", "stored_genre")
    songs = songs.withColumns({c: nan_to_null(c) for c in ("artist_latitude", "artist_longitude")})
    found = enrich.enrich_artist_keys(songs, read(spark, tables_dir, "country_borders"),
                                      responses.artist_tags(read(spark, tables_dir, "tag_responses")))
    mended = found.withColumns({"artist_location": F.col("country"), "artist_genre": F.coalesce("artist_genre", "stored_genre")})
    path = f"{out_dir or new_work_dir(spark, 'repair')}/songs.parquet"
    catalog.write_catalog(cleaning.drop_repeated_rows(cleaning.project_fields(mended, keep=SONG_COLUMN_NAMES)), path)
    return spark.read.parquet(path)


TAG_ENRICH_SQL = f"""
WITH d AS ({responses.ARTIST_TAGS_FROM_RESPONSES_SQL})
SELECT s.song_id, s.artist_id, s.artist_name, d.tags AS artist_genre
FROM songs s LEFT JOIN d ON s.artist_name = d.artist_name
"""


def _mended(column: str) -> str:
    if column in ("artist_latitude", "artist_longitude"):
        return f"CASE WHEN NOT isnan(s.{column}) THEN s.{column} END"
    if column in NUMBER_LIST_COLUMNS:
        return duckdb_number_list(f"s.{column}")
    lists = duckdb_string_list(f"s.{column}") if column in STRING_LIST_COLUMNS else f"s.{column}"
    return {"artist_location": "pc.country", "artist_genre": f"coalesce(d.tags, {lists})"}.get(column, lists)


CATALOG_REPAIR_SQL = f"""
WITH d AS ({responses.ARTIST_TAGS_FROM_RESPONSES_SQL}),
{enrich.duck_point_countries("SELECT artist_latitude AS py, artist_longitude AS px FROM songs").strip()}
SELECT DISTINCT {", ".join(f"{_mended(c)} AS {c}" for c in SONG_COLUMN_NAMES)}
FROM songs s LEFT JOIN pc ON s.artist_latitude = pc.py AND s.artist_longitude = pc.px LEFT JOIN d ON s.artist_name = d.artist_name
"""
