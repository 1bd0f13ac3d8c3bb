"""Reading the catalogue's tables from a folder that holds one Parquet file
(or folder) per table, named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.schema import (
    COUNTRY_BORDERS_SCHEMA,
    PLACE_RESPONSES_SCHEMA,
    SONG_FILES_SCHEMA,
    TAG_RESPONSES_SCHEMA,
)
from tunelake.sources.catalog import read_songs_text

_SCHEMAS = {
    "song_files": SONG_FILES_SCHEMA,
    "tag_responses": TAG_RESPONSES_SCHEMA,
    "place_responses": PLACE_RESPONSES_SCHEMA,
    "country_borders": COUNTRY_BORDERS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def songs_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored catalogue, list columns still as text."""
    return read_songs_text(spark, table_path(tables_dir, "songs"))


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any other table, with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(tables_dir, name))
