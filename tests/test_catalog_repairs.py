"""Quartiles for every row count, escapes, tag replies, stored upserts and tables in folders."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import as_multiset, data_dir
from tunelake.functions.lists import parse_string_list
from tunelake.plans import ingest
from tunelake.schema import SONG_COLUMN_NAMES
from tunelake.sources import responses, song_files
from tunelake.streaming import jobs


def test_eight_digit_escapes_are_decoded(spark):
    texts = [(r"['a\U0001f3b5b', 'caf\xe9', 'über']",), (r"['x\U0001f3b5\U0001f600']",), ("[]",)]
    rows = spark.createDataFrame(texts, "t string").select(parse_string_list("t").alias("v")).collect()
    assert [r["v"] for r in rows] == [["a\U0001f3b5b", "café", "über"], ["x\U0001f3b5\U0001f600"], []]


def test_replies_without_or_with_one_tag_are_usable(spark):
    # Made-up replies of the tag service.
    bodies = [{"artist": {"name": "a", "tags": ""}}, {"artist": {"name": "b", "tags": {"tag": {"name": "rock"}}}},
              {"artist": {"name": "c", "tags": {"tag": [{"name": "pop"}, {"name": "jazz"}]}}}, {"error": 6}, {"artist": "x"}]
    rows = [(i, b.get("artist", {}).get("name") if isinstance(b.get("artist"), dict) else "?", 200, json.dumps(b))
            for i, b in enumerate(bodies)]
    replies = spark.createDataFrame(rows, "request_id long, artist_name string, http_status int, body string").withColumn(
        "fetched_at", F.lit("2026-01-01").cast("timestamp"))
    found = {r["artist_name"]: r["tags"] for r in responses.artist_tags(replies).collect()}
    assert found == {"a": [], "b": ["rock"], "c": ["pop", "jazz"]}


def test_upsert_stores_every_catalogue_column(spark, tmp_path):
    returned = ingest.catalog_upsert(spark, data_dir("sf0.001"), str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/songs.parquet")
    assert set(stored.columns) == {*SONG_COLUMN_NAMES, "source", "buckets", "bucket"}
    assert stored.count() == returned.count()
    unchanged = stored.where("source = 'catalogue'")
    assert unchanged.where("artist_terms is not null").count() > 0


@pytest.mark.parametrize("job", [jobs.streaming_tag_refresh, jobs.streaming_daily_arrivals, jobs.streaming_song_ingest])
def test_streams_read_tables_stored_as_folders(spark, tmp_path, job):
    for table in ("tag_responses", "song_files"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    assert as_multiset(job(spark, str(tmp_path)).collect()) == as_multiset(job(spark, data_dir("sf0.001")).collect())


def test_a_file_with_many_songs_unpacks_into_own_slices(spark):
    n = 5000
    # A made-up aggregate file: song i has one term and two beats.
    groups = {"metadata": {"songs": [{"song_id": f"S{i}", "idx_artist_terms": i, "idx_similar_artists": 0} for i in range(n)],
                           "artist_terms": [f"t{i}" for i in range(n)], "similar_artists": []},
              "analysis": {"songs": [{"idx_beats_start": 2 * i, "idx_beats_confidence": 0, "idx_sections_start": 0,
                                      "idx_sections_confidence": 0} for i in range(n)],
                           "beats_start": [float(i) for i in range(2 * n)], "beats_confidence": []},
              "musicbrainz": {"songs": [{"year": 2000, "idx_artist_mbtags": 0} for _ in range(n)], "artist_mbtags": []}}
    row = ("inbox/a.h5", *(json.dumps(groups[g]) for g in ("metadata", "analysis", "musicbrainz")))
    files = spark.createDataFrame([row], "path string, metadata string, analysis string, musicbrainz string").withColumn(
        "modified_at", F.lit("2026-01-01").cast("timestamp"))
    songs = song_files.song_rows(files).collect()
    assert len(songs) == n
    assert all(r["artist_terms"] == [f"t{r['song_index']}"] for r in songs)
    assert all(r["beats_start"] == [2.0 * r["song_index"], 2.0 * r["song_index"] + 1] for r in songs)
