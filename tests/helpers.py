"""Builders for small made-up catalogue tables used by the tests."""

from __future__ import annotations

from tunelake.schema import SONGS_TEXT_SCHEMA

_NUMERIC_DEFAULTS = dict(artist_latitude=None, artist_longitude=None, song_hotttnesss=None,
                         duration=200.0, time_signature=4, time_signature_confidence=0.5, key=1,
                         key_confidence=0.5, loudness=-10.0, energy=0.5, mode=1, mode_confidence=0.5,
                         tempo=120.0, year=2000)


def songs_frame(spark, rows: list[dict]):
    """A stored-catalogue DataFrame (list columns as text) from partial rows;
    missing fields take plain defaults. All values are made up for tests."""
    full = []
    for r in rows:
        row = dict(_NUMERIC_DEFAULTS)
        row.update(artist_id="AR0", artist_name="name", artist_location=None, song_id="SO0", title="t",
                   similar_artists="[]", artist_terms="[]", artist_terms_freq="[]", artist_terms_weight="[]",
                   beats_start="[]", beats_confidence="[]", artist_genre=None)
        row.update(r)
        full.append(tuple(row[f.name] for f in SONGS_TEXT_SCHEMA.fields))
    return spark.createDataFrame(full, SONGS_TEXT_SCHEMA)


def terms(*items: str) -> str:
    return "[" + ", ".join(repr(i) for i in items) + "]"
