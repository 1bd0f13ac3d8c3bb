"""Declared schemas of the catalogue and of the raw song-file groups."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
ARR_S, ARR_D, ARR_I = T.ArrayType(S), T.ArrayType(D), T.ArrayType(I)

# The 26 catalogue columns in stored order, with their typed form.
SONG_COLUMNS = [
    ("artist_id", S), ("artist_name", S), ("artist_location", S),
    ("artist_latitude", D), ("artist_longitude", D),
    ("song_id", S), ("title", S), ("song_hotttnesss", D),
    ("similar_artists", ARR_S), ("artist_terms", ARR_S),
    ("artist_terms_freq", ARR_D), ("artist_terms_weight", ARR_D),
    ("duration", D), ("time_signature", I), ("time_signature_confidence", D),
    ("beats_start", ARR_D), ("beats_confidence", ARR_D),
    ("key", I), ("key_confidence", D), ("loudness", D), ("energy", D),
    ("mode", I), ("mode_confidence", D), ("tempo", D), ("year", I),
    ("artist_genre", ARR_S),
]
SONG_COLUMN_NAMES = [name for name, _ in SONG_COLUMNS]
STRING_LIST_COLUMNS = [n for n, t in SONG_COLUMNS if t == ARR_S]
NUMBER_LIST_COLUMNS = [n for n, t in SONG_COLUMNS if t == ARR_D]
DOUBLE_COLUMNS = [n for n, t in SONG_COLUMNS if t == D]

SONGS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SONG_COLUMNS])

# The stored (legacy) form: every array column is list text.
SONGS_TEXT_SCHEMA = T.StructType(
    [T.StructField(n, S if isinstance(t, T.ArrayType) else t, True) for n, t in SONG_COLUMNS]
)

SONG_FILES_SCHEMA = T.StructType([
    T.StructField("path", S, True),
    T.StructField("archive", S, True),
    T.StructField("modified_at", T.TimestampType(), True),
    T.StructField("size_bytes", L, True),
    T.StructField("metadata", S, True),
    T.StructField("analysis", S, True),
    T.StructField("musicbrainz", S, True),
])

TAG_RESPONSES_SCHEMA = T.StructType([
    T.StructField("request_id", L, True),
    T.StructField("artist_name", S, True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("http_status", I, True),
    T.StructField("body", S, True),
])

PLACE_RESPONSES_SCHEMA = T.StructType([
    T.StructField("request_id", L, True),
    T.StructField("latitude", D, True),
    T.StructField("longitude", D, True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("body", S, True),
])

COUNTRY_BORDERS_SCHEMA = T.StructType([
    T.StructField("country", S, True),
    T.StructField("ring", S, True),
])


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Per-song fields of each group of a song file, with the offsets into the
# group's flat arrays ("idx_<array>").
METADATA_SONG = _struct([
    ("artist_familiarity", D), ("artist_hotttnesss", D),
    ("artist_id", S), ("artist_mbid", S),
    ("artist_playmeid", I), ("artist_7digitalid", I),
    ("artist_latitude", D), ("artist_longitude", D),
    ("artist_location", S), ("artist_name", S), ("release", S),
    ("release_7digitalid", I), ("song_hotttnesss", D),
    ("song_id", S), ("title", S), ("track_7digitalid", I),
    ("idx_similar_artists", I), ("idx_artist_terms", I),
])
ANALYSIS_SONG = _struct([
    ("analysis_sample_rate", I), ("audio_md5", S), ("danceability", D),
    ("duration", D), ("end_of_fade_in", D), ("energy", D),
    ("key", I), ("key_confidence", D), ("loudness", D),
    ("mode", I), ("mode_confidence", D), ("start_of_fade_out", D),
    ("tempo", D), ("time_signature", I), ("time_signature_confidence", D),
    ("track_id", S),
    ("idx_beats_start", I), ("idx_beats_confidence", I),
    ("idx_sections_start", I), ("idx_sections_confidence", I),
    ("idx_bars_start", I), ("idx_bars_confidence", I),
    ("idx_tatums_start", I), ("idx_tatums_confidence", I),
    ("idx_segments_start", I), ("idx_segments_confidence", I),
    ("idx_segments_pitches", I), ("idx_segments_timbre", I),
    ("idx_segments_loudness_start", I), ("idx_segments_loudness_max", I),
    ("idx_segments_loudness_max_time", I),
])
MUSICBRAINZ_SONG = _struct([("year", I), ("idx_artist_mbtags", I)])

METADATA_SCHEMA = _struct([
    ("songs", T.ArrayType(METADATA_SONG)),
    ("similar_artists", ARR_S), ("artist_terms", ARR_S),
    ("artist_terms_freq", ARR_D), ("artist_terms_weight", ARR_D),
])
ANALYSIS_SCHEMA = _struct([
    ("songs", T.ArrayType(ANALYSIS_SONG)),
    ("beats_start", ARR_D), ("beats_confidence", ARR_D),
    ("sections_start", ARR_D), ("sections_confidence", ARR_D),
    ("bars_start", ARR_D), ("bars_confidence", ARR_D),
    ("tatums_start", ARR_D), ("tatums_confidence", ARR_D),
    ("segments_start", ARR_D), ("segments_confidence", ARR_D),
    ("segments_pitches", T.ArrayType(ARR_D)), ("segments_timbre", T.ArrayType(ARR_D)),
    ("segments_loudness_start", ARR_D), ("segments_loudness_max", ARR_D),
    ("segments_loudness_max_time", ARR_D),
])
MUSICBRAINZ_SCHEMA = _struct([
    ("songs", T.ArrayType(MUSICBRAINZ_SONG)),
    ("artist_mbtags", ARR_S), ("artist_mbtags_count", ARR_I),
])

# (group, offset field, flat arrays it slices). Each offset is checked
# against the first array it names.
RAGGED_FIELDS = [
    ("metadata", "idx_similar_artists", ["similar_artists"]),
    ("metadata", "idx_artist_terms", ["artist_terms", "artist_terms_freq", "artist_terms_weight"]),
    ("analysis", "idx_beats_start", ["beats_start"]),
    ("analysis", "idx_beats_confidence", ["beats_confidence"]),
    ("analysis", "idx_sections_start", ["sections_start"]),
    ("analysis", "idx_sections_confidence", ["sections_confidence"]),
    ("musicbrainz", "idx_artist_mbtags", ["artist_mbtags", "artist_mbtags_count"]),
]
# Fine-grained analysis arrays, which a file may leave out. Each has an offset
# of its own.
OPTIONAL_RAGGED_FIELDS = [("analysis", f"idx_{name}", [name]) for name in (
    "bars_start", "bars_confidence", "tatums_start", "tatums_confidence", "segments_start", "segments_confidence",
    "segments_pitches", "segments_timbre", "segments_loudness_start", "segments_loudness_max", "segments_loudness_max_time")]
GROUP_SCHEMAS = {
    "metadata": METADATA_SCHEMA,
    "analysis": ANALYSIS_SCHEMA,
    "musicbrainz": MUSICBRAINZ_SCHEMA,
}
