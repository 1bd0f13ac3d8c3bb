"""Jobs from raw song files to the catalogue.

``build_catalog`` reads the inbox table, quarantines files that fail the
checks, keeps the newest version of every song, looks up countries and tags
and writes the catalogue as Parquet. ``catalog_upsert`` merges delivered
versions into an existing catalogue by song id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.operators import enrich, history
from tunelake.plans.tables import read, songs_text
from tunelake.schema import SONG_COLUMN_NAMES
from tunelake.session import file_system, new_work_dir
from tunelake.sources import catalog, responses, song_files, song_table
from tunelake.sources.responses import ARTIST_TAGS_FROM_RESPONSES_SQL as ARTIST_TAGS_FROM_RESPONSES


def song_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song files of the inbox ('.h5', case-sensitive), with time and size."""
    return song_files.song_file_listing(read(spark, tables_dir, "song_files"))


def archive_member_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members, song files and bytes of each tar.gz shard."""
    return song_files.archive_member_listing(read(spark, tables_dir, "song_files"))


def song_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed song rows of every readable file, one per song."""
    return song_files.song_rows(read(spark, tables_dir, "song_files"))


def ragged_unpack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each song's artist terms with frequency and weight, one row per term."""
    return song_files.ragged_unpack(read(spark, tables_dir, "song_files"))


#: Song file fields that the catalogue itself does not hold.
EXTRA_FIELDS = ("release", "danceability", "artist_familiarity", "end_of_fade_in", "start_of_fade_out", "sections_start",
                "sections_confidence", "artist_terms_weight", "artist_mbtags_count")


def song_file_fields(spark: SparkSession, tables_dir: str, fields: Sequence[str] = EXTRA_FIELDS) -> DataFrame:
    """Any chosen fields of the song files by name, one row per song."""
    return song_files.song_file_fields(read(spark, tables_dir, "song_files"), fields)


def catalog_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue songs replaced by newer file versions, per arrival day."""
    return song_files.catalog_freshness(read(spark, tables_dir, "song_files"), songs_text(spark, tables_dir))


def song_file_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Files that cannot be ingested, with the first failing check; written to
    a quarantine table under ``out_dir`` and read back."""
    out_dir = out_dir or new_work_dir(spark, "quarantine")
    rejected = song_files.song_file_quarantine(read(spark, tables_dir, "song_files"))
    path = f"{out_dir}/quarantine.parquet"
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def store_catalog(files: DataFrame, borders: DataFrame, tag_replies: DataFrame, out_dir: str,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Build the catalogue from decoded song files and write it as Parquet under
    ``out_dir``, replacing any previous version there: the newest version of every
    song, country from the border rings, tags from the replies. Rejected files
    go to a quarantine table beside it. ``keep`` names columns of the winning
    file that the catalogue holds as well.

    Every file is decoded once, into a staged table. Superseded versions are
    then found on ids and times alone, so wide rows are never sorted.
    """
    spark = files.sparkSession
    own = [c for c in keep if c not in ("path", "modified_at")]
    rows = song_files.catalogue_rows(files, own, rejected=True).withColumn("row", F.monotonically_increasing_id())
    staged = f"{new_work_dir(spark, 'decoded-songs')}/rows"
    rows.write.parquet(staged)
    staged = spark.read.schema(rows.schema).parquet(staged)
    staged.where("reason is not null").select("path", "reason", "modified_at").write.mode("overwrite").parquet(
        f"{out_dir}/quarantine.parquet")

    songs = staged.where("reason is null").drop("reason", "artist_genre")
    newest_first = Window.partitionBy("song_id").orderBy(F.desc("modified_at"), F.desc("path"), "row")
    versions = songs.select("song_id", "modified_at", "path", "row").withColumn("version", F.row_number().over(newest_first))
    newest = songs.join(versions.where("version > 1").select("row"), "row", "left_anti")
    enriched = enrich.enrich_artist_keys(newest, borders, responses.artist_tags(tag_replies))
    path = f"{out_dir}/songs.parquet"
    catalog.write_catalog(enriched.withColumn("artist_location", F.col("country")).select(*SONG_COLUMN_NAMES, *keep), path)
    return spark.read.parquet(path)


def build_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the catalogue from the inbox table (see ``store_catalog``)."""
    return store_catalog(read(spark, tables_dir, "song_files"), read(spark, tables_dir, "country_borders"),
                         read(spark, tables_dir, "tag_responses"), out_dir or new_work_dir(spark, "catalog"))


def build_catalog_from_inbox(inbox: str, borders: DataFrame, tag_replies: DataFrame, out_dir: str,
                             decoder: Callable[[bytes], dict] = song_files.json_groups) -> DataFrame:
    """Build the catalogue straight from a folder of raw files: loose song files
    and tar.gz shards at any depth, decoded by ``decoder``. The catalogue also
    holds the path and archive each song came from."""
    spark = borders.sparkSession
    raw = song_files.read_inbox(spark, inbox).union(song_files.read_archives(spark, inbox))
    return store_catalog(song_files.decode_files(raw, decoder), borders, tag_replies, out_dir, keep=("path", "archive"))


UPSERT_COLUMNS = ["song_id", "artist_id", "title", "duration", "tempo", "loudness", "year"]


def catalog_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the song versions delivered in files into the catalogue.

    The stored catalogue becomes a table in buckets under ``out_dir``, unless that
    holds one already. Of it, only buckets with delivered songs are written again.
    """
    path = f"{out_dir or new_work_dir(spark, 'upsert')}/songs.parquet"
    files, table = file_system(spark, path)
    if not files.exists(table):
        songs = catalog.load_catalog(spark, f"{tables_dir.rstrip('/')}/songs.parquet")
        song_table.create_song_table(songs.select(*SONG_COLUMN_NAMES), path)
    song_table.update_song_table(spark, path, song_files.catalogue_rows(read(spark, tables_dir, "song_files")))
    return spark.read.parquet(path).select(*UPSERT_COLUMNS, "source")


def song_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every version of each delivered song with the period in which it
    held. ``history.songs_at`` reads the state at a given time back from it."""
    path = f"{out_dir or new_work_dir(spark, 'history')}/song_history.parquet"
    versions = song_files.readable_songs(read(spark, tables_dir, "song_files")).select(
        "path", "modified_at", "song_index", "m.song_id", "m.artist_id", "m.title", "a.duration", "a.tempo", "a.loudness", "b.year")
    history.song_history(versions).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def csv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the loaded catalogue as CSV and read it back with declared types."""
    out_dir = out_dir or new_work_dir(spark, "csv")
    loaded = catalog.load_catalog(spark, f"{tables_dir.rstrip('/')}/songs.parquet")
    path = f"{out_dir}/songs.csv"
    catalog.write_csv(loaded, path)
    back = catalog.read_csv(spark, path)
    return back.select("artist_id", "artist_name", "artist_location", "song_id", "title", "similar_artists",
                       "artist_terms", "beats_start", "duration", "tempo", "loudness", "year", "artist_genre")


# Expected-result SQL (DuckDB) over views named after the tables.
def _duck_struct(fields: dict) -> str:
    import json

    return json.dumps(fields).replace("'", "''")


_META = _duck_struct({
    "songs": [{"artist_id": "VARCHAR", "artist_name": "VARCHAR", "artist_location": "VARCHAR",
               "artist_latitude": "DOUBLE", "artist_longitude": "DOUBLE", "song_hotttnesss": "DOUBLE",
               "song_id": "VARCHAR", "title": "VARCHAR", "idx_similar_artists": "INTEGER",
               "idx_artist_terms": "INTEGER"}],
    "similar_artists": ["VARCHAR"], "artist_terms": ["VARCHAR"],
    "artist_terms_freq": ["DOUBLE"], "artist_terms_weight": ["DOUBLE"]})
_ANAL = _duck_struct({
    "songs": [{"duration": "DOUBLE", "energy": "DOUBLE", "key": "INTEGER", "key_confidence": "DOUBLE",
               "loudness": "DOUBLE", "mode": "INTEGER", "mode_confidence": "DOUBLE", "tempo": "DOUBLE",
               "time_signature": "INTEGER", "time_signature_confidence": "DOUBLE", "track_id": "VARCHAR",
               "idx_beats_start": "INTEGER", "idx_beats_confidence": "INTEGER",
               "idx_sections_start": "INTEGER", "idx_sections_confidence": "INTEGER"}],
    "beats_start": ["DOUBLE"], "beats_confidence": ["DOUBLE"],
    "sections_start": ["DOUBLE"], "sections_confidence": ["DOUBLE"]})
_MB = _duck_struct({"songs": [{"year": "INTEGER", "idx_artist_mbtags": "INTEGER"}],
                    "artist_mbtags": ["VARCHAR"], "artist_mbtags_count": ["INTEGER"]})

_OFFSET_CHECKS = [
    ("m", "idx_similar_artists", "similar_artists"), ("m", "idx_artist_terms", "artist_terms"),
    ("a", "idx_beats_start", "beats_start"), ("a", "idx_beats_confidence", "beats_confidence"),
    ("a", "idx_sections_start", "sections_start"), ("a", "idx_sections_confidence", "sections_confidence"),
    ("b", "idx_artist_mbtags", "artist_mbtags"),
]


def _offsets_ok_sql(g: str, idx: str, arr: str) -> str:
    offs = f"list_transform({g}.songs, lambda s: s.{idx})"
    n = f"coalesce(len({g}.{arr}), 0)"
    return (f"(len(list_filter({offs}, lambda o: o IS NULL OR o < 0 OR o > {n})) = 0 AND "
            f"len(list_filter(range(2, len({offs}) + 1), lambda i: {offs}[i] < {offs}[i - 1])) = 0)")


_DECODED = f"""
dec AS (SELECT path, archive, modified_at, size_bytes,
          CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' THEN from_json(metadata, '{_META}') END AS m,
          CASE WHEN json_valid(analysis) AND json_type(analysis) = 'OBJECT' THEN from_json(analysis, '{_ANAL}') END AS a,
          CASE WHEN json_valid(musicbrainz) AND json_type(musicbrainz) = 'OBJECT' THEN from_json(musicbrainz, '{_MB}') END AS b
        FROM song_files),
chk AS (SELECT *, CASE WHEN NOT ends_with(path, '.h5') THEN 'extension'
                       WHEN m IS NULL OR a IS NULL OR b IS NULL THEN 'unreadable'
                       WHEN m.songs IS NULL OR len(m.songs) <> coalesce(len(a.songs), -1)
                            OR len(m.songs) <> coalesce(len(b.songs), -1) THEN 'song_count'
                       WHEN NOT ({' AND '.join(_offsets_ok_sql(*c) for c in _OFFSET_CHECKS)}) THEN 'offset' END AS reason
        FROM dec),
sng AS (SELECT chk.*, i - 1 AS song_index, len(m.songs) AS n_songs, m.songs[i] AS ms, a.songs[i] AS an, b.songs[i] AS mb
        FROM chk, range(1, len(m.songs) + 1) t(i) WHERE reason IS NULL)"""


def _slice_sql(g: str, sg: str, idx: str, arr: str) -> str:
    start = f"{g}.songs[song_index + 1].{idx}"
    stop = f"coalesce({g}.songs[song_index + 2].{idx}, coalesce(len({g}.{arr}), 0))"
    return f"CASE WHEN {g}.{arr} IS NOT NULL THEN {g}.{arr}[{start} + 1 : {stop}] END"


SONG_FILE_LISTING_SQL = """
SELECT path, archive, modified_at, size_bytes FROM song_files WHERE ends_with(path, '.h5')
"""

ARCHIVE_MEMBER_LISTING_SQL = """
SELECT archive, count(*) AS members, count(*) FILTER (WHERE ends_with(path, '.h5')) AS song_files,
  sum(size_bytes)::BIGINT AS total_bytes, min(modified_at) AS first_modified, max(modified_at) AS last_modified
FROM song_files WHERE archive IS NOT NULL GROUP BY archive
"""

SONG_FILE_QUARANTINE_SQL = f"WITH {_DECODED} SELECT path, reason, modified_at FROM chk WHERE reason IS NOT NULL"

SONG_FILE_INGEST_SQL = f"""
WITH {_DECODED}
SELECT path, song_index::INT AS song_index, n_songs::INT AS n_songs, ms.song_id, an.track_id, ms.artist_id,
  ms.artist_name, ms.title, an.duration, an.tempo, an.loudness, mb.year,
  {_slice_sql('m', 'ms', 'idx_similar_artists', 'similar_artists')} AS similar_artists,
  {_slice_sql('m', 'ms', 'idx_artist_terms', 'artist_terms')} AS artist_terms,
  {_slice_sql('a', 'an', 'idx_beats_start', 'beats_start')} AS beats_start,
  {_slice_sql('b', 'mb', 'idx_artist_mbtags', 'artist_mbtags')} AS artist_mbtags
FROM sng
"""

RAGGED_UNPACK_SQL = f"""
WITH {_DECODED},
t AS (SELECT path, song_index, ms.song_id, ms.idx_artist_terms AS st, m,
        {_slice_sql('m', 'ms', 'idx_artist_terms', 'artist_terms')} AS terms FROM sng)
SELECT path, song_index::INT AS song_index, song_id, (p - 1)::INT AS pos, terms[p] AS term,
  m.artist_terms_freq[st + p] AS freq, m.artist_terms_weight[st + p] AS weight
FROM t, range(1, len(terms) + 1) r(p)
"""

SONG_FILE_FIELDS_SQL = f"""
WITH {_DECODED}
SELECT path, song_index::INT AS song_index, ms.song_id,
  json_extract_string(metadata, '$.songs[' || song_index || '].release') AS release,
  json_extract_string(analysis, '$.songs[' || song_index || '].danceability')::DOUBLE AS danceability,
  json_extract_string(metadata, '$.songs[' || song_index || '].artist_familiarity')::DOUBLE AS artist_familiarity,
  json_extract_string(analysis, '$.songs[' || song_index || '].end_of_fade_in')::DOUBLE AS end_of_fade_in,
  json_extract_string(analysis, '$.songs[' || song_index || '].start_of_fade_out')::DOUBLE AS start_of_fade_out,
  {_slice_sql('a', 'an', 'idx_sections_start', 'sections_start')} AS sections_start,
  {_slice_sql('a', 'an', 'idx_sections_confidence', 'sections_confidence')} AS sections_confidence,
  {_slice_sql('m', 'ms', 'idx_artist_terms', 'artist_terms_weight')} AS artist_terms_weight,
  {_slice_sql('b', 'mb', 'idx_artist_mbtags', 'artist_mbtags_count')} AS artist_mbtags_count
FROM (SELECT sng.*, f.metadata, f.analysis FROM sng JOIN song_files f USING (path))
"""

CATALOG_FRESHNESS_SQL = f"""
WITH {_DECODED},
n AS (SELECT ms.song_id AS song_id, arg_max(path, (modified_at, path)) AS path FROM sng GROUP BY ms.song_id)
SELECT try_cast(nullif(regexp_extract(path, 'inbox/([0-9-]{{10}})/', 1), '') AS DATE) AS arrival_day, count(*) AS replaced
FROM n WHERE song_id IN (SELECT song_id FROM songs) GROUP BY 1
"""

SONG_HISTORY_SQL = f"""
WITH {_DECODED},
v AS (SELECT ms.song_id AS song_id, modified_at, path, ms.artist_id AS artist_id, ms.title AS title, an.duration AS duration,
        an.tempo AS tempo, an.loudness AS loudness, mb.year AS year FROM sng
      QUALIFY row_number() OVER (PARTITION BY ms.song_id, modified_at ORDER BY path DESC, song_index DESC) = 1),
c AS (SELECT *, (artist_id, title, duration, tempo, loudness, year) IS NOT DISTINCT FROM
        lag((artist_id, title, duration, tempo, loudness, year)) OVER (PARTITION BY song_id ORDER BY modified_at) AS same FROM v)
SELECT song_id, modified_at AS valid_from, lead(modified_at) OVER (PARTITION BY song_id ORDER BY modified_at) AS valid_to,
  path, artist_id, title, duration, tempo, loudness, year
FROM c WHERE NOT same
"""

STREAMING_SONG_INGEST_SQL = f"""
WITH {_DECODED},
v AS (SELECT ms.song_id, path, modified_at, ms.artist_id, ms.title, an.duration, an.tempo, an.loudness, mb.year FROM sng)
SELECT song_id, arg_max(path, (modified_at, path)) AS path, max(modified_at) AS modified_at,
  arg_max(artist_id, (modified_at, path)) AS artist_id, arg_max(title, (modified_at, path)) AS title,
  arg_max(duration, (modified_at, path)) AS duration, arg_max(tempo, (modified_at, path)) AS tempo,
  arg_max(loudness, (modified_at, path)) AS loudness, arg_max(year, (modified_at, path)) AS year,
  count(*) AS n_versions
FROM v GROUP BY song_id
"""


def _build_catalog_sql() -> str:
    from tunelake.operators.enrich import duck_point_countries

    ts = f"""
v AS (SELECT ms.artist_id, ms.artist_name, ms.artist_latitude, ms.artist_longitude, ms.song_id, ms.title,
        ms.song_hotttnesss,
        {_slice_sql('m', 'ms', 'idx_similar_artists', 'similar_artists')} AS similar_artists,
        {_slice_sql('m', 'ms', 'idx_artist_terms', 'artist_terms')} AS artist_terms,
        {_slice_sql('m', 'ms', 'idx_artist_terms', 'artist_terms_freq')} AS artist_terms_freq,
        {_slice_sql('m', 'ms', 'idx_artist_terms', 'artist_terms_weight')} AS artist_terms_weight,
        an.duration, an.time_signature, an.time_signature_confidence,
        {_slice_sql('a', 'an', 'idx_beats_start', 'beats_start')} AS beats_start,
        {_slice_sql('a', 'an', 'idx_beats_confidence', 'beats_confidence')} AS beats_confidence,
        an.key, an.key_confidence, an.loudness, an.energy, an.mode, an.mode_confidence, an.tempo, mb.year,
        modified_at, path FROM sng),
nw AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY song_id
          ORDER BY modified_at DESC, path DESC) AS rn FROM v) WHERE rn = 1),
c AS (SELECT * REPLACE (CASE WHEN isnan(artist_latitude) THEN NULL ELSE artist_latitude END AS artist_latitude,
                         CASE WHEN isnan(artist_longitude) THEN NULL ELSE artist_longitude END AS artist_longitude)
      FROM nw),
{duck_point_countries("SELECT artist_latitude AS py, artist_longitude AS px FROM c")},
tg AS ({ARTIST_TAGS_FROM_RESPONSES})"""
    return f"""
WITH {_DECODED.strip()},
{ts.strip()}
SELECT c.artist_id, c.artist_name, pc.country AS artist_location, c.artist_latitude, c.artist_longitude,
  c.song_id, c.title, c.song_hotttnesss, c.similar_artists, c.artist_terms, c.artist_terms_freq,
  c.artist_terms_weight, c.duration, c.time_signature, c.time_signature_confidence, c.beats_start,
  c.beats_confidence, c.key, c.key_confidence, c.loudness, c.energy, c.mode, c.mode_confidence, c.tempo,
  c.year, tg.tags AS artist_genre
FROM c LEFT JOIN pc ON c.artist_latitude = pc.py AND c.artist_longitude = pc.px
LEFT JOIN tg ON c.artist_name = tg.artist_name
"""


BUILD_CATALOG_SQL = _build_catalog_sql()
