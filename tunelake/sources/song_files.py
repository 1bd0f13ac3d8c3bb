"""Raw song files: listing, archive summaries, decoding, checks and unpacking.

A song file holds three groups (metadata, analysis, musicbrainz). Each group
has a list of per-song records and flat arrays shared by its songs; song i
owns a flat array from its offset up to song i+1's offset (the last song
takes the rest). Files arrive as rows of a table with each group's decoded
content as JSON text; ``read_inbox`` and ``read_archives`` read a folder of
files or tar.gz shards, and ``decode_files`` turns their content into such rows
with any decoder.

Everything here is column expressions over one row per file: ``from_json``
with the declared group schemas, checks with higher-order functions, and
``posexplode`` for songs. Files are independent, so the work spreads over
all tasks without a shuffle until songs are grouped by id.
"""

from __future__ import annotations

import json
import tarfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.json import parse_json_object
from tunelake.schema import GROUP_SCHEMAS, OPTIONAL_RAGGED_FIELDS, RAGGED_FIELDS
from tunelake.session import file_system

SONG_EXTENSION = ".h5"
GROUPS = ["metadata", "analysis", "musicbrainz"]


# --- listings ------------------------------------------------------------

def song_file_listing(files: DataFrame, extension: str = SONG_EXTENSION) -> DataFrame:
    """Files whose path ends in the extension (case-sensitive), loose or in an
    archive, readable or not."""
    return files.where(F.col("path").endswith(extension)).select("path", "archive", "modified_at", "size_bytes")


def archive_member_listing(files: DataFrame, extension: str = SONG_EXTENSION) -> DataFrame:
    """Per tar.gz shard: members, song files among them, bytes, time span."""
    return files.where(F.col("archive").isNotNull()).groupBy("archive").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("path").endswith(extension)).alias("song_files"),
        F.sum("size_bytes").cast("long").alias("total_bytes"),
        F.min("modified_at").alias("first_modified"),
        F.max("modified_at").alias("last_modified"),
    )


def read_inbox(spark: SparkSession, root: str, extension: str = SONG_EXTENSION) -> DataFrame:
    """Every file under ``root`` at any depth whose name ends in the extension,
    as (path below root, archive, modified_at, size_bytes, content). Spark's
    binary file source packs many small files into each task."""
    raw = (spark.read.format("binaryFile")
           .option("recursiveFileLookup", "true")
           .option("pathGlobFilter", f"*{extension}")
           .load(root))
    fs, folder = file_system(spark, root)
    above = f"{fs.makeQualified(folder).toString().rstrip('/')}/"
    below = F.when(F.startswith("path", F.lit(above)), F.substr("path", F.lit(len(above) + 1))).otherwise(F.col("path"))
    return raw.select(below.alias("path"), F.lit(None).cast("string").alias("archive"),
                      F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes"),
                      F.col("content"))


#: Bytes of unpacked members that a task gathers before it hands them on.
MEMBER_BYTES = 16 << 20


def open_stream(path: str) -> BinaryIO:
    """Open a file for reading from start to end, on local disks and in stores that Arrow knows."""
    if path.startswith("file:"):
        return open("/" + path.removeprefix("file:").lstrip("/"), "rb")
    store, inside = FileSystem.from_uri(path)
    return store.open_input_stream(inside, compression=None)


def read_archives(spark: SparkSession, root: str, opener: Callable[[str], BinaryIO] = open_stream) -> DataFrame:
    """Members of the tar.gz shards under ``root`` as rows of (path, archive,
    modified_at, size_bytes, content).

    Shards are expanded in parallel. A task reads its shards as streams, member by
    member, so it needs no more memory for a longer shard and extracts nothing to
    disk. ``opener`` opens a path; pass your own for stores that need one. A shard
    that breaks off gives the members before the break and one row without content
    that is named like the shard.
    """
    shards = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.tar.gz").load(root).select("path"))
    names = ["path", "archive", "modified_us", "size_bytes", "content"]
    types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def members(path: str) -> Iterator[tuple]:
        shard = path.rsplit("/", 1)[-1]
        with opener(path) as stream:
            try:
                with tarfile.open(fileobj=stream, mode="r|gz") as tar:
                    for member in tar:
                        if member.isfile():
                            yield member.name, shard, int(member.mtime * 1_000_000), member.size, tar.extractfile(member).read()
                        tar.members.clear()  # else the list of members grows with the shard
            except (tarfile.TarError, EOFError, OSError, zlib.error):
                yield shard, shard, None, None, None

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            rows, held = [], 0
            for row in members(path):
                rows.append(row)
                held += row[3] or 0
                if held >= MEMBER_BYTES:
                    yield _record_batch(rows, names, types)
                    rows, held = [], 0
            if rows:
                yield _record_batch(rows, names, types)

    found = shards.mapInArrow(expand, "path string, archive string, modified_us long, size_bytes long, content binary")
    return found.select("path", "archive", F.timestamp_micros("modified_us").alias("modified_at"), "size_bytes", "content")


def _record_batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def json_groups(content: bytes) -> dict:
    """Decoder of song files that are JSON objects holding the three groups."""
    return json.loads(content)


def decode_files(raw: DataFrame, decoder: Callable[[bytes], dict] = json_groups) -> DataFrame:
    """Turn raw files (as of ``read_inbox`` and ``read_archives``) into rows with
    the three groups as JSON text.

    ``decoder`` gets a file's bytes and returns its groups by name, each as JSON
    text or as lists and dicts. It may add ``modified_at`` (ISO text with an
    offset), which then counts instead of the file's own time. Files that it
    cannot read have no groups, so the checks put them into quarantine.
    """
    names = ["path", "archive", "modified_us", "size_bytes", *GROUPS]
    types = [pa.string(), pa.string(), pa.int64(), pa.int64(), *[pa.string()] * len(GROUPS)]

    def decode(content: pa.Scalar) -> tuple:
        try:
            found = decoder(content.as_py()) if content.is_valid else {}
            time = found.get("modified_at")
            micros = time and (datetime.fromisoformat(time) - datetime.fromtimestamp(0, timezone.utc)) // timedelta(microseconds=1)
            return micros, *[g if g is None or isinstance(g, str) else json.dumps(g) for g in map(found.get, GROUPS)]
        except Exception:  # whatever a caller's decoder raises concerns this file alone
            return None, *[None] * len(GROUPS)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                own = [part.column(n).to_pylist() for n in names[:4]]
                rows = []
                for path, archive, micros, size, content in zip(*own, part.column("content"), strict=True):
                    time, *groups = decode(content)
                    rows.append((path, archive, micros if time is None else time, size, *groups))
                yield _record_batch(rows, names, types)

    timed = raw.select("path", "archive", F.unix_micros("modified_at").alias("modified_us"), "size_bytes", "content")
    found = timed.mapInArrow(fill, "path string, archive string, modified_us long, size_bytes long, "
                                   + ", ".join(f"{g} string" for g in GROUPS))
    return found.withColumn("modified_us", F.timestamp_micros("modified_us")).withColumnRenamed("modified_us", "modified_at")


# --- decoding and checks -------------------------------------------------

def decode_groups(files: DataFrame) -> DataFrame:
    """Parse each group's JSON with its declared schema into ``g_<group>``.
    A group that is missing, malformed or of another shape decodes to null."""
    out = files
    for g in GROUPS:
        parsed, _ = parse_json_object(g, GROUP_SCHEMAS[g])
        out = out.withColumn(f"g_{g}", parsed)
    return out


def _offsets(group: str, idx: str) -> Column:
    return F.transform(F.col(f"g_{group}.songs"), lambda s: s[idx])


def _offsets_ok(group: str, idx: str, array: str) -> Column:
    offs = _offsets(group, idx)
    n = F.coalesce(F.size(F.col(f"g_{group}.{array}")), F.lit(0))
    n = F.when(n < 0, 0).otherwise(n)
    in_range = F.forall(offs, lambda o: o.isNotNull() & (o >= 0) & (o <= n))
    ordered = F.array_sort(offs) == offs
    return in_range & ordered


def check_files(decoded: DataFrame, extension: str = SONG_EXTENSION) -> DataFrame:
    """Adds ``reason``: the first failed check ('extension', 'unreadable',
    'song_count', 'offset'), or null for a readable file."""
    counts = [F.coalesce(F.size(F.col(f"g_{g}.songs")), F.lit(-1)) for g in GROUPS]
    offsets_ok = F.lit(True)
    for group, idx, arrays in RAGGED_FIELDS:
        offsets_ok = offsets_ok & _offsets_ok(group, idx, arrays[0])
    for group, idx, arrays in OPTIONAL_RAGGED_FIELDS:
        offsets_ok = offsets_ok & (F.col(f"g_{group}.{arrays[0]}").isNull() | _offsets_ok(group, idx, arrays[0]))
    any_missing = F.lit(False)
    for g in GROUPS:
        any_missing = any_missing | F.col(f"g_{g}").isNull()
    reason = (F.when(~F.col("path").endswith(extension), "extension")
              .when(any_missing, "unreadable")
              .when((counts[0] != counts[1]) | (counts[0] != counts[2]) | F.col("g_metadata.songs").isNull(),
                    "song_count")
              .when(~offsets_ok, "offset"))
    return decoded.withColumn("reason", reason)


def checked_files(files: DataFrame) -> DataFrame:
    return check_files(decode_groups(files))


def song_file_quarantine(files: DataFrame) -> DataFrame:
    """Every file that cannot be ingested, with the first reason it fails.

    Rows are emitted by ``inline`` of a conditional array rather than by a
    filter: a filter on ``reason`` would be pushed below the decoding and
    inline one JSON parse per reference to a group.
    """
    row = F.array(F.struct("path", "reason", "modified_at"))
    return checked_files(files).select(F.inline(F.when(F.col("reason").isNotNull(), row)))


def ragged_slice(group: str, idx: str, array: str, i: Column) -> Column:
    """Song i's slice of a group's flat array, up to the next song's offset or
    the array's end."""
    songs, values = F.col(f"g_{group}.songs"), F.col(f"g_{group}.{array}")
    start = F.get(songs, i)[idx]
    stop = F.coalesce(F.get(songs, i + 1)[idx], F.greatest(F.coalesce(F.size(values), F.lit(0)), F.lit(0)))
    return F.when(values.isNotNull(), F.slice(values, start + 1, F.greatest(stop - start, F.lit(0))))


def readable_songs(files: DataFrame, arrays: dict[str, tuple[str, str, str]] | None = None,
                   keep: Sequence[str] = (), rejected: bool = False) -> DataFrame:
    """One row per song of each readable file: path, modified_at, song_index,
    n_songs and the three groups' records (``m``, ``a``, ``b``).

    ``arrays`` names the flat arrays to slice, as column: (group, offset field,
    array). A song carries only its own slices, so a file with many songs costs
    no more per song than one with few. ``keep`` names further columns of the
    file. With ``rejected``, a file that fails the checks gives one row without
    a song, and ``reason`` says why; a job then decodes each file only once.
    """
    n = F.size("g_metadata.songs")

    def song(i: Column) -> Column:
        return F.struct(i.alias("song_index"), n.alias("n_songs"), F.get("g_metadata.songs", i).alias("m"),
                        F.get("g_analysis.songs", i).alias("a"), F.get("g_musicbrainz.songs", i).alias("b"),
                        *[ragged_slice(*source, i).alias(name) for name, source in (arrays or {}).items()])

    # Only a readable file's songs are emitted (a null array emits nothing), so
    # no filter on ``reason`` is pushed into the decoding.
    places = F.when(F.col("reason").isNull() & (n > 0), F.sequence(F.lit(0), n - 1))
    if rejected:
        places = places.when(F.col("reason").isNotNull(), F.array(F.lit(None).cast("int")))
        keep = (*keep, "reason")
    return checked_files(files).select("path", "modified_at", *keep, F.inline(F.transform(places, song)))


def song_rows(files: DataFrame) -> DataFrame:
    """Typed song rows (one per song of each readable file) with the file's
    song count."""
    s = readable_songs(files, {
        "similar_artists": ("metadata", "idx_similar_artists", "similar_artists"),
        "artist_terms": ("metadata", "idx_artist_terms", "artist_terms"),
        "beats_start": ("analysis", "idx_beats_start", "beats_start"),
        "artist_mbtags": ("musicbrainz", "idx_artist_mbtags", "artist_mbtags")})
    return s.select(
        "path", F.col("song_index").cast("int"), F.col("n_songs").cast("int"),
        F.col("m.song_id").alias("song_id"), F.col("a.track_id").alias("track_id"),
        F.col("m.artist_id").alias("artist_id"), F.col("m.artist_name").alias("artist_name"),
        F.col("m.title").alias("title"), F.col("a.duration").alias("duration"),
        F.col("a.tempo").alias("tempo"), F.col("a.loudness").alias("loudness"),
        F.col("b.year").alias("year"), "similar_artists", "artist_terms", "beats_start", "artist_mbtags")


def song_file_fields(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """path, song_index, song_id and the named fields, one row per song of each
    readable file. A field is a single value of a song's record in any of the
    groups, or a flat array, of which the song gets its own slice."""
    arrays = {a: (group, idx, a) for group, idx, names in RAGGED_FIELDS + OPTIONAL_RAGGED_FIELDS for a in names}
    records = {"m": "metadata", "a": "analysis", "b": "musicbrainz"}
    values = {name: f"{record}.{name}" for record, group in records.items()
              for name in GROUP_SCHEMAS[group]["songs"].dataType.elementType.names}
    unknown = [f for f in fields if f not in arrays and f not in values]
    if unknown:
        raise ValueError(f"song files have no field {', '.join(unknown)}")
    s = readable_songs(files, {f: arrays[f] for f in fields if f in arrays})
    return s.select("path", F.col("song_index").cast("int"), F.col("m.song_id").alias("song_id"),
                    *[F.col(f if f in arrays else values[f]).alias(f) for f in fields if f != "song_id"])


def song_timbre_profile(files: DataFrame) -> DataFrame:
    """Per song of each readable file: the number of its segments, bars and
    tatums, and the mean of each of the 12 pitches and timbre values over its
    segments (null without segments)."""
    s = song_file_fields(files, ["segments_start", "bars_start", "tatums_start", "segments_pitches", "segments_timbre"])

    def items(name: str) -> Column:
        return F.coalesce(F.size(name), F.lit(0)).cast("long")

    def means(name: str) -> Column:
        total = F.aggregate(name, F.array_repeat(F.lit(0.0), 12), lambda so_far, one: F.zip_with(so_far, one, lambda a, b: a + b))
        return F.when(F.size(name) > 0, F.transform(total, lambda x: x / F.size(name)))

    return s.select("path", "song_index", "song_id", items("segments_start").alias("segments"), items("bars_start").alias("bars"),
                    items("tatums_start").alias("tatums"), means("segments_pitches").alias("avg_pitches"),
                    means("segments_timbre").alias("avg_timbre"))


def catalog_freshness(files: DataFrame, songs: DataFrame) -> DataFrame:
    """Per arrival day, the songs of the catalogue whose newest file version
    arrived that day. The day comes from the file's path; without one it is null."""
    versions = readable_songs(files).select("path", "modified_at", F.col("m.song_id").alias("song_id"))
    newest = versions.groupBy("song_id").agg(F.max(F.struct("modified_at", "path")).alias("file"))
    replaced = newest.join(songs.select("song_id"), "song_id", "left_semi")
    day = F.regexp_extract("file.path", r"(?:^|/)inbox/(\d{4}-\d{2}-\d{2})(?:/|$)", 1)
    return replaced.groupBy(day.try_cast("date").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("replaced"))


def ragged_unpack(files: DataFrame) -> DataFrame:
    """One row per item of each song's artist-terms slice: position in the
    slice, term, and the frequency and weight at the same place (null where
    those arrays are shorter)."""
    names = {"artist_terms": "term", "artist_terms_freq": "freq", "artist_terms_weight": "weight"}
    s = readable_songs(files, {a: ("metadata", "idx_artist_terms", a) for a in names})
    items = s.select("path", F.col("song_index").cast("int"), F.col("m.song_id").alias("song_id"),
                     "artist_terms_freq", "artist_terms_weight", F.posexplode("artist_terms").alias("pos", "term"))
    return items.select("path", "song_index", "song_id", F.col("pos").cast("int"), "term",
                        F.get("artist_terms_freq", F.col("pos")).alias("freq"),
                        F.get("artist_terms_weight", F.col("pos")).alias("weight"))


def catalogue_rows(files: DataFrame, keep: Sequence[str] = (), rejected: bool = False) -> DataFrame:
    """Readable songs in the catalogue's 26-column layout (file values, NaN
    coordinates as null), plus ``path`` and ``modified_at`` of their file and the
    columns that ``keep`` and ``rejected`` add (see ``readable_songs``)."""
    s = readable_songs(files, {
        "similar_artists": ("metadata", "idx_similar_artists", "similar_artists"),
        "artist_terms": ("metadata", "idx_artist_terms", "artist_terms"),
        "artist_terms_freq": ("metadata", "idx_artist_terms", "artist_terms_freq"),
        "artist_terms_weight": ("metadata", "idx_artist_terms", "artist_terms_weight"),
        "beats_start": ("analysis", "idx_beats_start", "beats_start"),
        "beats_confidence": ("analysis", "idx_beats_confidence", "beats_confidence")}, keep, rejected)

    def nan_null(c: Column) -> Column:
        return F.when(~F.isnan(c), c)

    return s.select(
        F.col("m.artist_id").alias("artist_id"), F.col("m.artist_name").alias("artist_name"),
        F.col("m.artist_location").alias("artist_location"),
        nan_null(F.col("m.artist_latitude")).alias("artist_latitude"),
        nan_null(F.col("m.artist_longitude")).alias("artist_longitude"),
        F.col("m.song_id").alias("song_id"), F.col("m.title").alias("title"),
        F.col("m.song_hotttnesss").alias("song_hotttnesss"),
        "similar_artists",
        "artist_terms",
        "artist_terms_freq",
        "artist_terms_weight",
        F.col("a.duration").alias("duration"), F.col("a.time_signature").alias("time_signature"),
        F.col("a.time_signature_confidence").alias("time_signature_confidence"),
        "beats_start",
        "beats_confidence",
        F.col("a.key").alias("key"), F.col("a.key_confidence").alias("key_confidence"),
        F.col("a.loudness").alias("loudness"), F.col("a.energy").alias("energy"),
        F.col("a.mode").alias("mode"), F.col("a.mode_confidence").alias("mode_confidence"),
        F.col("a.tempo").alias("tempo"), F.col("b.year").alias("year"),
        F.lit(None).cast("array<string>").alias("artist_genre"),
        "path", "modified_at", *keep, *(["reason"] if rejected else []),
    )


def latest_version(rows: DataFrame, key: str = "song_id", order: tuple[str, ...] = ("modified_at", "path"),
                   keep_order_columns: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (latest file, then
    greatest path), picked by ``max_by`` without sorting any group; also
    ``n_versions``, the rows carrying the key."""
    cols = [c for c in rows.columns if c != key and (keep_order_columns or c not in order)]
    picked = rows.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in order])).alias("__r"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return picked.select(key, "__r.*", "n_versions")


def decode_binary_columns(df: DataFrame, charset: str = "UTF-8") -> DataFrame:
    """Every binary and array-of-binary column decoded to text."""
    from pyspark.sql import types as T

    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.BinaryType):
            out.append(F.decode(F.col(f.name), charset).alias(f.name))
        elif isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.BinaryType):
            out.append(F.transform(F.col(f.name), lambda x: F.decode(x, charset)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)
