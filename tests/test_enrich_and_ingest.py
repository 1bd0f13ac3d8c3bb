"""Polygon lookup, reply parsing and song-file ingest on made-up inputs."""

import io
import json
import os
import tarfile
import tempfile

import pytest

from tunelake.operators import enrich
from tunelake.plans import ingest
from tunelake.sources import responses, song_files, song_table

NAN = float("nan")
# Made-up border rings: a square "Aland" and a triangle "Bland" sharing an edge at lon 10.
BORDERS = [
    ("Aland", json.dumps([{"lat": 0, "lon": 0}, {"lat": 0, "lon": 10}, {"lat": 10, "lon": 10},
                          {"lat": 10, "lon": 0}, {"lat": 0, "lon": 0}])),
    ("Bland", json.dumps([{"lat": 0, "lon": 10}, {"lat": 0, "lon": 20}, {"lat": 10, "lon": 10},
                          {"lat": 0, "lon": 10}])),
]


@pytest.mark.parametrize("lat,lon,expected", [
    (5.0, 5.0, "Aland"),       # inside
    (0.0, 0.0, "Aland"),       # on a vertex
    (5.0, 10.0, "Aland"),      # on the shared edge: both contain it, alphabetically first
    (2.0, 14.0, "Bland"),      # inside the triangle
    (9.0, 19.0, None),         # in Bland's bounding box but outside the triangle
    (-5.0, -5.0, None),        # open sea
    (None, 5.0, None),
    (NAN, 5.0, None),
])
def test_country_lookup(spark, lat, lon, expected):
    borders = spark.createDataFrame(BORDERS, "country string, ring string")
    songs = spark.createDataFrame([("s1", lat, lon)], "song_id string, artist_latitude double, artist_longitude double")
    out = enrich.country_enrich(songs, borders).collect()
    assert len(out) == 1 and out[0]["country"] == expected


def test_country_enrich_keeps_every_row(spark):
    borders = spark.createDataFrame(BORDERS, "country string, ring string")
    rows = [("s1", 5.0, 5.0)] * 3 + [("s2", None, None)] * 4 + [("s3", NAN, 1.0)]
    songs = spark.createDataFrame(rows, "song_id string, artist_latitude double, artist_longitude double")
    assert enrich.country_enrich(songs, borders).count() == len(rows)


def test_tag_replies_latest_usable_wins(spark):
    # Made-up service replies: a newer failed reply and a truncated body must not win.
    body = lambda tags: json.dumps({"artist": {"name": "x", "tags": {"tag": [{"name": t} for t in tags]}}})
    rows = [(1, "Band", "2026-01-01 00:00:00", 200, body(["Rock", "pop"])),
            (2, "Band", "2026-02-01 00:00:00", 500, ""),
            (3, "Band", "2026-03-01 00:00:00", 200, body(["jazz"])[:-5]),
            (4, "band", "2026-01-01 00:00:00", 200, body([])),
            (5, "Other", "2026-01-01 00:00:00", 200, json.dumps({"error": 6}))]
    df = spark.createDataFrame(rows, "request_id long, artist_name string, fetched_at string, http_status int, body string")
    df = df.withColumn("fetched_at", df.fetched_at.cast("timestamp"))
    got = {r["artist_name"]: r["tags"] for r in responses.artist_tags(df).collect()}
    assert got == {"Band": ["Rock", "pop"], "band": []}


def test_place_replies(spark):
    rows = [(1, 1.0, 2.0, "2026-01-01 00:00:00", json.dumps({"address": {"country": "Peru"}})),
            (2, 3.0, 4.0, "2026-01-01 00:00:00", json.dumps({"address": {"town": "x"}})),
            (3, 5.0, 6.0, "2026-01-01 00:00:00", json.dumps({"error": "no"})),
            (4, 1.0, 2.0, "2025-01-01 00:00:00", json.dumps({"address": {"country": "Chile"}}))]
    df = spark.createDataFrame(rows, "request_id long, latitude double, longitude double, fetched_at string, body string")
    df = df.withColumn("fetched_at", df.fetched_at.cast("timestamp"))
    got = {(r["latitude"], r["longitude"]): r["country"] for r in responses.country_from_replies(df).collect()}
    assert got == {(1.0, 2.0): "Peru", (3.0, 4.0): "", (5.0, 6.0): None}


def _file(path, songs, terms, offsets, archive=None, size=10, broken=None):
    """A made-up song file row: each song's metadata plus flat term arrays."""
    meta = {"songs": [dict(song_id=s, artist_id="AR" + s, title="t" + s, idx_similar_artists=0,
                           idx_artist_terms=o, artist_latitude=NAN) for s, o in zip(songs, offsets)],
            "similar_artists": [], "artist_terms": terms,
            "artist_terms_freq": [float(i) for i in range(len(terms))],
            "artist_terms_weight": [float(i) for i in range(len(terms) - 1)]}
    anal = {"songs": [dict(duration=100.0, tempo=120.0, loudness=-5.0, track_id="TR" + s, idx_beats_start=0,
                           idx_beats_confidence=0, idx_sections_start=0, idx_sections_confidence=0) for s in songs],
            "beats_start": [], "beats_confidence": [], "sections_start": [], "sections_confidence": []}
    mb = {"songs": [dict(year=2000, idx_artist_mbtags=0) for _ in songs], "artist_mbtags": [], "artist_mbtags_count": []}
    groups = [json.dumps(meta, allow_nan=True), json.dumps(anal), json.dumps(mb)]
    if broken == "missing":
        groups[1] = None
    if broken == "count":
        mb["songs"] = mb["songs"][:-1]
        groups[2] = json.dumps(mb)
    if broken == "truncated":
        groups[0] = groups[0][:40]
    return (path, archive, "2026-01-01 00:00:00", size, *groups)


@pytest.fixture
def inbox(spark):
    rows = [
        _file("in/a/1.h5", ["S1", "S2", "S3"], [10, 11, 12, 13, 14], [0, 2, 2]),
        _file("in/b/2.h5.tmp", ["S4"], ["x"], [0]),
        _file("in/b/3.h5", ["S5"], ["x"], [0], broken="missing"),
        _file("in/c/4.h5", ["S6", "S7"], ["x", "y"], [0, 1], broken="count"),
        _file("in/c/5.h5", ["S8", "S9"], ["x", "y"], [1, 0]),
        _file("in/c/6.h5", ["S10"], ["x"], [2]),
        _file("in/d/7.h5", ["S11"], ["x"], [0], broken="truncated"),
    ]
    df = spark.createDataFrame(rows, "path string, archive string, modified_at string, size_bytes long, "
                                     "metadata string, analysis string, musicbrainz string")
    return df.withColumn("modified_at", df.modified_at.cast("timestamp"))


def test_quarantine_reasons(inbox):
    got = {r["path"]: r["reason"] for r in song_files.song_file_quarantine(inbox).collect()}
    assert got == {"in/b/2.h5.tmp": "extension", "in/b/3.h5": "unreadable", "in/c/4.h5": "song_count",
                   "in/c/5.h5": "offset", "in/c/6.h5": "offset", "in/d/7.h5": "unreadable"}


def test_ragged_slices(inbox):
    rows = {r["song_id"]: (r["song_index"], r["n_songs"], r["artist_terms"])
            for r in song_files.song_rows(inbox).collect()}
    assert rows == {"S1": (0, 3, ["10", "11"]), "S2": (1, 3, []), "S3": (2, 3, ["12", "13", "14"])}
    unpacked = [(r["song_id"], r["pos"], r["term"], r["freq"], r["weight"])
                for r in song_files.ragged_unpack(inbox).orderBy("song_id", "pos").collect()]
    assert unpacked == [("S1", 0, "10", 0.0, 0.0), ("S1", 1, "11", 1.0, 1.0),
                        ("S3", 0, "12", 2.0, 2.0), ("S3", 1, "13", 3.0, 3.0), ("S3", 2, "14", 4.0, None)]


def test_catalogue_rows_turn_nan_coordinates_null(inbox):
    rows = song_files.catalogue_rows(inbox).collect()
    assert {r["song_id"] for r in rows} == {"S1", "S2", "S3"}
    assert all(r["artist_latitude"] is None for r in rows)


def test_read_inbox_and_archives(spark):
    root = tempfile.mkdtemp(prefix="inbox-")
    os.makedirs(f"{root}/x/y")
    for name, data in [("x/a.h5", b"one"), ("x/y/b.h5", b"two"), ("x/y/c.txt", b"no")]:
        with open(f"{root}/{name}", "wb") as f:
            f.write(data)
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for name, data in [("m/d.h5", b"three"), ("m/e.h5.tmp", b"four")]:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    with open(f"{root}/shard-1.tar.gz", "wb") as f:
        f.write(buf.getvalue())
    loose = {os.path.basename(r["path"]): bytes(r["content"]) for r in song_files.read_inbox(spark, root).collect()}
    assert loose == {"a.h5": b"one", "b.h5": b"two"}
    members = {r["path"]: (r["archive"], r["size_bytes"]) for r in song_files.read_archives(spark, root).collect()}
    assert members == {"m/d.h5": ("shard-1.tar.gz", 5), "m/e.h5.tmp": ("shard-1.tar.gz", 4)}


class _ForwardOnly(io.BufferedReader):
    """A stream that gives at most 1 MB at once and cannot go back."""

    def read(self, size=-1):
        assert 0 <= size <= 1 << 20
        return super().read(size)

    def seekable(self):
        return False

    def seek(self, *where):
        raise io.UnsupportedOperation


def test_archives_are_read_as_streams(spark, tmp_path):
    with tarfile.open(tmp_path / "long shard.tar.gz", "w:gz") as tar:
        for i in range(40):
            info = tarfile.TarInfo(f"m/{i}.h5")
            info.size = 1 << 19
            tar.addfile(info, io.BytesIO(os.urandom(1 << 10) * 512))
    opener = lambda path: _ForwardOnly(io.FileIO(path.removeprefix("file:")))
    found = song_files.read_archives(spark, str(tmp_path), opener).selectExpr("path", "length(content) AS held", "archive").collect()
    assert {(r["path"], r["held"], r["archive"]) for r in found} == {(f"m/{i}.h5", 1 << 19, "long shard.tar.gz") for i in range(40)}
    assert song_files.read_archives(spark, str(tmp_path)).count() == 40


def test_catalogue_from_raw_files_with_a_decoder(spark, inbox, tmp_path):
    # Made-up raw files: the groups as JSON in hexadecimal digits, which only the caller's decoder reads.
    pack = lambda groups: json.dumps(groups).encode().hex().encode()
    unpack = lambda content: json.loads(bytes.fromhex(content.decode()))
    rows = {r["path"]: {g: r[g] for g in song_files.GROUPS} for r in inbox.collect()}
    files = {"a/1.h5": pack({**rows["in/a/1.h5"], "modified_at": "2026-03-01T00:00:00+00:00"}), "a/broken.h5": b"no digits"}
    newer = pack({**rows["in/a/1.h5"], "modified_at": "2026-04-01T00:00:00.000001+00:00"})
    os.makedirs(tmp_path / "in/a")
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    with tarfile.open(tmp_path / "in/shard.tar.gz", "w:gz") as tar:
        for name, content in (("z/1.h5", newer), ("z/2.h5", b"")):
            info = tarfile.TarInfo(name)
            info.size = len(content)
            tar.addfile(info, io.BytesIO(content))
    (tmp_path / "in/torn.tar.gz").write_bytes((tmp_path / "in/shard.tar.gz").read_bytes()[:40])
    borders = spark.createDataFrame(BORDERS, "country string, ring string")
    replies = spark.createDataFrame([], "request_id long, artist_name string, fetched_at timestamp, http_status int, body string")
    for _ in range(2):  # the second build replaces the first
        built = ingest.build_catalog_from_inbox(str(tmp_path / "in"), borders, replies, str(tmp_path / "out"), unpack)
    assert {(r["song_id"], r["path"], r["archive"]) for r in built.collect()} == {(s, "z/1.h5", "shard.tar.gz") for s in ("S1", "S2", "S3")}
    assert built.count() == 3
    rejected = {r["path"]: r["reason"] for r in spark.read.parquet(f"{tmp_path}/out/quarantine.parquet").collect()}
    assert rejected == {"a/broken.h5": "unreadable", "z/2.h5": "unreadable", "torn.tar.gz": "extension"}


def test_decode_binary_columns(spark):
    df = spark.createDataFrame([(bytearray("Øl".encode()), [bytearray(b"a"), None], 1)],
                               "b binary, arr array<binary>, n int")
    row = song_files.decode_binary_columns(df).first()
    assert (row["b"], row["arr"], row["n"]) == ("Øl", ["a", None], 1)


def _files(folder) -> dict:
    return {str(f.relative_to(folder)): f.stat().st_mtime_ns for f in folder.rglob("*.parquet") if f.is_file()}


def test_updates_leave_other_buckets_alone(spark, tmp_path):
    # Made-up catalogue rows and delivered versions.
    current = spark.createDataFrame([("s1", "old", 1), ("s2", "keep", 2), ("s2", "keep", 2), *((f"t{i}", "other", i) for i in range(200))],
                                    "song_id string, title string, year int")
    incoming = spark.createDataFrame(
        [("s1", "new", 3, "2026-02-01 00:00:00", "b.h5"), ("s1", "older", 4, "2026-01-01 00:00:00", "z.h5"),
         ("s3", "added", 5, "2026-01-01 00:00:00", "a.h5"), ("s3", "added2", 6, "2026-01-01 00:00:00", "c.h5")],
        "song_id string, title string, year int, modified_at string, path string")
    incoming = incoming.withColumn("modified_at", incoming.modified_at.cast("timestamp"))
    table = tmp_path / "songs"
    song_table.create_song_table(current, str(table))
    before = _files(table)
    for _ in range(2):  # a repeated update changes nothing
        song_table.update_song_table(spark, str(table), incoming)
        rows = {r["song_id"]: (r["title"], r["year"], r["source"]) for r in spark.read.parquet(str(table)).collect()}
        assert len(rows) == 203
        assert rows["s1"] == ("new", 3, "file")
        assert rows["s3"] == ("added2", 6, "file")
        assert rows["s2"] == ("keep", 2, "catalogue")
    touched = {r["bucket"] for r in spark.read.parquet(str(table)).where("source = 'file'").select("bucket").distinct().collect()}
    same = {f for f, t in _files(table).items() if before.get(f) == t}
    assert same == {f for f in before if int(f.split("bucket=")[1].split("/")[0]) not in touched}
    assert len(same) >= 14
    after = _files(table)
    song_table.update_song_table(spark, str(table), incoming.limit(0))
    assert _files(table) == after
