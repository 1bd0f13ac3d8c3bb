"""Loading, exporting and re-importing the catalogue loses nothing."""

import pytest

from tests.conftest import as_multiset, data_dir
from tests.helpers import songs_frame
from tunelake.plans import ingest
from tunelake.sources import catalog


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_round_trip_is_lossless(spark, scale, tmp_path):
    folder = data_dir(scale)
    loaded = catalog.load_catalog(spark, f"{folder}/songs.parquet")
    back = ingest.csv_round_trip(spark, folder, out_dir=str(tmp_path))
    cols = back.columns
    assert as_multiset(back.collect()) == as_multiset(loaded.select(*cols).collect())


def test_csv_keeps_null_empty_quotes_and_breaks(spark, tmp_path):
    # Made-up awkward text values.
    rows = [dict(song_id="a", title="", artist_name=None, artist_terms="['x, \"y\"', 'line\\nbreak']"),
            dict(song_id="b", title='say "hi",\nbye', artist_name="Ønë", artist_terms="[]", loudness=float("nan"))]
    typed = catalog.type_catalog(songs_frame(spark, rows))
    catalog.write_csv(typed, str(tmp_path / "c"))
    back = catalog.read_csv(spark, str(tmp_path / "c"))
    assert as_multiset(back.collect()) == as_multiset(typed.collect())


def test_a_large_csv_file_is_read_by_many_tasks(spark, tmp_path):
    # Made-up titles with line breaks, backslashes and text that looks like an escape.
    titles = ["one\ntwo", "\r\n", "a\\nb", "\\", "\\s\\\n", "tail\\", '"\n"', " \n "]
    rows = [dict(song_id=f"s{i}", title=titles[i % len(titles)], artist_terms="['x\\ny', 'b\\\\n']") for i in range(4000)]
    typed = catalog.type_catalog(songs_frame(spark, rows))
    path = str(tmp_path / "large")
    catalog.write_csv(typed.coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        back = catalog.read_csv(spark, path)
        assert back.rdd.getNumPartitions() > 4
        assert as_multiset(back.collect()) == as_multiset(typed.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_parse_failures_are_counted(spark):
    rows = [dict(song_id="a", artist_terms="['ok']", beats_start="[1. 2.]"),
            dict(song_id="b", artist_terms="['broken", beats_start="[1. ... 9.]")]
    fails = {r["column_name"]: r["failed"] for r in catalog.list_parse_failures(songs_frame(spark, rows)).collect()}
    assert fails["artist_terms"] == 1 and fails["beats_start"] == 1 and fails["similar_artists"] == 0


def test_load_job_writes_parse_failures(spark, tmp_path):
    from tunelake.plans import catalog_reports

    df = catalog_reports.load_catalog(spark, data_dir("sf0.1"), report_dir=str(tmp_path))
    assert df.count() == spark.read.parquet(f"{data_dir('sf0.1')}/songs.parquet").count()
    written = {r["column_name"]: r["failed"] for r in spark.read.parquet(str(tmp_path / "parse_failures.parquet")).collect()}
    songs = spark.read.parquet(f"{data_dir('sf0.1')}/songs.parquet")
    direct = {r["column_name"]: r["failed"] for r in catalog.list_parse_failures(songs).collect()}
    assert written == direct
    assert written["beats_start"] > 0
