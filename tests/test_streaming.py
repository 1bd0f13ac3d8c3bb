"""Streaming jobs give the batch answer whatever the batching, order and
stops: input files land one by one, newest first, with a restart midway."""

import os
import tempfile

import pyarrow.parquet as pq

from tests.conftest import as_multiset, data_dir
from tunelake.sources import responses, song_files
from tunelake.streaming import jobs, tables


def _land_in_pieces(table: str, order_by: str, pieces: int, first: int | None = None,
                    folder: str | None = None) -> str:
    """Copy a table into a landing folder as several files, newest rows
    first, so later files carry older rows. ``first`` lands only the first
    pieces, and a second call with the same folder lands the rest."""
    src = pq.read_table(os.path.join(data_dir("sf0.01"), f"{table}.parquet"))
    src = src.sort_by([(order_by, "descending")])
    folder = folder or tempfile.mkdtemp(prefix=f"land-{table}-")
    step = max(1, -(-src.num_rows // pieces))
    for i in range(pieces):
        target = os.path.join(folder, f"part-{i:03d}.parquet")
        part = src.slice(i * step, step)
        if part.num_rows and (first is None or i < first) and not os.path.exists(target):
            pq.write_table(part, target)
    return folder


def _work():
    return tempfile.mkdtemp(prefix="stream-work-")


def test_tag_refresh_out_of_order_with_restart(spark):
    folder = _land_in_pieces("tag_responses", "fetched_at", 5, first=2)
    work = _work()
    q = jobs.run_tag_refresh(spark, folder, f"{work}/dim", f"{work}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    # More (older) replies land; a restart on the same checkpoint must
    # neither lose nor repeat, and older replies must not replace newer ones.
    _land_in_pieces("tag_responses", "fetched_at", 5, folder=folder)
    q = jobs.run_tag_refresh(spark, folder, f"{work}/dim", f"{work}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    got = jobs.read_tags(spark, f"{work}/dim")
    want = responses.artist_tags(spark.read.parquet(folder))
    assert as_multiset(got.collect()) == as_multiset(want.collect())
    assert len(tables.committed(spark, f"{work}/dim", "change")) >= 3


def test_song_ingest_keeps_newest_version(spark):
    folder = _land_in_pieces("song_files", "modified_at", 4)
    work = _work()
    jobs.run_song_ingest(spark, folder, f"{work}/cat", f"{work}/quar", f"{work}/ckpt",
                         max_files_per_trigger=1).awaitTermination()
    got = jobs.read_songs(spark, f"{work}/cat").select("song_id", "path", "n_versions")
    rows = song_files.catalogue_rows(spark.read.parquet(folder))
    want = song_files.latest_version(rows.select("song_id", "path", "modified_at"), keep_order_columns=True)
    assert as_multiset(got.collect()) == as_multiset(want.select("song_id", "path", "n_versions").collect())
    quarantined = spark.read.parquet(f"{work}/quar").select("path", "reason")
    assert as_multiset(quarantined.collect()) == as_multiset(
        song_files.song_file_quarantine(spark.read.parquet(folder)).select("path", "reason").collect())


def test_daily_arrivals_count_late_files_on_their_day(spark):
    folder = _land_in_pieces("song_files", "modified_at", 3)
    work = _work()
    jobs.run_daily_arrivals(spark, folder, f"{work}/days", f"{work}/ckpt", max_files_per_trigger=1).awaitTermination()
    got = jobs.read_arrivals(spark, f"{work}/days")
    want = jobs.arrival_counts(spark.read.parquet(folder))
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_song_ingest_survives_a_restart(spark):
    folder = _land_in_pieces("song_files", "modified_at", 4, first=2)
    work = _work()
    for _ in range(2):
        jobs.run_song_ingest(spark, folder, f"{work}/cat", f"{work}/quar", f"{work}/ckpt",
                             max_files_per_trigger=1).awaitTermination()
        # The rest of the files (older ones) land while the job is stopped.
        _land_in_pieces("song_files", "modified_at", 4, folder=folder)
    got = jobs.read_songs(spark, f"{work}/cat").select("song_id", "path", "n_versions")
    rows = song_files.catalogue_rows(spark.read.parquet(folder))
    want = song_files.latest_version(rows.select("song_id", "path", "modified_at"), keep_order_columns=True)
    assert as_multiset(got.collect()) == as_multiset(want.select("song_id", "path", "n_versions").collect())
    quarantined = spark.read.parquet(f"{work}/quar").select("path", "reason")
    assert quarantined.count() == quarantined.distinct().count()


def test_batches_write_their_own_rows_and_old_changes_are_removed(spark):
    root = f"{_work()}/days"
    first = spark.createDataFrame([(d, 1, 1, 1) for d in range(300)], "day int, files long, readable_files long, songs long")
    table = tables.ChangeTable(root, jobs.daily_sums, compact_every=3)
    table.write(first, 0)
    for batch in range(1, 9):
        table.write(first.where(f"day = {batch}"), batch)
        table.write(first.where(f"day = {batch}"), batch)  # a replay after a stop
        assert spark.read.parquet(f"{root}/change={batch}").count() == 1
    # Base 5 and all after it stay for readers that began before base 8.
    assert tables.committed(spark, root, "base") == [5, 8]
    assert tables.committed(spark, root, "change") == [6, 7, 8]
    found = {r["day"]: r["files"] for r in jobs.read_arrivals(spark, root).collect()}
    assert found == {d: 2 if 1 <= d <= 8 else 1 for d in range(300)}
