"""Song histories: late files, versions without a change, and reading a past state back."""

import datetime

from tunelake.operators.history import song_history, songs_at

SCHEMA = ("song_id string, modified_at timestamp, path string, song_index int, artist_id string, title string, "
          "duration double, tempo double, loudness double, year int")


def _day(n: int) -> datetime.datetime:
    return datetime.datetime(2026, 3, n)


def _version(song: str, day: int, title: str | None, path: str = "p", place: int = 0, tempo: float | None = float("nan")):
    return (song, _day(day), path, place, "A", title, 100.0, tempo, None, 2000)


# Made-up versions, delivered out of order.
VERSIONS = [_version("S", 9, "new"), _version("S", 1, "old"), _version("S", 3, "old"), _version("T", 2, None),
            _version("S", 5, "lost", "a"), _version("S", 5, "lost too", "b", 0), _version("S", 5, "old", "b", 1)]


def test_versions_without_a_change_are_left_out(spark):
    found = sorted(song_history(spark.createDataFrame(VERSIONS, SCHEMA)).collect(), key=lambda r: (r["song_id"], r["valid_from"]))
    assert [(r["song_id"], r["title"], r["valid_from"], r["valid_to"]) for r in found] == [
        ("S", "old", _day(1), _day(9)), ("S", "new", _day(9), None), ("T", None, _day(2), None)]


def test_a_late_file_splits_a_period_and_past_states_are_read_back(spark):
    late = song_history(spark.createDataFrame([*VERSIONS, _version("S", 4, "between")], SCHEMA))

    def state(day: int) -> dict:
        return {r["song_id"]: r["title"] for r in songs_at(late, _day(day)).collect()}

    assert state(1) == {"S": "old"}
    assert state(4) == {"S": "between", "T": None}
    assert state(5) == {"S": "old", "T": None}
    assert state(20) == {"S": "new", "T": None}


def test_no_versions_give_no_history(spark):
    assert song_history(spark.createDataFrame([], SCHEMA)).count() == 0
