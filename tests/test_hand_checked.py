"""Small made-up catalogues whose answers can be worked out by hand."""

import math

import pytest

from tests.helpers import songs_frame, terms
from tunelake.functions import numeric
from tunelake.operators import artists, features, similarity, tags

NAN = float("nan")
# Seven made-up songs: id, artist, location, year, terms, duration, tempo, loudness, time signature.
SEVEN = [
    ("s1", "A", "France", 2006, ("rock", "pop"), 200.0, 120.0, -10.0, 4),
    ("s2", "A", "France", 0, ("rock", "pop"), 300.0, 0.0, -6.0, 4),
    ("s3", "A", "France", 1999, ("rock", "pop"), 100.5, 90.0, -8.5, 3),
    ("s4", "B", "Peru", 2006, ("blues", "pop", "rock"), 400.0, 150.0, -20.0, 4),
    ("s5", "C", "Peru", 2006, ("jazz",), 250.0, 100.0, NAN, 4),
    ("s6", "D", None, 1999, (), 501.0, 60.0, -4.0, 4),
    ("s7", "C", "Peru", 0, ("jazz",), 150.0, 80.0, -12.0, 0),
]


@pytest.fixture(scope="module")
def seven(spark):
    rows = [dict(song_id=s, artist_id=a, artist_location=loc, year=y, artist_terms=terms(*t), duration=d,
                 tempo=tp, loudness=ld, time_signature=ts) for s, a, loc, y, t, d, tp, ld, ts in SEVEN]
    return songs_frame(spark, rows)


def test_tag_metric_means(seven):
    got = {r["term"]: (r["songs"], r["avg_tempo"], r["avg_loudness"]) for r in tags.tag_metric_means(seven).collect()}
    assert got["pop"] == (4, 90.0, -11.125)
    assert got["rock"] == (4, 90.0, -11.125)
    assert got["jazz"] == (2, 90.0, -12.0)
    assert got["blues"] == (1, 150.0, -20.0)


def test_genre_training_set(seven):
    got = {r["song_id"]: (r["loudness_sc"], r["tempo_sc"], r["duration_sc"], r["filtered_genre"])
           for r in features.genre_training_set(seven).collect()}
    assert got == {"s1": (0.63, 0.67, 0.25, "rock"), "s3": (0.75, 0.33, 0.0, "rock"),
                   "s4": (0.0, 1.0, 0.75, "pop")}


def test_artist_profile(seven):
    got = {r["artist_id"]: r for r in artists.artist_profile(seven).collect()}
    a = got["A"]
    assert (a["songs"], a["avg_tempo"], a["first_year"], a["last_year"]) == (3, 70.0, 1999, 2006)
    assert math.isclose(got["C"]["avg_loudness"], -12.0)


def test_rounding_ties_go_away_from_zero(spark):
    df = spark.createDataFrame([(0.5,), (-0.5,), (2.5,), (-2.5,), (NAN,), (None,)], "x double")
    got = [r[0] for r in df.select(numeric.round_half_away("x")).collect()]
    assert got == [1, -1, 3, -3, None, None]


def test_ratio_round2_halves_up(spark):
    df = spark.createDataFrame([(57, 200), (1, 3), (0, 7), (7, 7)], "n long, d long")
    got = [r[0] for r in df.select(numeric.ratio_round2("n", "d")).collect()]
    assert got == [0.29, 0.33, 0.0, 1.0]


def test_neighbor_overlap_fixed_assignment(spark):
    assign = spark.createDataFrame([("A", 0), ("B", 0), ("C", 1), ("D", 1)], "artist_id string, cluster int")
    lists = spark.createDataFrame([("A", ["B", "C", "Z"]), ("B", ["C", "A"]), ("C", ["D"]), ("D", [])],
                                  "artist_id string, similar_artists array<string>")
    ov = {r["artist_id"]: r["overlap"] for r in similarity.neighbor_overlap(assign, lists).collect()}
    assert ov == pytest.approx({"A": 100 / 3, "B": 50.0, "C": 100.0, "D": 0.0})
    summary = similarity.overlap_summary(similarity.neighbor_overlap(assign, lists)).first()
    assert summary["mean_overlap"] == pytest.approx(45.8333333)
    assert summary["max_overlap"] == 100.0
    assert similarity.cluster_size_mean(assign).first()["mean_size"] == 2.0


def test_cluster_peers_cap_and_self_removal(spark):
    rows = [(f"A{i:03d}", 0) for i in range(150)] + [("B000", 1)]
    assign = spark.createDataFrame(rows, "artist_id string, cluster int")
    got = {r["artist_id"]: r for r in similarity.cluster_peers(assign, cap=100).collect()}
    assert got["A000"]["cluster_size"] == 150
    assert got["A000"]["peers"] == [f"A{i:03d}" for i in range(1, 101)]
    assert got["A050"]["peers"] == [f"A{i:03d}" for i in range(0, 101) if i != 50]
    assert got["B000"]["peers"] == []


def test_one_hot_drops_last_category(seven):
    rows = {r["song_id"]: (r["label_index"], r["one_hot"]) for r in features.one_hot_genre(seven).collect()}
    assert rows["s1"] == (0, [1.0])
    assert rows["s4"] == (1, [0.0])
