"""Artist ranks against a dense solution, and the stored genre model."""

import numpy as np

from tests.conftest import data_dir
from tests.helpers import songs_frame, terms
from tunelake.operators import artists
from tunelake.plans import models


def _solved(links: set, nodes: list) -> np.ndarray:
    """Scores by solving the linear equations of all nodes at once."""
    at, n = {v: i for i, v in enumerate(nodes)}, len(nodes)
    flow = np.zeros((n, n))
    for a, b in links:
        flow[at[b], at[a]] = 1
    out = flow.sum(0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1 / n)
    return np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))


def test_artist_rank_solves_the_equations(spark):
    # Made-up lists: a loop, a self link, a repeated row, artists outside the catalogue.
    lists = {"A": "BCX", "B": "A", "C": "CAY", "D": "", "E": "DABXY", "F": "F"}
    rows = [dict(artist_id=a, song_id=f"S{a}", similar_artists=terms(*s)) for a, s in lists.items()]
    got = {r["artist_id"]: r for r in artists.artist_rank(songs_frame(spark, rows + rows[:2])).collect()}
    links = {(a, b) for a, s in lists.items() for b in s if a != b}
    nodes = sorted(set(lists) | {"X", "Y"})
    assert sorted(got) == nodes
    np.testing.assert_allclose([got[v]["score"] for v in nodes], _solved(links, nodes), rtol=1e-6)
    assert {v: got[v]["linked_by"] for v in nodes} == {v: sum(b == v for _, b in links) for v in nodes}
    assert [v for v in nodes if not got[v]["in_catalogue"]] == ["X", "Y"]


def test_artist_rank_of_the_catalogue(spark):
    folder = data_dir("sf0.01")
    got = {r["artist_id"]: r["score"] for r in models.artist_rank(spark, folder).collect()}
    links = {(r["artist_id"], r["similar_id"]) for r in models.similarity_edges(spark, folder).collect()}
    nodes = sorted(got)
    want = _solved({(a, b) for a, b in links if a != b}, nodes)
    np.testing.assert_allclose([got[v] for v in nodes], want, rtol=1e-6)


def test_artist_rank_without_songs(spark):
    assert artists.artist_rank(songs_frame(spark, [])).collect() == []


def test_backfill_keeps_own_genres_and_predicts_the_rest(spark):
    folder = data_dir("sf0.1")
    rows = models.genre_backfill(spark, folder).collect()
    own = [r for r in rows if r["label"] is not None]
    assert 0 < len(own) < len(rows)
    assert all(r["genre"] == r["label"] for r in own)
    assert {r["predicted"] for r in rows} <= {r["label"] for r in own}
    assert all(r["genre"] == r["predicted"] for r in rows if r["label"] is None)
    sides = {r["song_id"]: r["split"] for r in models.train_test_split(spark, folder).collect()}
    test = [r for r in own if sides[r["song_id"]] == "test"]
    labels = [r["label"] for r in test]
    assert sum(r["predicted"] == r["label"] for r in test) > max(labels.count(x) for x in set(labels))
