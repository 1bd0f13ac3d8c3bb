"""Approximate queries stay within their stated bounds of the exact answers."""

import numpy as np
import pytest

from tests.conftest import data_dir
from tunelake.operators import tags
from tunelake.plans.tables import songs_text


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_frequent_terms_bounds(spark, scale):
    songs = songs_text(spark, data_dir(scale))
    n = songs.count()
    exact = {r["term"]: r["songs"] for r in tags.tag_counts(songs).collect()}
    est = {r["term"]: r["songs_est"] for r in tags.approx_tag_counts(songs).collect()}
    for t, c in exact.items():
        if c >= 0.01 * n:
            assert t in est
        if c < 0.005 * n:
            assert t not in est
    for t, e in est.items():
        assert exact[t] - 0.001 * n <= e <= exact[t] + 0.001 * n


def test_frequent_terms_bounds_when_summaries_prune(spark):
    # Made-up term lists: a few heavy terms among many rare ones, with only
    # 5 counters per task so the summaries must prune.
    from tests.helpers import songs_frame, terms

    rows = []
    for i in range(400):
        items = ["rock"] if i % 2 == 0 else ["pop"]
        if i % 5 == 0:
            items.append("jazz")
        items.append(f"rare{i}")
        rows.append(dict(song_id=f"S{i}", artist_terms=terms(*items)))
    songs = songs_frame(spark, rows).repartition(4)
    est = {r["term"]: r["songs_est"] for r in tags.approx_tag_counts(songs, support=0.1, counters=5).collect()}
    exact = {"rock": 200, "pop": 200, "jazz": 80}
    assert {"rock", "pop", "jazz"} <= set(est)
    for t, e in est.items():
        assert e <= exact.get(t, 1)
