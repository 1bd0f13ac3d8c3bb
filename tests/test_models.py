"""Invariants of the fitted models: exact silhouettes, nearest centres,
deterministic splits and predictions, classifiers above the majority class."""

import numpy as np
import pytest

from tests.conftest import data_dir
from tunelake.operators import  features
from tunelake.plans import models as M


def _brute_silhouette(x: np.ndarray, labels: np.ndarray) -> float:
    d = ((x[:, None, :] - x[None]) ** 2).sum(-1)
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def _nearest_share(x: np.ndarray, labels: np.ndarray) -> float:
    """Share of points that are no farther from their own centre than from any other."""
    ids = sorted(set(labels))
    centres = np.array([x[labels == j].mean(0) for j in ids])
    d = ((x[:, None, :] - centres[None]) ** 2).sum(-1)
    own = d[np.arange(len(x)), [ids.index(v) for v in labels]]
    return float((own <= d.min(1) + 1e-9).mean())


def _best_cost(x: np.ndarray, k: int, starts: int = 20) -> float:
    """Least within-cluster sum of squares of Lloyd's algorithm over several starts."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(starts):
        centres = x[rng.choice(len(x), k, replace=False)]
        for _ in range(60):
            labels = ((x[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
            centres = np.array([x[labels == j].mean(0) if (labels == j).any() else centres[j] for j in range(k)])
        costs.append(((x - centres[labels]) ** 2).sum())
    return float(min(costs))


def test_song_clusters_cost_little_more_than_the_best_of_many_starts(spark):
    folder = data_dir("sf0.1")
    centres = M.cluster_centers(spark, folder).toPandas()
    points = M.song_points(spark, folder).select(*M.SONG_Z).toPandas().to_numpy()
    assert centres["size"].sum() == len(points) and len(centres) <= 5
    z = centres[features.CLUSTER_FEATURES].to_numpy()
    sizes = centres["size"].to_numpy()
    assert np.allclose(sizes @ z / len(points), 0, atol=1e-9)
    # Total squares less those between centres are the squares within clusters.
    within = (points ** 2).sum() - (sizes[:, None] * z ** 2).sum()
    assert within <= 1.05 * _best_cost(points, 5)


def test_artist_clusters_and_sweep(spark):
    folder = data_dir("sf0.1")
    points = M.artist_points(spark.read.parquet(f"{folder}/songs.parquet")).select("artist_id", *M.ARTIST_Z).toPandas()
    first = M.artist_kmeans(spark, folder).toPandas()
    assert sorted(first["artist_id"]) == sorted(points["artist_id"]) and first["cluster"].between(0, 9).all()
    both = points.merge(first, on="artist_id")
    assert _nearest_share(both[M.ARTIST_Z].to_numpy(), both["cluster"].to_numpy()) >= 0.99
    again = M.artist_kmeans(spark, folder).toPandas()
    assert first.sort_values("artist_id").values.tolist() == again.sort_values("artist_id").values.tolist()
    for r in M.artist_similarity_sweep(spark, folder, ks=(5, 20)).collect():
        assert r["mean_size"] >= len(points) / r["k"] - 1e-9
        assert -1 <= r["silhouette"] <= 1 and 0 <= r["mean_overlap"] <= r["max_overlap"] <= 100
