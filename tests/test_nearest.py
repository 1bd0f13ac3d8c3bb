"""Nearest neighbours against comparing all pairs, over one cell and over many."""

from __future__ import annotations

import numpy as np
import pytest

from tunelake.operators.nearest import nearest_neighbours


@pytest.mark.parametrize("cell_places", [20, 2000])
def test_neighbours_equal_all_pairs(spark, cell_places):
    rng = np.random.default_rng(4)
    spread = rng.normal(size=(250, 3)) * [1, 5, 0.1]
    grid = rng.integers(0, 3, size=(60, 3)).astype(float)  # many equal places and equal distances
    where = np.concatenate([spread, grid, np.zeros((80, 3)), [[-0.0, 0.0, 0.0], [1e6, 0, 0]]])
    keys = [f"k{i:03}" for i in rng.permutation(len(where))]
    rows = [(k, *map(float, x), "x") for k, x in zip(keys, where, strict=True)]
    odd = [("null", None, 1.0, 1.0, "x"), ("nan", float("nan"), 1.0, 1.0, "x"), ("inf", float("inf"), 1.0, 1.0, "x"), (None, 1.0, 1.0, 1.0, "x")]
    points = spark.createDataFrame(rows + odd, "id string, a double, b double, c double, at string")
    found = {}
    for r in nearest_neighbours(points, "id", ["a", "b", "c"], 10, cell_places).collect():
        found.setdefault(r["id"], {})[r["position"]] = (r["distance"], r["neighbour"])
    assert found.keys() == set(keys)
    for key, x in zip(keys, where, strict=True):
        apart = np.sqrt(((where - x) ** 2).sum(axis=1))
        want = sorted((d, k) for d, k in zip(apart, keys, strict=True) if k != key)[:10]
        assert [found[key][i] for i in range(1, 11)] == want


def test_few_and_no_rows(spark):
    points = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", 1.5)], "id string, x double")
    found = nearest_neighbours(points, "id", ["x"]).orderBy("id", "position").collect()
    assert [tuple(r) for r in found] == [("a", 1, "c", 0.5), ("a", 2, "b", 2.0), ("b", 1, "c", 1.5), ("b", 2, "a", 2.0),
                                         ("c", 1, "a", 0.5), ("c", 2, "b", 1.5)]
    assert nearest_neighbours(points.limit(0), "id", ["x"]).count() == 0
