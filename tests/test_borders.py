"""Countries of points from border rings, against a test of every edge."""

import json
import math
import random

import pytest

from tunelake.functions.geometry import ring_cells
from tunelake.operators import enrich


def _inside(x: float, y: float, ring: list) -> bool:
    odd = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if ((x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(x1, x2) <= x <= max(x1, x2)
                and min(y1, y2) <= y <= max(y1, y2)):
            return True
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            odd = not odd
    return odd


def _borders(spark, rings: dict):
    rows = [(name, json.dumps([{"lat": y, "lon": x} for x, y in ring])) for name, ring in rings.items()]
    return spark.createDataFrame(rows, "country string, ring string")


# Made-up countries: a jagged coast, a box on whole degrees, a U open to the right, a single place.
_DRAW = random.Random(5)
COAST = [(9 * math.cos(a / 50) * (1 + _DRAW.random() / 3), 7 * math.sin(a / 50) * (1 + _DRAW.random() / 3)) for a in range(314)]
RINGS = {"Coast": COAST, "Box": [(-2, -2), (2, -2), (2, 2), (-2, 2), (-2, -2)],
         "Bay": [(4, 4), (12, 4), (12, 6), (6, 6), (6, 8), (12, 8), (12, 10), (4, 10)], "Place": [(20, 20)]}


@pytest.mark.parametrize("cell", [None, 0.25, 1.0, 8.0])
def test_countries_equal_a_test_of_every_edge(spark, cell):
    corners = [(float(x), float(y)) for x in range(-4, 14) for y in range(-4, 12)] + [(20.0, 20.0), (90.0, 0.0)]
    spread = [(_DRAW.uniform(-14, 14), _DRAW.uniform(-12, 12)) for _ in range(1500)]
    points = corners + spread + COAST[::10]
    got = enrich.point_countries(spark.createDataFrame([(y, x) for x, y in points], "lat double, lon double"),
                                 _borders(spark, RINGS), cell=cell).collect()
    assert len(got) == len(set(points))
    for r in got:
        assert r["country"] == min((n for n, ring in RINGS.items() if _inside(r["lon"], r["lat"], ring)), default=None), r


def test_edges_per_cell_do_not_grow_with_the_detail(spark):
    most = []
    for n in (500, 5000):
        circle = [(30 * math.cos(2 * math.pi * i / n), 30 * math.sin(2 * math.pi * i / n)) for i in range(n)]
        edges = enrich.border_edges(_borders(spark, {"Round": circle}))
        cells = ring_cells(edges, ["ring_id", "country"], enrich.cell_width(edges))
        most.append(cells.selectExpr("max(size(edges))").first()[0])
    assert max(most) <= 20


def test_no_borders_give_no_country(spark):
    points = spark.createDataFrame([(1.0, 2.0)], "lat double, lon double")
    assert [r["country"] for r in enrich.point_countries(points, _borders(spark, {"Box": []})).collect()] == [None]
