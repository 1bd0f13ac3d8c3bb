"""Exact nearest neighbours of every row by a few numeric columns, without comparing all pairs.

Space is cut into cells of about equally many places. A place first finds its
neighbours within its own cell; the distance to the last of them bounds how far
the true ones can be. It then visits exactly those other cells that lie within that
distance, which proves its list complete.

Rows at the same place are one place with its smallest keys, so any number of equal
rows costs no more than one. Cells that very many places visit are copied to
several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.session import checkpoint_root

#: Places per cell, sampled places per cell that set its borders, and visitors per task.
CELL_PLACES, CELL_SAMPLE, TASK_VISITORS = 2000, 16, 20_000


class Cells:
    """A tree of cuts through space; its leaves are the cells."""

    def __init__(self, sample: np.ndarray, cells: int) -> None:
        self.nodes: list[tuple[int, float, int, int]] = []  # axis, cut, nodes below and above
        self.count = 0
        self._grow(sample, max(1, math.ceil(len(sample) / cells)))

    def _grow(self, sample: np.ndarray, leaf_size: int) -> int:
        number = len(self.nodes)
        self.nodes.append((-1, 0.0, self.count, 0))
        spread = np.ptp(sample, axis=0) if len(sample) else np.zeros(1)
        axis = int(spread.argmax())
        if len(sample) <= leaf_size or not spread[axis]:
            self.count += 1
            return number
        values = np.sort(sample[:, axis])
        cut = values[len(values) // 2 - 1]
        cut = cut if cut < values[-1] else values[values < values[-1]][-1]
        low = sample[:, axis] <= cut
        self.nodes[number] = (axis, float(cut), self._grow(sample[low], leaf_size), self._grow(sample[~low], leaf_size))
        return number

    def within(self, points: np.ndarray, radius: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Every cell with the positions of the points that it may be within ``radius`` of."""
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            axis, cut, below, above = self.nodes[node]
            if not len(rows):
                continue
            if axis < 0:
                yield below, rows
                continue
            at, reach = points[rows, axis], radius[rows]
            waiting += [(below, rows[at - reach <= cut]), (above, rows[at + reach > cut])]


def _nearest(points: np.ndarray, others: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, distances, positions) of the k nearest ``others`` for blocks of points; ties in their order."""
    rows = max(1, 2_000_000 // max(1, others.size))
    for start in range(0, len(points), rows):
        apart = np.sqrt(((points[start : start + rows, None] - others[None]) ** 2).sum(axis=2))
        order = np.argsort(apart, axis=1, kind="stable")[:, :k]
        yield start, np.take_along_axis(apart, order, axis=1), order


def _durable(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _places(points: DataFrame, key: str, k: int) -> DataFrame:
    """One row per place: ``at``, ``place`` (its smallest key) and ``keys`` (its k smallest)."""
    rank = F.row_number().over(Window.partitionBy("at").orderBy(key))
    first = points.withColumn("rank", rank).where(F.col("rank") <= k)
    return first.groupBy("at").agg(F.array_sort(F.collect_list(key)).alias("keys")).select(
        "at", F.col("keys")[0].alias("place"), "keys")


def nearest_neighbours(points: DataFrame, key: str, columns: list[str], k: int = 10, cell_places: int = CELL_PLACES) -> DataFrame:
    """The ``k`` nearest other rows of every row, by Euclidean distance over ``columns``.

    ``points`` has one row per ``key``. Returns key, position (from 1), neighbour (its
    key) and distance, nearest first, ties by key. Tables of up to ``k`` rows give all
    others. Rows in which the key or a column is null, NaN or infinite are left out.
    """
    finite = F.col(key).isNotNull()
    for c in columns:
        finite &= F.abs(F.col(c).cast("double")) < float("inf")
    # Adding 0.0 turns -0.0 into 0.0, so that equal places have equal arrays.
    at = F.array(*[F.col(c).cast("double") + F.lit(0.0) for c in columns])
    points = _durable(points.where(finite).select(key, at.alias("at")))
    places = _durable(_places(points, key, k + 1))
    total = places.count()
    count = max(1, math.ceil(total / cell_places))
    share = min(1.0, 1.2 * count * CELL_SAMPLE / max(total, 1))
    sample = places.select("at").sample(share, seed=1).toPandas()["at"] if count > 1 else []
    cells = Cells(np.array([*sample]).reshape(-1, len(columns)), count)
    kind = points.schema[key].dataType.simpleString()
    place = f"at array<double>, place {kind}, keys array<{kind}>"

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            if len(frame):
                where, radius = np.stack(frame["at"]), frame["radius"].to_numpy()
                yield pd.concat([frame.iloc[rows].assign(cell=cell) for cell, rows in cells.within(where, radius)])

    def bounds(frame: pd.DataFrame) -> pd.DataFrame:
        where = np.stack(frame["at"])
        # A cell with too few places bounds nothing.
        reach = [apart[:, k] if len(where) > k else np.full(len(apart), np.inf) for _, apart, _ in _nearest(where, where, k + 1)]
        return frame.assign(radius=np.concatenate(reach) * (1 + 1e-9))

    def compare(visitors: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        names = ["place", "distance", "other", "keys"]
        if not len(visitors) or not len(held):
            return pd.DataFrame(columns=names)
        held = held.sort_values("place", ignore_index=True)
        found = []
        for start, apart, order in _nearest(np.stack(visitors["at"]), np.stack(held["at"]), k + 1):
            near = apart <= visitors["radius"].to_numpy()[start : start + len(apart), None]
            row, _ = np.nonzero(near)
            found.append(pd.DataFrame({"place": visitors["place"].to_numpy()[start + row], "distance": apart[near],
                                       "other": held["place"].to_numpy()[order[near]], "keys": held["keys"].to_numpy()[order[near]]}))
        return pd.concat(found)

    homes = places.withColumn("radius", F.lit(0.0)).mapInPandas(visits, f"{place}, radius double, cell int")
    homes = _durable(homes.groupBy("cell").applyInPandas(bounds, f"{place}, radius double, cell int"))
    visitors = _durable(homes.drop("cell", "keys").mapInPandas(visits, f"at array<double>, place {kind}, radius double, cell int"))
    tasks = visitors.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TASK_VISITORS).cast("int").alias("tasks"))
    asking = visitors.join(tasks, "cell").withColumn("task", F.pmod(F.hash("place"), F.col("tasks"))).drop("tasks")
    held = homes.join(tasks, "cell").withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))).drop("tasks")
    near = asking.groupBy("cell", "task").cogroup(held.groupBy("cell", "task")).applyInPandas(
        compare, f"place {kind}, distance double, other {kind}, keys array<{kind}>")

    # The k + 1 nearest places, the own one included, hold the k nearest others of every row.
    closest = F.slice(F.array_sort(F.collect_list(F.struct("distance", "other", "keys"))), 1, k + 1)
    listed = F.flatten(F.transform(closest, lambda p: F.transform(p["keys"], lambda i: F.struct(p["distance"].alias("distance"), i.alias("key")))))
    lists = near.groupBy("place").agg(F.slice(F.array_sort(listed), 1, k + 1).alias("near")).join(places.select("place", "at"), "place")
    others = F.slice(F.filter("near", lambda n: n["key"] != F.col(key)), 1, k)
    found = points.join(lists.select("at", "near"), "at").select(key, F.posexplode(others).alias("position", "near"))
    return found.select(key, (F.col("position") + 1).alias("position"), F.col("near.key").alias("neighbour"), F.col("near.distance").alias("distance"))
