"""Element-wise sums of arrays that many tasks have counted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows per array: small rows keep the groups that are summed in one task small.
CHUNKS = 256


def chunked(counts: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Cut a task's counters (a multiple of 256 long) into rows (chunk, counts)."""
    for i, part in enumerate(np.split(counts.astype(np.int64), CHUNKS)):
        yield i, part.tobytes()


def summed(rows: DataFrame, size: int) -> np.ndarray:
    """Add up the rows (chunk int, counts binary) of all tasks.

    Two levels of sums keep each step's input bounded however many tasks there
    were; the driver receives one array of ``size`` counters.
    """
    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(size // CHUNKS, np.int64)
        for c in frame["counts"]:
            total += np.frombuffer(c, np.int64)
        return frame.iloc[:1].assign(counts=[total.tobytes()])

    schema = "chunk int, counts binary, part int"
    part = F.expr("cast(pmod(xxhash64(counts), 256) as int)")
    rows = rows.select("chunk", "counts", part.alias("part")).groupBy("chunk", "part").applyInPandas(add, schema)
    total = np.zeros(size, np.int64)
    for r in rows.groupBy("chunk").applyInPandas(add, schema).collect():
        total[r["chunk"] * (size // CHUNKS) :][: size // CHUNKS] = np.frombuffer(r["counts"], np.int64)
    return total
