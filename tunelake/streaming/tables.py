"""Tables that streaming jobs keep current by writing only what changed.

A table is a folder of changes ``<root>/change=<batch id>``. Each holds what one
micro-batch adds, already combined per key. Readers combine the changes of all
batches in the same way, so no job keeps earlier rows in streaming state. Now
and then a ``<root>/base=<batch id>`` sums up everything up to that batch.

A replayed batch overwrites its own folder, so stops and restarts neither lose
nor repeat rows. The function that combines must give the same result in
whatever order and grouping it is applied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.session import file_system

#: Changes that readers combine at most before they are summed up.
COMPACT_EVERY = 20

Combine = Callable[[DataFrame], DataFrame]


def committed(spark: SparkSession, root: str, kind: str) -> list[int]:
    """Batch ids with a fully written folder of this kind (a ``_SUCCESS`` marker)."""
    fs, folder = file_system(spark, root)
    if not fs.exists(folder):
        return []
    found = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith(f"{kind}=")]
    return sorted(int(p.getName().partition("=")[2]) for p in found if fs.exists(p.suffix("/_SUCCESS")))


def read_table(spark: SparkSession, root: str, combine: Combine, until: int | None = None) -> DataFrame | None:
    """The table after all committed batches; None before the first. ``until``
    leaves out later batches and the base of that batch itself."""
    bases = [b for b in committed(spark, root, "base") if until is None or b < until]
    changes = [c for c in committed(spark, root, "change") if c > max(bases, default=-1) and (until is None or c <= until)]
    paths = [*(f"{root}/base={b}" for b in bases[-1:]), *(f"{root}/change={c}" for c in changes)]
    return combine(spark.read.parquet(*paths)) if paths else None


class ChangeTable:
    """The writing side of a table, for one run of a job."""

    def __init__(self, root: str, combine: Combine, compact_every: int = COMPACT_EVERY) -> None:
        self.root, self.combine, self.compact_every = root, combine, compact_every
        self._written: list[tuple[int, str]] = []

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store what a batch adds; costs as much as the batch is large."""
        spark = rows.sparkSession
        self._store(self.combine(rows), "change", batch_id)
        bases = [b for b in committed(spark, self.root, "base") if b < batch_id]
        if batch_id - max(bases, default=-1) >= self.compact_every:
            self._store(read_table(spark, self.root, self.combine, until=batch_id), "base", batch_id)
            self._remove_before(spark, max(bases, default=-1))

    def _store(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        path = f"{self.root}/{kind}={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        # A base stands for its own batch; changes are part of the next base.
        self._written.append((batch_id + (kind == "base"), path))

    def _remove_before(self, spark: SparkSession, base: int) -> None:
        """Remove what this run wrote and the base before the newest one covers.
        Readers that began before the newest base keep their files that long."""
        old = [path for covered_by, path in self._written if covered_by <= base]
        self._written = [(covered_by, path) for covered_by, path in self._written if covered_by > base]
        for path in old:
            fs, folder = file_system(spark, path)
            fs.delete(folder, True)


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Append-only log partitioned by batch id; a replayed batch overwrites
    its own partition only."""
    df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
