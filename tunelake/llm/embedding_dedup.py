"""Near-duplicate vectors by iterative quantisation.

A learned rotation turns vectors into balanced binary codes. Codes are cut into
substrings, one hash table each; vectors that share a substring in any table are
compared by their exact cosine. Equal vectors are one node from the start, and
crowded buckets are compared block by block, so no task ever holds a whole group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.components import connected_components, smallest_in_component
from tunelake.llm.lineage import stored
from tunelake.llm.word_hashes import mix

#: Hash tables, and so substrings per code.
TABLES = 6
MAX_BITS = 60
#: Vectors of a bucket that one task compares with another such block.
BLOCK = 1000


@dataclass
class Quantiser:
    mean: np.ndarray
    rotation: np.ndarray

    def bits(self, unit: np.ndarray) -> np.ndarray:
        return (unit - self.mean) @ self.rotation > 0


def fit_quantiser(unit: np.ndarray, rounds: int = 40, seed: int = 3) -> Quantiser:
    """Principal directions, rotated so that signs lose as little as possible."""
    mean = unit.mean(0)
    size = min(MAX_BITS, unit.shape[1])
    _, directions = np.linalg.eigh(np.cov((unit - mean).T).reshape(unit.shape[1], -1))
    basis = directions[:, ::-1][:, :size]
    projected = (unit - mean) @ basis
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(rounds):
        signs = np.where(projected @ rotation > 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(projected.T @ signs)
        rotation = left @ right
    return Quantiser(mean, basis @ rotation)


def _unit_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(which rows hold usable vectors of this size, those vectors with length 1)."""
    usable, vectors = np.zeros(len(column), bool), []
    for i, value in enumerate(column):
        if value.is_valid and len(value) == size and value.values.null_count == 0:
            v = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
            length = np.linalg.norm(v)
            if np.isfinite(length) and length > 0:
                usable[i] = True
                vectors.append(v / length)
    return usable, np.array(vectors).reshape(-1, size)


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, sample: int = 20_000) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors``
    (vec_id, embedding, label).

    Vectors with equal labels link if their cosine reaches ``threshold`` and
    they meet in a hash table. The rotation is fitted on the ``sample`` vectors
    with the smallest hashes; their commonest length is the one that counts.
    Null, zero or non-finite vectors, those of another length, and those with a
    null label link with nothing. Ids that repeat count as separate vectors.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    chosen = rows.where("embedding is not null").select("embedding").orderBy(F.xxhash64("embedding")).limit(sample).toPandas()
    sizes = chosen["embedding"].map(len)
    size = int(sizes.mode().iloc[0]) if len(sizes) else 0
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not size:
        return alone
    _, unit = _unit_vectors(pa.array(list(chosen["embedding"][sizes == size]), pa.list_(pa.float64())), size)
    if len(unit) < 2:
        return alone
    model = rows.sparkSession.sparkContext.broadcast(fit_quantiser(unit))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, unit = _unit_vectors(batch.column("embedding"), size)
            weights = np.int64(1) << np.arange(MAX_BITS, dtype=np.int64)[: model.value.rotation.shape[1]]
            codes = model.value.bits(unit) @ weights if len(unit) else np.zeros(0, np.int64)
            raw = unit.view(np.uint64)
            marks = mix(raw + np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            both = np.stack((marks.sum(1, dtype=np.uint64), np.bitwise_xor.reduce(mix(marks), axis=1)), 1)
            place = np.cumsum(usable) - 1
            pick = pa.array(np.where(usable, place, 0), mask=~usable)
            columns = (pa.array([b.tobytes() for b in both], pa.binary()), pa.array(codes, pa.int64()), pa.array(list(unit), pa.list_(pa.float64())))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *(c.take(pick) for c in columns)],
                                             ["vec_id", "label", "mark", "code", "unit"])

    coded = rows.mapInArrow(encode, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, "
                                    f"label {rows.schema['label'].dataType.simpleString()}, mark binary, code long, unit array<double>")
    key = F.when(F.col("label").isNotNull() & F.col("mark").isNotNull(), F.concat("mark", F.col("label").cast("string").cast("binary")))
    coded = stored(coded.withColumn("node", key), "vector-codes")
    nodes = coded.where("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
        F.first("code").alias("code"), F.first("unit").alias("unit"))
    nodes = stored(nodes, "distinct-vectors")

    # Longer substrings for larger tables keep the buckets about as full.
    bits = min(MAX_BITS // TABLES, size // TABLES, max(1, math.ceil(math.log2(max(nodes.count(), 1) / 2000 + 1))))
    part = lambda table: F.shiftright("code", table * (min(MAX_BITS, size) // TABLES)).bitwiseAND((1 << bits) - 1)
    tables = F.array(*[F.struct(F.lit(t).alias("table"), part(t).alias("part")) for t in range(TABLES)])
    placed = nodes.select("node", "label", "copies", "code", "unit", F.inline(tables))
    crowd = nodes.select("label", F.inline(tables)).groupBy("label", "table", "part").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = placed.join(crowd, ["label", "table", "part"]).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    step = min(MAX_BITS, size) // TABLES

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        x, codes = np.stack(frame["unit"].to_numpy()), frame["code"].to_numpy(np.int64)
        close = x @ x.T >= threshold
        np.fill_diagonal(close, False)
        for earlier in range(int(frame["table"].iloc[0])):  # pairs that an earlier table has found
            piece = (codes >> (earlier * step)) & ((1 << bits) - 1)
            close &= piece[:, None] != piece[None, :]
        own = frame["own"].to_numpy()
        if frame["low"].iloc[0] != frame["high"].iloc[0]:  # pairs within a block have a task of their own
            close &= own[:, None] != own[None, :]
        links = close @ frame["copies"].to_numpy(np.int64)
        head = np.arange(len(x))
        while True:  # the smallest row within reach stands for its group
            lower = np.minimum(head, np.where(close, head[None, :], len(x)).min(1))
            lower = lower[lower]
            if (lower == head).all():
                break
            head = lower
        found = links > 0
        names = frame["node"].to_numpy()
        return pd.DataFrame({"node": names[found], "links": links[found], "head": names[head[found]]})

    found = stored(placed.groupBy("label", "table", "part", "low", "high").applyInPandas(
        compare, "node binary, links long, head binary"), "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("head").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    full = nodes.select("node", "first_id", "copies").join(links, "node", "left").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    full = smallest_in_component(full, "first_id").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("smallest").alias("component_id"))
    linked = coded.where("node is not null").select("vec_id", "node").join(full, "node").select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
    rest = coded.where("node is null").select("vec_id", F.lit(0).cast("long"), "vec_id", F.lit(True))
    return linked.union(rest)


def embedding_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings with equal labels."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
