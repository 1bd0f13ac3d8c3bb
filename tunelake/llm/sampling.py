"""Bounded samples of labelled texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.llm.lineage import broadcast_if_small, durable


def smallest_hashes(labelled: DataFrame, label: str, size: int, text_hash: Column | None = None) -> DataFrame:
    """(label, hash) of the ``size`` distinct texts of each label with the smallest hashes.

    ``text_hash`` names the hashes of a table that holds them instead of the texts.

    Hashes are spread evenly, so only those in the lowest part of their range
    are ranked: about four times as many as needed, however common a label is.
    """
    texts = durable(labelled.select(label, (F.xxhash64("text") if text_hash is None else text_hash).alias("hash")).distinct())
    counts = broadcast_if_small(durable(texts.groupBy(label).agg(F.count(F.lit(1)).alias("texts"))))
    height = F.col("hash") / float(1 << 64) + 0.5
    low = texts.join(counts, label).where(height * F.col("texts") <= 4 * size)
    rank = F.row_number().over(Window.partitionBy(label).orderBy("hash"))
    return low.withColumn("rank", rank).where(F.col("rank") <= size).select(label, "hash")
