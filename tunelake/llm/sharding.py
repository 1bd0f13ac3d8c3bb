"""Sharding by rendezvous hashing over weighted shards.

Every shard draws a score for a record's key, and the highest score wins. A new
shard can only win records for itself, so adding one moves few records and
none between the old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.lineage import number_rows


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) of a key; a shard gets keys in proportion to its
    weight. Null keys all go to one shard."""
    def score(shard: int, weight: float) -> Column:
        # 52 bits and a half are exact in a double, so a draw never rounds to 0 or 1.
        draw = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 12) + F.lit(0.5)) / float(1 << 52)
        return F.struct((-F.lit(float(weight)) / F.log(draw)).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[score(i, w) for i, w in enumerate(weights)]))["shard"]


def assign_shards(rows: DataFrame, key: str, tie: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard`` and ``slot`` (0, 1, ... within the shard, without gaps).

    Every column of ``rows`` is kept; columns already named shard or slot are
    replaced. Rows with the same key share a shard. Slots follow the hash of key
    and ``tie`` (another column, which spreads the rows of a very common key).
    """
    spread = F.xxhash64(key, tie)
    placed = rows.drop("shard", "slot").withColumn("shard", rendezvous_shard(F.col(key), weights))
    return number_rows(placed, ["shard"], [F.pmod(spread, F.lit(1024))], [spread], "slot")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 40 equal shards, and where each would go with one shard more."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"))
    placed = assign_shards(docs, "doc_id", "text_crc32", [1.0] * 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         rendezvous_shard(F.col("doc_id"), [1.0] * 41).alias("grown_shard"))
