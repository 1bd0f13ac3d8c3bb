"""Mixing sources to target weights by systematic sampling.

Every source gets a target share of all words. Within a source each document is
expected the same number of times; the expectations are summed up in a fixed
order, one random offset per source is added, and a document is taken once for
every whole number its interval of the running sum crosses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.llm.lineage import durable, number_rows

#: A word is a run of characters other than ASCII white space.
WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Add ``place`` and ``target`` to a table (source, source_size) with one row per source.

    Sources in code-point order, null last, take the weights in turn. Together
    the targets make up the total size. None exceeds ``max_repeats`` times its
    source; what a source cannot take goes to the others by weight.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights) + 1)
    caps = sizes.withColumn("place", place).withColumn("weight", weight).withColumn(
        "cap", F.col("source_size") * float(max_repeats))
    # In the order in which sources fill up, the first that the remaining words
    # do not fill sets the level for itself and all after it.
    filled = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum("cap").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = caps.withColumn("level", level)
    enough = F.col("level") * F.col("weight") <= F.col("cap")
    final = F.first(F.when(enough, F.col("level")), ignorenulls=True).over(
        filled.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    target = F.when(final.isNull(), F.col("cap")).otherwise(final * F.col("weight"))
    return levels.select("source", "source_size", "place", target.alias("target"))


def mix_copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has doc_id, text and source. Returns one row per row of ``docs``:
    doc_id, row_hash (xxhash64 of doc_id and text), source, size (words), source_size,
    target and copies. Documents are ordered by size within a source, so the
    words taken stay close to the target even with a few very long texts. Null
    and empty texts have size 0. A null source is a source of its own. Equal
    rows may get different numbers of copies. The same rows give the same
    copies again. Other columns are ignored.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64("doc_id", "text").alias("row_hash"))
    sized = durable(sized)
    sources = durable(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats))
    rows = sized.join(F.broadcast(sources) if sources.count() < 100_000 else sources,
                      sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    spread = F.col("row_hash")
    rows = number_rows(rows, ["place"], [F.floor(F.log2(F.col("size") + 1.0) * 16), F.pmod(spread, F.lit(256))],
                       [F.col("size"), spread], "rank")
    offset = F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(1 << 20)) / float(1 << 20)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.floor((F.col("rank") + 1) * rate + offset) - F.floor(F.col("rank") * rate + offset)
    return rows.select("doc_id", "row_hash", "source", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mixed_document_words(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a 5:2:1 mix of the sources takes from every document."""
    mix = mix_copies(spark.read.parquet(f"{tables}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                      "source", "copies")
