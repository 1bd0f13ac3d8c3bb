"""A pretraining-corpus pipeline: each stage reads what the one before it kept.

``STAGES`` lists the stages in order. A stage is a function of (spark, docs,
tables folder); its result is written as Parquet and read again as the next
stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.decontamination import find_contamination
from tunelake.llm.language_id import UNKNOWN, identify_language, train_language_model
from tunelake.llm.lineage import broadcast_if_small, durable, stored
from tunelake.llm.mixing import mix_copies
from tunelake.llm.ngram_join import ngram_components
from tunelake.llm.sharding import assign_shards

#: A language score below this is little better than a guess.
MIN_LANGUAGE_SCORE = 0.3
#: Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a recognisable language, null and empty texts among
    them. Columns already named like the model's results keep their values."""
    own = {c: f"_own_{c}" for c in ("lang_pred", "score") if c in docs.columns}
    judged = identify_language(docs.withColumnsRenamed(own), train_language_model(docs))
    known = judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).drop("lang_pred", "score")
    return known.withColumnsRenamed({kept: c for c, kept in own.items()}).select(docs.columns)


def _once(keyed: DataFrame, repeated: DataFrame) -> DataFrame:
    """Keep one of the rows that share a ``_row`` listed in ``repeated``."""
    repeated = broadcast_if_small(repeated)
    once = keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return keyed.join(repeated, "_row", "left_anti").unionByName(once)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest
    id, or one without an id if none has any. Of rows that are equal in id and
    text, one stays. Null and empty texts are copies of nothing."""
    groups = durable(ngram_components(docs).select(F.col("row_hash").alias("_row"), "id", "group"))
    grouped = groups.where("group is not null")
    first = grouped.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "_row")).alias("first")).select("first._row")
    surplus = durable(grouped.select("_row").distinct().join(first, "_row", "left_anti"))
    repeated = durable(groups.groupBy("_row").count().where("count > 1").select("_row"))
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    kept = keyed.join(broadcast_if_small(surplus), "_row", "left_anti")
    return (kept if repeated.isEmpty() else _once(kept, repeated)).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that repeat benchmark items. Null and empty texts repeat none."""
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    found = find_contamination(keyed.select(F.col("_text").alias("key"), "text"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    leaks = broadcast_if_small(durable(found.select(F.col("key").alias("_text")).distinct()))
    return keyed.join(leaks, "_text", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take every document as often as the mix of sources asks for. Documents
    without a source form a source of their own; those without words count nothing
    towards it."""
    copies = durable(mix_copies(docs, SOURCE_WEIGHTS).groupBy(F.col("row_hash").alias("_row")).agg(
        F.sum("copies").cast("int").alias("_copies"), F.count(F.lit(1)).alias("_rows")))
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    repeated = copies.where("_rows > 1").select("_row")
    keyed = keyed if repeated.isEmpty() else _once(keyed, repeated)
    taken = keyed.join(broadcast_if_small(copies.where("_copies > 0").drop("_rows")), "_row")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Give every document its shard and its place in the shard. Rows without an
    id share a shard; columns already named shard or slot are replaced."""
    return assign_shards(docs, "doc_id", "text", [1.0] * SHARDS)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
