"""Exact Jaccard similarity join of documents on word n-grams, by vertical partitioning.

All n-grams follow one global order, rare ones first. Two sets can only reach
the similarity threshold if they share an n-gram among the first few of each in
that order, so only such pairs are candidates. The order is cut into
fragments; the overlap of a candidate pair is counted fragment by fragment and
the partial counts are summed per pair.

Groups of copies stay cheap: equal sets are one node from the start, and near
copies are first tied to one member of each shared n-gram's list. Only pairs
that are then still in different components are compared. The first n-grams are the
first overlap to be counted: full sets are only fetched for pairs that can still
reach the threshold after it. No link between different components is ever
skipped, so the components are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.llm.array_sums import chunked, summed
from tunelake.llm.components import connected_components, smallest_in_component
from tunelake.llm.lineage import broadcast_if_small, durable, stored
from tunelake.llm.word_hashes import mix, ngram_sets, row_slices

#: Counters of the n-gram frequencies that define the global order. Several
#: n-grams may share a counter: that changes the order, never the result.
ORDER_COUNTERS = 1 << 20


def set_keys(grams: np.ndarray) -> bytes:
    """A 128-bit fingerprint of a sorted set of n-gram hashes."""
    a = np.bitwise_xor.reduce(mix(grams + np.uint64(len(grams))))
    return np.array([grams.sum(dtype=np.uint64), a], np.uint64).tobytes()


def _describe(batches: Iterator[pa.RecordBatch], ngram: int) -> Iterator[pa.RecordBatch]:
    """One row per document, then the task's n-gram counters in chunks."""
    counters = np.zeros(ORDER_COUNTERS, np.int64)
    seen: set[bytes] = set()
    for batch in row_slices(batches):
        keys, sizes, new = [], [], []
        for grams in ngram_sets(batch.column("text").to_pylist(), ngram):
            key = set_keys(grams) if len(grams) else None
            keys.append(key)
            sizes.append(len(grams))
            if key is not None and key not in seen:
                if len(seen) < 1_000_000:
                    seen.add(key)
                new.append(grams)
        if new:
            np.add.at(counters, (np.concatenate(new) % np.uint64(ORDER_COUNTERS)).astype(np.int64), 1)
        empty = pa.nulls(len(keys))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("row_hash"), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
             empty.cast(pa.int32()), empty.cast(pa.binary())],
            ["id", "row_hash", "key", "n", "chunk", "counts"])
    chunks, parts = zip(*chunked(counters), strict=True)
    none = pa.nulls(len(chunks))
    yield pa.RecordBatch.from_arrays(
        [none.cast(pa.int64()), none.cast(pa.int64()), none.cast(pa.binary()), none.cast(pa.int64()),
         pa.array(chunks, pa.int32()), pa.array(parts, pa.binary())],
        ["id", "row_hash", "key", "n", "chunk", "counts"])


def _prefix_length(n: int, t: Fraction) -> int:
    """How many first n-grams of a set of n any similar set must meet."""
    return n - -(-n * t.numerator // t.denominator) + 1


def _prefixes(batches: Iterator[pa.RecordBatch], ngram: int, t: Fraction, counters) -> Iterator[pa.RecordBatch]:
    """The first n-grams of every set in the global order, with their places."""
    seen: set[bytes] = set()
    for batch in row_slices(batches):
        out: list[tuple] = []
        for grams in ngram_sets(batch.column("text").to_pylist(), ngram):
            key = set_keys(grams)
            if not len(grams) or key in seen:
                continue
            if len(seen) < 1_000_000:
                seen.add(key)
            count = counters.value[(grams % np.uint64(ORDER_COUNTERS)).astype(np.int64)]
            first = np.lexsort((grams, count))[: _prefix_length(len(grams), t)]
            place = np.arange(len(first), dtype=np.int32)
            shared = count[first] > 1
            out.append((grams[first][shared], place[shared], key, len(grams)))
        if out:
            times = np.array([len(o[0]) for o in out])
            keys = pa.array([o[2] for o in out], pa.binary()).take(pa.array(np.repeat(np.arange(len(out)), times)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([o[0] for o in out]).view(np.int64)), keys,
                 pa.array(np.concatenate([o[1] for o in out])),
                 pa.array(np.repeat(np.array([o[3] for o in out], np.int64), times))],
                ["gram", "key", "place", "n"])


def _fragments(batches: Iterator[pa.RecordBatch], ngram: int, fragments: int) -> Iterator[pa.RecordBatch]:
    """Every set cut at fixed points of the n-gram hash order."""
    cuts = np.array([(i << 64) // fragments for i in range(1, fragments)], np.uint64)
    for batch in row_slices(batches):
        keys, parts, pieces = [], [], []
        for grams in ngram_sets(batch.column("text").to_pylist(), ngram):
            key = set_keys(grams)
            for i, piece in enumerate(np.split(grams, np.searchsorted(grams, cuts))):
                if len(piece):
                    keys.append(key)
                    parts.append(i)
                    pieces.append(piece.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), pa.array(parts, pa.int32()), pa.array(pieces, pa.list_(pa.int64()))],
            ["key", "fragment", "grams"])


def _reachable(t: Fraction, overlap: Column, total: Column) -> Column:
    """Whether overlap / (total - overlap) >= t, in whole numbers."""
    return overlap * (t.denominator + t.numerator) >= total * t.numerator


def _may_link(t: Fraction, a: str, b: str) -> Column:
    """Whether two sets whose first common n-gram is at these places can reach t."""
    most = F.least(F.expr(f"{a}n - {a}place"), F.expr(f"{b}n - {b}place"))
    return _reachable(t, most, F.expr(f"{a}n + {b}n"))


def _still_possible(pairs: DataFrame, lists: DataFrame, t: Fraction) -> DataFrame:
    """Those of the ``pairs`` (a, b) that can reach the threshold, given how many
    of their first n-grams agree.

    Whatever two sets share besides lies behind the first n-grams of the set
    whose first part ends earlier, so the longer of both remainders bounds it.
    """
    first = lists.groupBy("key").agg(F.collect_set("gram").alias("grams"), F.min("n").alias("n"))
    both = first.toDF("a", "grams_a", "n_a").join(broadcast_if_small(pairs), "a").join(first.toDF("b", "grams_b", "n_b"), "b")
    behind = F.expr(f"(greatest(n_a, n_b) * {t.numerator} + {t.denominator - 1}) div {t.denominator} - 1")
    most = F.size(F.array_intersect("grams_a", "grams_b")) + behind
    return both.where(_reachable(t, most, F.col("n_a") + F.col("n_b"))).select("a", "b")


def ngram_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram: int = 5,
                     threshold: float = 0.8, fragments: int = 8) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per row of ``docs``: ``id``, ``row_hash`` (xxhash64 of
    id and text, telling apart rows that repeat an id), ``n`` (size of the set),
    ``component`` (smallest id reachable over links, the row's own included) and
    ``group`` (what linked rows have in common, whatever their ids; null for n = 0).
    Texts shorter than ``ngram`` words count as a single n-gram. Null texts and
    texts without words have n = 0 and link with nothing; null ids stay null
    unless their text links to a row with an id. Other columns are ignored. An
    empty table gives an empty result.
    """
    t = Fraction(str(threshold))
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(id_col, text_col).alias("row_hash"))
    described = stored(texts.mapInArrow(lambda b: _describe(b, ngram),
                                        "id long, row_hash long, key binary, n long, chunk int, counts binary"), "ngram-sets")
    rows = described.where("chunk is null").select("id", "row_hash", "key", "n")
    counts = summed(described.where("chunk is not null").select("chunk", "counts"), ORDER_COUNTERS)
    counters = spark.sparkContext.broadcast(np.minimum(counts, 2**32 - 1).astype(np.uint32))

    postings = texts.select("text").mapInArrow(lambda b: _prefixes(b, ngram, t, counters),
                                               "gram long, key binary, place int, n long")
    postings = postings.repartition("gram").groupBy("gram", "key").agg(F.min("place").alias("place"), F.min("n").alias("n"))
    by_gram = Window.partitionBy("gram").orderBy("place", "key")
    lists = postings.select("*", F.first(F.struct("key", "place", "n")).over(by_gram).alias("head"),
                            F.lead("key").over(by_gram).alias("next"))
    lists = durable(lists.where("next is not null or key <> head.key").drop("next"))

    # One member of each list stands for it: ties near copies together with one pair per set and n-gram.
    stars = lists.where("key <> head.key").where(_may_link(t, "", "head."))
    stars = stars.select(F.least("key", "head.key").alias("a"), F.greatest("key", "head.key").alias("b")).distinct()
    stars = durable(stars)
    owners = rows.where("key is not null").groupBy("key").agg(
        F.min("id").alias("first_id"), F.min("row_hash").alias("row_hash"), F.min("n").alias("n"))
    links = durable(_similar_pairs(durable(_still_possible(stars, lists, t)), texts, owners, ngram, t, fragments))
    labels = connected_components(links)

    # Whatever is still apart is compared pair by pair.
    labels = durable(labels)
    named = lists.drop("head").join(broadcast_if_small(labels).withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key")).repartition("gram")
    apart = named.groupBy("gram").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
    named = named.join(apart.select("gram"), "gram", "left_semi")
    x, y = named.alias("x"), named.alias("y")
    rest = x.join(y, F.expr("x.gram = y.gram and x.key < y.key and x.component <> y.component")
                  & _may_link(t, "x.", "y.")).select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct()
    rest = durable(rest.join(stars, ["a", "b"], "left_anti"))
    more = durable(_similar_pairs(durable(_still_possible(rest, lists, t)), texts, owners, ngram, t, fragments))
    labels = connected_components(labels.toDF("a", "b").union(more))

    grouped = owners.select(F.col("key").alias("node"), "first_id").join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    per_key = smallest_in_component(grouped, "first_id").select(
        F.col("node").alias("key"), F.col("smallest").alias("component"), F.col("component").alias("group"))
    full = rows.where("key is not null").join(per_key, "key").select("id", "row_hash", "n", "component", "group")
    return full.union(rows.where("key is null").select(
        "id", "row_hash", "n", F.col("id").alias("component"), F.lit(None).cast("binary").alias("group")))


def _similar_pairs(pairs: DataFrame, texts: DataFrame, owners: DataFrame, ngram: int, t: Fraction,
                   fragments: int) -> DataFrame:
    """Those of the durable ``pairs`` (a, b) of set keys that reach the threshold:
    overlaps are counted per fragment of the n-gram order and summed per pair."""
    wanted = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    read = durable(owners.join(wanted, "key").select("row_hash"))
    sets = texts.join(broadcast_if_small(read), "row_hash", "left_semi").select("text").mapInArrow(
        lambda b: _fragments(b, ngram, fragments), "key binary, fragment int, grams array<long>")
    left = sets.toDF("a", "fragment", "left_grams").join(broadcast_if_small(pairs), "a")
    both = left.join(sets.toDF("b", "fragment", "right_grams"), ["b", "fragment"])
    # Rows that repeat both id and text deliver a set twice; each fragment counts once.
    part = F.size(F.array_intersect("left_grams", "right_grams"))
    parts = both.select("a", "b", "fragment", part.alias("part")).groupBy("a", "b", "fragment").agg(F.max("part").alias("part"))
    overlap = parts.groupBy("a", "b").agg(F.sum("part").alias("overlap"))
    sizes = durable(owners.join(wanted, "key").select("key", "n"))
    sized = overlap.join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
    return sized.where(_reachable(t, F.col("overlap"), F.col("n_a") + F.col("n_b"))).select("a", "b")


def similar_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles agree by 90% or more."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = ngram_components(docs, ngram=3, threshold=0.9)
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
