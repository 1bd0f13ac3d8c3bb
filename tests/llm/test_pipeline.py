"""The stages of the corpus pipeline on small inputs. All texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tunelake.llm.url_filter import spread_rank

WORDS = [a + b for a in ("ba", "ko", "mi", "ru", "te", "sol", "fen") for b in ("n", "rak", "lo", "ti", "mesh", "x")]
DOCS = "doc_id long, text string, lang string, source string, score double, shard string"


def text(seed, n=40):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Thirty plain documents, then odd ones."""
    rows = [(i, text(i), "xx", f"s{i % 2}", 7.5, "own") for i in range(30)]
    rows += [(None, text(3), "xx", "s0", 7.5, "own"), (40, text(3) + " end", "xx", None, 7.5, "own"),
             (50, text(50), "xx", "s1", 7.5, "own"), (50, text(50) + " end", "xx", "s1", 7.5, "own"),
             (None, text(60), "xx", "s0", 7.5, "own"), (None, text(60) + " end", "xx", "s0", 7.5, "own"),
             (7, text(7), "xx", "s1", 7.5, "own"), (70, None, None, None, None, None), (71, "", "xx", "s0", 7.5, "own")]
    return spark.createDataFrame(rows, DOCS)


def test_unknown_languages_go_and_columns_keep_their_values(spark, docs):
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert len(rows) == 37 and {r["score"] for r in rows} == {7.5} and not {70, 71} & {r["doc_id"] for r in rows}


def test_one_document_of_each_group_stays(spark, docs):
    rows = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    ids = [r["doc_id"] for r in rows]
    assert sorted(i for i in ids if i is not None) == [*range(30), 50, 70, 71]
    assert [r["text"][:20] for r in rows if r["doc_id"] is None] == [text(60)[:20]]
    assert corpus_pipeline.one_of_each_group(spark, docs.where("false"), "").count() == 0


def test_documents_with_benchmark_items_go(spark, docs, tmp_path):
    items = [(1, text(5, 30)), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1
    assert kept.where("doc_id = 5").count() == 0


def test_mix_repeats_and_leaves_out_whole_documents(spark, docs):
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert mixed.select("doc_id", "text").exceptAll(docs.select("doc_id", "text").unionAll(docs.select("doc_id", "text")).unionAll(
        docs.select("doc_id", "text"))).count() == 0
    words = {r["source"]: r["words"] for r in mixed.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("words")).collect()}
    assert words["s0"] > 1.5 * words["s1"]


def test_every_document_gets_one_place(spark, docs):
    rows = corpus_pipeline.sharded(spark, docs, "").collect()
    assert len(rows) == docs.count() and len({(r["shard"], r["slot"]) for r in rows}) == len(rows)
    assert all(0 <= r["shard"] < corpus_pipeline.SHARDS for r in rows)


def test_trust_spreads_until_it_settles(spark):
    seeds = spark.createDataFrame([("a", 1.0)], "host string, mass double")
    edges = spark.createDataFrame([("a", "b"), ("b", "a")], "a string, b string")
    found = {r["host"]: r["rank"] for r in spread_rank(seeds, edges).collect()}
    assert found == pytest.approx({"a": 1 / 1.85, "b": 0.85 / 1.85}, abs=2e-4)
