"""Physical-plan properties that matter at scale."""

import contextlib
import io

import pytest

from tests.conftest import data_dir
from tunelake.operators import similarity
from tunelake.plans import catalog_reports

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]
# Jobs that run streaming queries or write tables act when called.
SKIP = {"streaming_tag_refresh", "streaming_daily_arrivals", "streaming_song_ingest"}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(catalog_reports.drop_sentinel_rows(spark, data_dir("sf0.001")))
    assert ("PushedFilters: [IsNotNull(year), Not(EqualTo(year,0)), IsNotNull(time_signature), "
            "Not(EqualTo(time_signature,0)), IsNotNull(tempo), Not(EqualTo(tempo,0.0))]") in plan
    assert "ReadSchema: struct<artist_id:string,song_id:string,time_signature:int,tempo:double,year:int>" in plan


def test_top_k_per_cluster_is_limited_before_the_shuffle(spark):
    assign = spark.createDataFrame([(f"A{i}", i % 3) for i in range(30)], "artist_id string, cluster int")
    peers = similarity.cluster_peers(assign, cap=5)
    plan = _plan(peers)
    assert plan.count("WindowGroupLimit") >= 2  # partial, before the exchange, and final
    peers.collect()
    ran = peers._jdf.queryExecution().executedPlan().toString()
    final = ran[: ran.index("Initial Plan")]
    assert "BroadcastHashJoin" in final and "SortMergeJoin" not in final  # both joins, once the sizes were measured
