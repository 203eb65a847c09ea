"""Tests for the query plan properties needed at scale, and for correctness under those plans."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from epilake.definitions import load_sql_definition
from epilake.operators import joins
from epilake.operators.partitioning import repartition_if_small
from epilake.queries import get_all_queries
from epilake.schedules import windows
from epilake.session import session_settings
from epilake.sources.lake import RAW_CASES, RAW_TESTING
from epilake.sources.scratch import materialize
from epilake.sources.tables import Tables
from tests.support import assert_matches_sql

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


def count_non_empty_partitions(df: DataFrame) -> int:
    return df.select(spark_partition_id()).distinct().count()


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(get_all_queries()["case_trend"](spark, sample_dir), "formatted")
    assert (
        "struct<country_code:string,indicator:string,daily_count:string,date:string>"
        in plan
    )
    assert "EqualTo(indicator,cases)" in plan


@pytest.mark.parametrize(
    "name",
    [
        "absorb_negative_corrections",
        "smoothed_case_trend",
        "case_spikes",
        "strain_episodes",
    ],
)
def test_series_is_partially_aggregated_before_shuffle(
    spark, sample_dir, plan_of, name
):
    _, _, scan_stage = plan_of(get_all_queries()[name](spark, sample_dir)).split(
        "Exchange"
    )
    assert "partial_" in scan_stage


@pytest.mark.parametrize(
    "name",
    [
        "running_totals",
        "ready_windows",
        "gated_cases_load",
        "layer_reconciliation",
        "manifest_audit",
        "ingest_manifest_files",
    ],
)
def test_results_match_sql_with_broadcast_disabled(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    with session_settings(spark, NO_BROADCAST_CONF):
        assert_matches_sql(
            get_all_queries()[name](spark, odd_dir), load_sql_definition(name), odd_dir
        )


def test_delivered_files_are_not_broadcast_based_on_listing_size(small_lake, plan_of):
    joined_df = small_lake.read(RAW_CASES).join(small_lake.read(RAW_TESTING), "country")
    assert "Broadcast" not in plan_of(joined_df)


def test_skew_join_splits_hot_key_when_other_side_is_aggregated(spark, plan_of):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, NO_BROADCAST_CONF | settings):
        joined_df = joins.skew_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in plan_of(joined_df)


def test_skew_join_optimization_is_forced_unless_overridden(spark, sample_dir):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    default_spark = spark.newSession()
    custom_spark = spark.newSession()
    custom_spark.conf.set(conf_key, "false")
    actual = [
        Tables(s, sample_dir).spark.conf.get(conf_key)
        for s in (default_spark, custom_spark)
    ]
    assert actual == ["true", "false"]


def test_unmatched_payloads_are_dropped_before_shuffle(spark, monkeypatch, plan_of):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    payloads_df = spark.range(9000).selectExpr("id", "string(id) AS content")
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = joins.join_payloads(payloads_df, spark.range(0, 9000, 9), "id")
        plan = plan_of(joined_df)
        assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")
        assert joined_df.count() == 1000


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_LIMIT_BYTES])
def test_hot_key_payload_is_distributed_across_partitions(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    payloads_df = spark.range(30_000).selectExpr("id AS url", "string(id) AS content")
    requests_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS url", "id AS sink"
    )
    joined_df = joins.join_shared_payloads(payloads_df, requests_df, "url", "sink")
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.sink for row in rows) == list(range(30_000))
    assert all(row.content == str(row.url) for row in rows)
    assert max(Counter(row.task for row in rows if row.url == 0).values()) < 10_000 / 3


@pytest.mark.parametrize("block_length", [1, 2, 5])
@pytest.mark.parametrize("name", ["ready_windows", "window_backfill_ranges"])
def test_schedules_are_independent_of_block_size(
    spark, odd_dir, monkeypatch, name, block_length
):
    monkeypatch.setattr(windows, "_WINDOWS_PER_BLOCK", block_length)
    assert_matches_sql(
        get_all_queries()[name](spark, odd_dir), load_sql_definition(name), odd_dir
    )


def test_single_partition_table_is_repartitioned_unless_tiny(spark):
    df = spark.range(0, 20_000, numPartitions=1).selectExpr("sha(string(id)) AS url")
    parallelism = spark.sparkContext.defaultParallelism
    assert count_non_empty_partitions(
        repartition_if_small(materialize(df, "test"), "url")
    ) >= min(2, parallelism)
    assert (
        count_non_empty_partitions(
            repartition_if_small(materialize(df.limit(5), "test"), "url")
        )
        == 1
    )
