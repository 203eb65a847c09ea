"""Tests for the number of bytes and rows that jobs read and shuffle, using a synthetic feed."""

from collections.abc import Callable, Iterator
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, spark_partition_id, udf, when

from epilake.ingest.responses import land_and_scan
from epilake.operators import partitioning
from epilake.reports.curves import absorb_negative_corrections
from epilake.session import (
    full_feed_job_config,
    session_settings,
    split_bytes,
    get_task_slots,
)
from epilake.sources.lake import PROCESSED_CASES, RAW_HOSPITAL, RAW_TESTING
from epilake.sources.scratch import materialize
from epilake.streaming import corrections
from epilake.streaming.quarantine import Quarantine
from tests.support import assert_rows_equal, at, make_df

SOURCES, DAYS = 500, 32


@pytest.fixture(scope="module")
def feed(spark) -> DataFrame:
    """Build a feed of daily cases and deaths for every source, in arrival order."""
    date_expr = f"date_add(DATE '2021-01-01', int(id div {2 * SOURCES}))"
    feed_df = spark.range(0, 2 * SOURCES * DAYS, numPartitions=1).selectExpr(
        "'Alpha' AS country",
        "'XAA' AS country_code",
        "'North' AS continent",
        "'1000000' AS population",
        "if(id % 2 = 0, 'cases', 'deaths') AS indicator",
        "string(id % 7) AS daily_count",
        f"string({date_expr}) AS date",
        "'1.5' AS rate_14_day",
        f"concat('Office ', id div 2 % {SOURCES}) AS source",
        f"cast({date_expr} AS timestamp_ntz) AS landed_at",
    )
    return materialize(feed_df, "test")


def count_max_shuffle_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows written by its largest shuffle."""

    def iter_shuffle_row_counts(node) -> Iterator[int]:
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_row_counts(node.plan())
        for index in range(node.children().size()):
            yield from iter_shuffle_row_counts(node.children().apply(index))

    df.collect()
    return max(
        iter_shuffle_row_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def count_input_rows(spark, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows its jobs read from files."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)]
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def test_full_feed_job_config_reduces_split_size_unless_already_smaller(spark):
    default_split_bytes = split_bytes(spark)
    with full_feed_job_config(spark):
        assert split_bytes(spark) <= default_split_bytes / 8
    assert split_bytes(spark) == default_split_bytes
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1k"}
    ), full_feed_job_config(spark):
        assert split_bytes(spark) == 1024


def test_merge_evaluates_batch_once_and_prunes_quarantine_scan(
    spark, feed, tmp_path, monkeypatch
):
    evaluated_rows = spark.sparkContext.accumulator(0)
    original_keep = Quarantine.keep
    quarantine_input_counts = []

    @udf("string")
    def count_evaluations(source):
        evaluated_rows.add(1)
        return source

    def spy_on_keep(*args):
        quarantine_input_counts.append(
            count_input_rows(spark, lambda: original_keep(*args))
        )

    monkeypatch.setattr(Quarantine, "keep", spy_on_keep)
    daily_count = when(col("source") != "Office 7", col("daily_count"))
    table = corrections.CorrectedCasesTable(spark, str(tmp_path))
    with session_settings(spark, {"parquet.page.row.count.limit": "1000"}):
        table.merge(
            feed.withColumns(
                {"daily_count": daily_count, "source": count_evaluations("source")}
            ),
            1,
        )
    assert evaluated_rows.value == feed.count()
    assert 0 < sum(quarantine_input_counts) <= feed.count() / 10
    assert_rows_equal(
        table.quarantine.read().groupBy("source").count(), [("Office 7", 2 * DAYS)]
    )


def test_merge_compares_only_candidate_duplicates(spark, feed, tmp_path, monkeypatch):
    original_group_by = type(feed).groupBy
    compared_row_counts = []

    def spy_on_group_by(df, *keys):
        if "rate_14_day" in map(str, keys):
            compared_row_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(feed), "groupBy", spy_on_group_by)
    day1_df, day2_df = (
        feed.filter(col("date") == day) for day in ("2021-01-01", "2021-01-02")
    )
    table = corrections.CorrectedCasesTable(spark, str(tmp_path))
    table.merge(day1_df.union(day1_df.filter("source = 'Office 1'")), "first")
    table.merge(day2_df.union(day1_df.filter("source = 'Office 2'")), "second")
    assert compared_row_counts == [4, 4]
    assert_rows_equal(table.read().groupBy("reports").count(), [(2, 2 * SOURCES)])


def test_more_series_increase_partition_count_not_partition_size(
    spark, feed, monkeypatch
):
    def count_max_partition_rows(raw_df: DataFrame) -> int:
        partition_counts_df = (
            absorb_negative_corrections(raw_df).groupBy(spark_partition_id()).count()
        )
        return partition_counts_df.agg(F.max("count")).first()[0]

    bytes_per_slot = partitioning.estimate_size_bytes(feed) // get_task_slots(spark)
    monkeypatch.setattr(partitioning, "SORTED_TASK_BYTES", bytes_per_slot)
    larger_df = feed
    for suffix in "abc":
        larger_df = larger_df.union(
            feed.withColumn("source", concat("source", lit(suffix)))
        )
    assert count_max_partition_rows(larger_df) < 2 * count_max_partition_rows(feed)


def test_join_does_not_inflate_series_partition_count(spark, feed):
    joined_df = feed.join(
        feed.select("source", "date", "indicator"), ["source", "date", "indicator"]
    )
    assert absorb_negative_corrections(
        joined_df
    ).rdd.getNumPartitions() == get_task_slots(spark)


@pytest.mark.parametrize(
    "dataset", [RAW_HOSPITAL, RAW_TESTING], ids=lambda dataset: dataset.name
)
def test_land_and_scan_adds_file_url_without_shuffling_data_rows(spark, lake, dataset):
    urls = [f"https://feeds.example/{dataset.name}/{index}.csv" for index in range(3)]
    files = [
        {"url": url, "http_status": 200, "body": "country\n" + f"{url}\n" * 100}
        for url in urls
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scanned_df = land_and_scan(lake, make_df(spark, "source_files", files), dataset)
        assert count_max_shuffle_rows(scanned_df) == len(urls)
    assert_rows_equal(
        scanned_df.select("file_url", "country"), [(url, url) for url in urls] * 100
    )
