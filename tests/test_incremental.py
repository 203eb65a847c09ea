"""Tests that incremental jobs match a single batch run, regardless of input batching or failures."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from epilake import schemas
from epilake.queries import get_all_queries
from epilake.session import session_settings
from epilake.sources.lake import CALENDAR, COUNTRIES, RAW_TESTING
from epilake.sources.storage import Storage
from epilake.streaming import layered_table, queries
from epilake.streaming.corrections import CorrectedCasesTable
from epilake.streaming.landing_windows import count_landings
from epilake.streaming.merged_table import MergedTable
from epilake.streaming.testing import LatestTestingTable
from tests.odd_rows import EDGE_CASE_ROWS, make_population_file
from tests.support import (
    assert_rows_equal,
    at,
    append_table_file,
    make_df,
    get_modification_times,
)

STREAMING_JOBS = [
    "cases_daily_slices",
    "landing_windows_stream",
    "source_freshness_stream",
    "weekly_testing_stream",
    "latest_occupancy_stream",
    "cases_with_occupancy_stream",
    "testing_upsert",
    "cases_corrections_merge",
    "gated_cases_load",
]


@pytest.fixture
def arriving(tmp_path):
    """Create a tables folder with the lookup and schedule tables but no feed data."""
    folder = tmp_path / "tables"
    for name in ("dim_country", "dim_date", "window_triggers", "window_runs"):
        append_table_file(folder, name, EDGE_CASE_ROWS[name])
    return folder


def fail_before_batch_commit(patch) -> None:
    """Patch `foreachBatch` to fail after processing a micro-batch, before the checkpoint commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise ConnectionError("stopped on purpose")

        return original_foreach_batch(writer, process_then_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


def make_case_row(reported_date: str, landed_at: str, **overrides) -> dict:
    row = {
        "country_code": "XAA",
        "indicator": "cases",
        "daily_count": "1",
        "date": reported_date,
    }
    return {**row, "landed_at": at(landed_at), **overrides}


def test_late_row_rewrites_only_its_date_partition(spark, arriving, tmp_path):
    output_dir = tmp_path / "kept"
    days = ["2021-01-01", "2021-01-02"]
    append_table_file(
        arriving, "raw_cases_deaths", [make_case_row(day, "2021-01-03") for day in days]
    )
    queries.cases_daily_slices(spark, str(arriving), str(output_dir))
    mtimes_before = get_modification_times(output_dir / "data")

    append_table_file(
        arriving, "raw_cases_deaths", [make_case_row(days[0], "2023-01-01")]
    )
    slices_df = queries.cases_daily_slices(spark, str(arriving), str(output_dir))

    assert [row.cases for row in slices_df.orderBy("slice_date").collect()] == [2, 1]
    changed_paths = [
        path
        for path, _ in get_modification_times(output_dir / "data").items()
        - mtimes_before.items()
    ]
    assert {p.parent.name for p in changed_paths if p.suffix == ".parquet"} == {
        "slice_date=2021-01-01"
    }


@pytest.mark.parametrize("step", ["touch", "rename"])
def test_interrupted_merge_is_applied_once_on_retry(spark, tmp_path, monkeypatch, step):
    def sum_by_partition(df):
        return df.groupBy("part").agg(F.sum("total").alias("total"))

    def raise_connection_error(*_):
        raise ConnectionError

    schema = schemas.schema(part=schemas.INT, total=schemas.LONG)
    table = MergedTable(spark, str(tmp_path), schema, "part", sum_by_partition)
    second_batch_df = spark.createDataFrame([(1, 10), (3, 10)], schema)
    assert table.read().isEmpty()
    table.merge(spark.createDataFrame([(1, 1), (2, 1)], schema), "first")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Storage, step, raise_connection_error)
        table.merge(second_batch_df, "second")
    table.merge(second_batch_df, "second")
    table.merge(second_batch_df.limit(0), "nothing")
    assert_rows_equal(table.read(), [(1, 11), (2, 1), (3, 10)])


def test_layers_are_compacted_and_merge_retries_are_idempotent(
    spark, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    monkeypatch.setattr(layered_table, "LAYERS_PER_LEVEL", 2)
    schema = schemas.schema(total=schemas.LONG)
    table = layered_table.LayeredTable(
        spark, str(tmp_path), schema, lambda df: df.agg(F.sum("total").alias("total"))
    )
    for batch_id in range(7):
        changes_df = spark.range(1).selectExpr(f"{10**batch_id}L AS total")
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(Storage, "touch", raise_connection_error)
            table.merge(changes_df, batch_id)
        table.merge(changes_df, batch_id)
        table.merge(changes_df, batch_id)
        assert table.read().first().total == int("1" * (batch_id + 1))
        assert len(table.read().inputFiles()) == (batch_id + 1).bit_count()


def test_rows_with_null_keys_are_quarantined_once(spark, odd, tmp_path):
    table = LatestTestingTable(spark, str(tmp_path))
    table.upsert(odd.testing, "monday")
    table.upsert(odd.testing, "monday")
    null_key_rows = odd.testing.filter(
        "country_code IS NULL OR year_week IS NULL"
    ).collect()
    assert_rows_equal(
        table.quarantine.read(), [(*row, "monday") for row in null_key_rows]
    )


def test_merge_ignores_duplicates_and_adds_corrections(spark, tmp_path):
    table = CorrectedCasesTable(spark, str(tmp_path))
    correction = make_case_row("2021-01-01", "2021-01-05", daily_count="-3")
    deliveries = {
        "repeat": [
            make_case_row("2021-01-01", "2021-06-01"),
            make_case_row("never", "2021-06-01"),
        ],
        "original": [make_case_row("2021-01-01", "2021-01-02"), correction],
    }
    for name, rows in deliveries.items():
        table.merge(make_df(spark, "raw_cases_deaths", rows), name)
    actual_df = table.read().select("cases_count", "reports", "updated_at")
    assert_rows_equal(actual_df, [(-2, 2, at("2021-01-05"))])
    assert_rows_equal(
        table.quarantine.read().select("date", "delivery"), [("never", "repeat")]
    )


def test_invalid_rows_are_quarantined_unchanged_and_excluded_from_counts(
    spark, tmp_path
):
    table = CorrectedCasesTable(spark, str(tmp_path))
    # The invalid values are synthetic.
    invalid_fields = [
        {name: None} for name in ("indicator", "country_code", "date", "daily_count")
    ]
    invalid_fields += [
        {"indicator": "Cases"},
        {"date": "2021-02-30"},
        {"daily_count": "1.5"},
    ]
    invalid_rows = [
        make_case_row("2021-01-02", "2021-01-03", **overrides)
        for overrides in invalid_fields
    ] * 2
    valid_rows = [make_case_row("2021-01-01", "2021-01-03")] * 2
    for name, rows in [
        ("empty", []),
        ("bad", invalid_rows),
        *[("mixed", valid_rows + invalid_rows)] * 2,
    ]:
        table.merge(make_df(spark, "raw_cases_deaths", rows), name)

    assert_rows_equal(
        table.read().select("source", "cases_count", "reports"), [(None, 1, 1)]
    )
    input_rows = make_df(spark, "raw_cases_deaths", invalid_rows).collect()
    assert_rows_equal(
        table.quarantine.read(), [(*r, n) for r in input_rows for n in ("bad", "mixed")]
    )
    assert [partition.name for partition in tmp_path.glob("ledger/*=*")] == [
        "reported_date=2021-01-01"
    ]


def test_duplicate_max_long_counts_do_not_overflow(spark, tmp_path):
    table = CorrectedCasesTable(spark, str(tmp_path))
    max_long = 2**63 - 1
    rows = [make_case_row("2021-01-01", "2021-01-02", daily_count=str(max_long))] * 2
    table.merge(make_df(spark, "raw_cases_deaths", rows), "twice")
    assert_rows_equal(table.read().select("cases_count", "reports"), [(max_long, 1)])


def test_held_rows_are_released_once_their_window_succeeds(spark, arriving, tmp_path):
    def run_gated_load():
        summary_df = get_all_queries()["gated_cases_load"](
            spark, str(arriving), str(tmp_path / "kept")
        )
        return tuple(summary_df.select("released_rows", "held_rows", "cases").first())

    append_table_file(
        arriving,
        "raw_cases_deaths",
        [make_case_row("2022-01-01", "2022-01-02", source="A1")],
    )
    assert run_gated_load() == (0, 1, None)
    window = (at("2022-01-02"), at("2022-01-03"))
    append_table_file(
        arriving, "window_runs", [(-1, 1, *window, "succeeded", window[1], None)]
    )
    assert run_gated_load() == run_gated_load() == (1, 0, 1)


def test_window_state_partition_count_ignores_session_setting(spark, odd_dir, tmp_path):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        queries.landing_windows_stream(spark, odd_dir, str(tmp_path))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 4


def test_window_size_and_offset_are_configurable(spark):
    timestamps = ["2021-03-14 02:49:59.999999", "2021-03-14 02:50"]
    feed_df = make_df(
        spark, "raw_cases_deaths", [make_case_row("", ts) for ts in timestamps]
    )
    counts_df = count_landings(
        {"cases": feed_df}, timedelta(hours=1), timedelta(minutes=-10)
    )
    expected = [(at("2021-03-14 01:50"), 1), (at("2021-03-14 02:50"), 1)]
    assert_rows_equal(counts_df.select("window_start", "row_count"), expected)


def test_only_newer_readable_upload_replaces_population(spark, arriving, lake_root):
    def upload(upload_id: int, content: bytes) -> list:
        landed_at = at("2021-01-01") + timedelta(upload_id)
        append_table_file(
            arriving, "population_uploads", [(upload_id, "a.gz", landed_at, content)]
        )
        population_df = queries.population_on_arrival(
            spark, str(arriving), str(lake_root)
        )
        return population_df.select("country_code_2_digit", "age_group_0_14").collect()

    assert upload(2, make_population_file(["PC_Y0_14,XE\t0\t2"])) == [
        ("XE", Decimal(2))
    ]
    mtimes_before = get_modification_times(lake_root / "processed")
    upload(1, make_population_file(["PC_Y0_14,XE\t0\t1"]))
    upload(4, b"made up to be no gzip")
    assert get_modification_times(lake_root / "processed") == mtimes_before
    assert upload(3, make_population_file(["PC_Y0_14,XF\t0\t3"])) == [
        ("XF", Decimal(3))
    ]
