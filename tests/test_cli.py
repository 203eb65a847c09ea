"""Tests for the CLI and the query listings in the CLI and README."""

import os
from pathlib import Path

import pytest

from epilake.cli import main
from epilake.queries import get_all_queries
from epilake.schedules.gated_refresh import read_held_cases
from epilake.sources.storage import Storage
from epilake.sources.tables import Tables
from tests.odd_rows import make_population_file
from tests.support import assert_rows_equal, at, append_table_file, write_files


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args):
        output_path = tmp_path_factory.mktemp("result") / "rows"
        assert main([*map(str, args), "--output", str(output_path)], spark) == 0
        return spark.read.parquet(str(output_path))

    return run_command


def test_every_query_is_listed_and_documented(capsys):
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name in get_all_queries()
        if name not in stdout or f"`{name}`" not in readme
    ] == []


def test_publish_writes_serving_tables_under_relative_lake_path(
    run, small_lake, lake_root
):
    relative_path = os.path.relpath(small_lake.root)
    run("testing", relative_path)
    assert run("publish", relative_path, "testing", "--schema", "relative").count() == 4
    assert list(lake_root.glob("serving/relative/testing/*.parquet"))


def test_failed_refresh_reports_job_statuses_and_exits_with_1(spark, lake, capsys):
    assert main(["refresh", lake.root, "--schema", "never_loaded"], spark) == 1
    assert "weekly_testing: failed\npublish_testing: held" in capsys.readouterr().out


def test_on_arrival_rebuilds_population_from_landing_folder(run, small_lake, tmp_path):
    write_files(
        tmp_path / "landing",
        {"monday/a.tsv.gz": make_population_file(["PC_Y0_14,XC\t1\t2"])},
    )
    population_df = run("on-arrival", small_lake.root, tmp_path / "landing")
    assert_rows_equal(population_df.select("country", "age_group_0_14"), [("Gamma", 2)])


def test_archive_preserves_file_landing_times(run, small_lake, lake_root, tmp_path):
    for file in (lake_root / "raw").rglob("*.csv"):
        landed_at = at(
            "2020-04-02 00:00Z" if file.name == "second.csv" else "2020-03-31 23:59Z"
        )
        os.utime(file, (landed_at.timestamp(), landed_at.timestamp()))
    assert run("archive", small_lake.root, "--tables", tmp_path / "tables").count() == 6
    totals_df = run("query", "cases_as_of_month_end", "--tables", tmp_path / "tables")
    actual_df = totals_df.select("country_code", "cases_at_close", "cases_after_7_days")
    assert_rows_equal(actual_df, [("XAA", 37, 42), ("XAZ", 1, 1)])


def test_generated_calendar_matches_sample_calendar(spark, run, lake, sample_dir):
    calendar_df = run("calendar", lake.root, 2020, 2024)
    assert_rows_equal(calendar_df, Tables(spark, sample_dir).calendar.collect())


def test_extend_calendar_covers_valid_weeks_and_recovers_from_failure(
    run, small_lake, monkeypatch
):
    original_rename, rename_calls = Storage.rename, []

    def fail_on_second_rename(storage, source, target):
        if rename_calls:
            raise ConnectionError
        rename_calls.append(original_rename(storage, source, target))

    weeks_csv = "year_week\n2026-W53\n2027-W53\n2019-W9\n 2018-W01\n"
    write_files(Path(small_lake.root), {"raw/hospital_admissions/weeks.csv": weeks_csv})
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Storage, "rename", fail_on_second_rename)
        run("extend-calendar", small_lake.root)
    calendar_df = run("extend-calendar", small_lake.root)
    date_range_df = calendar_df.selectExpr("min(date_key)", "max(date_key)", "count(*)")
    assert_rows_equal(date_range_df, [(20200101, 20261231, 2557)])
    assert_rows_equal(run("extend-calendar", small_lake.root), calendar_df.collect())


def test_failed_window_rows_are_published_once_after_retry(run, small_lake, tmp_path):
    def log_run_and_refresh(run_id: int, landing_day: int, status: str) -> list:
        window = (at(f"2020-03-0{landing_day}"), at(f"2020-03-0{landing_day + 1}"))
        append_table_file(
            tmp_path, "window_runs", [(run_id, 1, *window, status, window[1], None)]
        )
        log_args = [
            f"--{name}={tmp_path}/window_{name}.parquet"
            for name in ("triggers", "runs")
        ]
        published_df = run(
            "gated-refresh", small_lake.root, *log_args, "--schema", "gated"
        )
        return sorted(row.cases_count for row in published_df.collect())

    for file in Path(small_lake.root, "raw/cases_deaths").rglob("*.csv"):
        landed_at = at(
            "2020-03-04 12:00Z" if file.name == "second.csv" else "2020-03-03 12:00Z"
        )
        os.utime(file, (0, landed_at.timestamp()))
    schedule = (at("2020-03-01"), at("2020-04-01"), 86_400, None)
    append_table_file(
        tmp_path, "window_triggers", [(1, "ingest", "agency", None, *schedule)]
    )
    assert log_run_and_refresh(1, 4, "failed") == []
    assert log_run_and_refresh(2, 3, "succeeded") == [-3, 40]
    assert_rows_equal(read_held_cases(small_lake).select("daily_count"), [("5",)])
    assert (
        log_run_and_refresh(3, 4, "succeeded")
        == log_run_and_refresh(4, 4, "succeeded")
        == [-3, 45]
    )
    assert read_held_cases(small_lake).isEmpty()


def test_keep_option_retains_query_files(run, odd_dir, tmp_path):
    run("query", "layer_reconciliation", "--tables", odd_dir, "--keep", tmp_path)
    assert len(list((tmp_path / "quarantine").iterdir())) == 3


def test_keep_option_is_rejected_when_query_writes_no_files(odd_dir, capsys):
    with pytest.raises(SystemExit):
        main(["query", "case_trend", "--tables", odd_dir, "--keep", "somewhere"])
    assert "stores nothing" in capsys.readouterr().err
