"""Tests for dashboard metrics on synthetic datasets small enough to verify by hand."""

from datetime import timedelta

import pytest

from epilake.queries import get_all_queries
from epilake.sources.tables import TABLES
from tests.odd_rows import HOST
from tests.support import assert_rows_equal, at, day, append_table_file

SUNDAY = "2021-01-31"
MONDAY = "2021-02-01"
TUESDAY = "2021-02-02"
LANDED_AT = at("2021-03-01")

COUNTRY_ROWS = [
    ("Alpha", "XA", "XAA", "North", "100000"),
    ("Alpha", "XA", "XAA", "North", "100000"),
    ("Beta", "XB", "XAB", "South", "50000"),
]
CALENDAR_ROWS = [
    {
        "the_date": day(MONDAY) + timedelta(n),
        "the_year": 2021,
        "week_of_year": 5 + n // 7,
    }
    for n in range(-7, 14)
]


def make_case_row(country_code, source, date, indicator, count) -> tuple:
    return (
        "name",
        country_code,
        None,
        "1",
        indicator,
        count,
        date,
        None,
        source,
        LANDED_AT,
    )


def beds(country, source, date, indicator, value) -> tuple:
    return (country, indicator, date, None, value, source, None, LANDED_AT)


def figure(country_code, source, week, cases, tests, population, days_later=0) -> tuple:
    landed_at = LANDED_AT + timedelta(days_later)
    return (
        "name",
        country_code,
        week,
        cases,
        tests,
        population,
        99.0,
        99.0,
        source,
        landed_at,
    )


FEEDS = {
    "raw_cases_deaths": [
        make_case_row("XAA", "a", SUNDAY, "cases", "30"),
        make_case_row("XAA", "a", SUNDAY, "cases", " 10 "),
        make_case_row("XAA", "a", SUNDAY, "deaths", "2"),
        make_case_row("XAB", "b", SUNDAY, "deaths", "5"),
        make_case_row("XAB", "c", SUNDAY, "cases", "100"),
        make_case_row("XAA", None, MONDAY, "cases", "7"),
        make_case_row("XAA", None, MONDAY, "cases", "-7"),
        make_case_row("XAA", None, MONDAY, "deaths", "1"),
        make_case_row("XAB", "b", TUESDAY, "cases", "3"),
        make_case_row("XAB", "b", TUESDAY, "deaths", "n/a"),
        make_case_row("xaa", "a", TUESDAY, "cases", "999"),
    ],
    "raw_hospital": [
        beds("Alpha", "a", SUNDAY, "hospital", "12.5"),
        beds("Alpha", "a", SUNDAY, "hospital", "12.5"),
        beds("Alpha", None, SUNDAY, "icu", "4.0"),
        beds("Beta", "a", SUNDAY, "hospital", "-0.5"),
        beds("Beta", "b", MONDAY, "icu", "0"),
        beds("Beta", "c", MONDAY, "hospital", "many"),
        beds("BETA", "b", MONDAY, "hospital", "999"),
    ],
    "raw_testing": [
        figure("XA", "a", "2021-W05", 10, 100, 1000),
        figure("XA", "a", "2021-W05", 10, 100, 1000, days_later=1),
        figure("XA", "a", "2021-W05", 20, 200, 2000, days_later=2),
        figure("XA", "b", "2021-W05", None, 100, None),
        figure("XB", "a", "2021-W05", 6, 0, 0),
        figure("XB", "a", "2021-W06", 4, None, 500),
        figure("XB", "a", "2021-W6", 999, 999, 999),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **overrides):
        table_rows = (
            {"dim_country": COUNTRY_ROWS, "dim_date": CALENDAR_ROWS} | FEEDS | overrides
        )
        for table in TABLES:
            append_table_file(tmp_path / name, table, table_rows.get(table, []))
        return get_all_queries()[name](spark, str(tmp_path / name))

    return run_query


def test_case_trend(run):
    expected = [
        ("day", day(SUNDAY), 140, 2, 140),
        ("day", day(MONDAY), 0, 1, 140),
        ("day", day(TUESDAY), 3, 1, 143),
        ("week", day("2021-01-25"), 140, 2, 140),
        ("week", day(MONDAY), 3, 2, 143),
        ("month", day("2021-01-01"), 140, 2, 140),
        ("month", day(MONDAY), 3, 2, 143),
    ]
    assert_rows_equal(run("case_trend"), expected)


def test_mortality_rate_uses_only_reports_with_cases_and_deaths(run):
    expected = [
        (day(SUNDAY), 7, 40, 2, 5.0),
        (day(MONDAY), 1, 0, 1, None),
        (day(TUESDAY), None, None, None, None),
    ]
    assert_rows_equal(run("mortality_trend"), expected)


def test_occupancy_is_rounded_before_it_is_summed(run):
    expected = [
        ("country", "Alpha", day(SUNDAY), 26, 4, 1),
        ("country", "Beta", day(SUNDAY), -1, None, 1),
        ("world", None, day(SUNDAY), 25, 4, 1),
        ("country", "Beta", day(MONDAY), None, 0, 1),
        ("world", None, day(MONDAY), None, 0, 1),
    ]
    assert_rows_equal(run("occupancy_levels"), expected)


def test_positivity_includes_revisions_and_excludes_duplicates(run):
    expected = [
        ("country", "XA", "2021-W05", 30, 300, 10.0),
        ("country", "XB", "2021-W05", 6, 0, None),
        ("world", None, "2021-W05", 36, 300, 12.0),
    ]
    assert_rows_equal(run("weekly_positivity"), expected)


def test_coverage_counts_each_population_once(run):
    expected = [
        ("country", "XA", "2021-W05", 400, 2000, 20_000.0),
        ("country", "XB", "2021-W05", 0, 0, None),
        ("world", None, "2021-W05", 400, 2000, 20_000.0),
    ]
    assert_rows_equal(run("testing_coverage"), expected)


def test_successful_retry_unblocks_window_and_failed_rerun_blocks_it(run):
    days = [at("2021-01-01") + timedelta(n) for n in range(5)]
    offset_start = days[0] + timedelta(seconds=1083)
    triggers = [
        (1, "ingest", "a", None, days[0], days[4], 86_400, None),
        (2, "in step", None, 1, days[0], days[4], 86_400, None),
        (3, "with offset", None, 1, offset_start, days[2], 86_400, -1083),
        (4, "without offset", None, 1, offset_start, days[2], 86_400, 0),
        (5, "orphan", None, 99, days[0], days[1], 86_400, 0),
    ]
    attempts = [
        (0, "failed"),
        (0, "succeeded"),
        (1, "succeeded"),
        (1, "failed"),
        (2, "running"),
    ]
    runs = [
        (-n, 1, days[window], days[window + 1], status, LANDED_AT + timedelta(n), None)
        for n, (window, status) in enumerate(attempts)
    ]
    expected = [
        (2, days[0], 1, days[0], "ready"),
        (2, days[1], 1, days[1], "blocked"),
        (2, days[2], 1, days[2], "blocked"),
        (2, days[3], 1, days[3], "waiting"),
        (3, offset_start, 1, days[0], "ready"),
        (4, offset_start, 1, offset_start, "misaligned"),
        (5, days[0], 99, days[0], "orphaned"),
    ]
    assert_rows_equal(
        run("ready_windows", window_triggers=triggers, window_runs=runs), expected
    )


def test_risk_level_uses_latest_revision_per_week(run):
    cases = [
        make_case_row("XAA", "a", SUNDAY, "cases", "20"),
        make_case_row("XAA", "a", MONDAY, "cases", "40"),
    ]
    tests = [
        figure("XA", "a", "2021-W05", 1, 900, 1),
        figure("XA", "a", "2021-W05", 1, 800, 1, 1),
    ]
    expected = [
        ("XAA", day("2021-01-25"), None, None, "unknown"),
        ("XAA", day(MONDAY), 60.0, 5.0, "high"),
    ]
    assert_rows_equal(
        run("country_risk_levels", raw_cases_deaths=cases, raw_testing=tests), expected
    )


def test_manifest_audit_marks_file_ok_only_if_ingested_once(run):
    bodies = {
        "a": "1",
        "b": "1",
        "c": "1",
        "unsafe": "2",
        "folder": "3",
        "twice": "4",
        "more": "5",
    }
    entries = [
        ("a", "x"),
        ("b", "x"),
        ("c", "y/c"),
        ("unsafe", "../z"),
        ("folder", "y"),
    ]
    entries += [("twice", "p"), ("twice", "q"), ("gone", "r"), (None, "s")]
    tables = {
        "source_files": [
            (f"{HOST}/{name}", 200, None, f"h\n{n}") for name, n in bodies.items()
        ],
        "file_manifest": [(index, None, *entry) for index, entry in enumerate(entries)],
    }
    audit = run("manifest_audit", **tables).collect()
    assert {
        row.url and row.url.removeprefix(f"{HOST}/"): row.finding for row in audit
    } == {
        "a": "replaced",
        "b": "ok",
        "c": "copy",
        "unsafe": "bad_sink",
        "folder": "bad_sink",
        "twice": "listed_twice",
        "more": "unlisted",
        "gone": "dead_link",
        None: "no_path",
    }
    landed_df = (
        run("ingest_manifest_files", **tables).filter("status = 'landed'").select("url")
    )
    assert_rows_equal(
        landed_df, [(row.url,) for row in audit for _ in range(row.sink_names)]
    )
