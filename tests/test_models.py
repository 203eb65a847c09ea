"""Tests for models and approximate aggregates against held-out data or exact results."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from epilake.definitions import load_sql_definition
from epilake.models import queries
from epilake.models.case_forecast import CASE_FORECASTER, coming_cases
from epilake.models.forecaster import DEFAULT_CUTOFF
from epilake.models.linear import LinearModel
from epilake.models.occupancy_forecast import OCCUPANCY_FORECASTER, coming_occupancy
from epilake.models.positivity_risk import POSITIVITY_FORECASTER
from epilake.models.waves import detect_epidemic_waves
from epilake.reports.estimates import estimate_active_sources, build_source_sketches
from epilake.reports.queries import approx_active_sources, approx_occupancy_quantiles
from epilake.sources.tables import Tables
from tests.support import assert_rows_equal, at, day, make_df, run_sql

WEEK = timedelta(7)
FORECASTERS = {
    "cases": CASE_FORECASTER,
    "hospital": OCCUPANCY_FORECASTER,
    "testing": POSITIVITY_FORECASTER,
}
OUTLOOKS = {"cases": coming_cases, "hospital": coming_occupancy}


def query_definition(
    statement: str, definition_name: str, tables_dir: str
) -> list[tuple]:
    """Run a statement with the named SQL definition available as the CTE ``given``."""
    sql = f"WITH given AS ({load_sql_definition(definition_name)}) {statement}"
    return run_sql(sql, tables_dir).fetchall()


def get_forecastable_rows(values: dict[tuple, int]) -> list[tuple]:
    """Return the series key, date, value and prior week's value for each expected forecast."""
    return [
        (*series, date, value, values[*series, date - WEEK])
        for (*series, date), value in values.items()
        if date >= DEFAULT_CUTOFF
        and all((*series, date - n * WEEK) in values for n in (1, 2))
    ]


def relative_mae(rows: list[tuple]) -> float:
    actual, previous, forecast = np.array([row[-3:] for row in rows], dtype=float).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    return np.abs(forecast - actual).sum() / np.abs(previous - actual).sum()


def test_case_forecast_beats_naive_baseline(spark, largest_dir):
    weekly_rows = query_definition(
        "SELECT country_code, source, week_start, sum(amount) FROM given "
        "WHERE indicator = 'cases' AND source IS NOT NULL "
        "GROUP BY ALL HAVING count(DISTINCT reported_date) = 7",
        "case_counts",
        largest_dir,
    )
    actual = queries.case_forecast(spark, largest_dir).collect()
    expected = get_forecastable_rows({row[:-1]: row[-1] for row in weekly_rows})
    assert_rows_equal([row[:-1] for row in actual], expected)
    assert len(actual) >= 400 and relative_mae(actual) < 0.9


def test_occupancy_forecast_beats_naive_baseline(spark, larger_dir):
    levels = query_definition(
        "SELECT * EXCLUDE (indicator) FROM given WHERE indicator = 'hospital'",
        "revised_levels",
        larger_dir,
    )
    actual = queries.occupancy_forecast(spark, larger_dir).collect()
    expected = get_forecastable_rows({row[:-1]: row[-1] for row in levels})
    assert_rows_equal([row[:-1] for row in actual], expected)
    assert len(actual) >= 2000 and relative_mae(actual) < 0.85


def test_positivity_risk_beats_naive_baseline(spark, larger_dir):
    weekly_rows = query_definition(
        "SELECT country_code, testing_data_source, week_start, 20 * new_cases >= tests_done "
        "FROM given WHERE tests_done > 0 AND new_cases NOT NULL AND testing_data_source NOT NULL",
        "latest_testing",
        larger_dir,
    )
    labels = {row[:-1]: row[-1] for row in weekly_rows}
    expected = [
        (
            *series,
            week_start.strftime("%G-W%V"),
            is_high,
            labels[*series, week_start - WEEK],
        )
        for (*series, week_start), is_high in labels.items()
        if week_start >= DEFAULT_CUTOFF and (*series, week_start - WEEK) in labels
    ]
    actual = queries.high_positivity_risk(spark, larger_dir).collect()
    assert_rows_equal([row[:-1] for row in actual], expected)
    is_high, was_high, probability = np.array(
        [row[-3:] for row in actual], dtype=float
    ).T
    assert len(actual) >= 500 and 0 <= probability.min() <= probability.max() <= 1
    assert ((probability - is_high) ** 2).sum() < 0.85 * (
        (was_high - is_high) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("table", "figure", "is_future", "is_decided"),
    [
        ("cases", "daily_count", "date >= '2022-06-06'", "week_start <= '2022-06-06'"),
        ("hospital", "value", "date > '2022-06-01'", "target_date <= '2022-06-08'"),
        ("testing", "new_cases", "year_week >= '2022-W23'", "year_week <= '2022-W23'"),
    ],
    ids=list(FORECASTERS),
)
def test_forecasts_do_not_leak_future_data(
    spark, larger_dir, tmp_path, table, figure, is_future, is_decided
):
    raw_df = getattr(Tables(spark, larger_dir), table)
    outlier = lit(9999).cast(raw_df.schema[figure].dataType)
    should_alter = expr(f"{is_future} AND try_cast({figure} AS DOUBLE) IS NOT NULL")
    altered_df = raw_df.withColumn(
        figure, when(should_alter, outlier).otherwise(col(figure))
    )

    def collect_forecasts(df):
        forecasts = (
            FORECASTERS[table].backtest(df, str(tmp_path)).filter(is_decided).collect()
        )
        return [(*row[:3], row[-1]) for row in forecasts]

    expected = collect_forecasts(raw_df)
    assert expected
    assert_rows_equal(collect_forecasts(altered_df), expected)


@pytest.mark.parametrize(
    "name", ["case_forecast", "occupancy_forecast", "high_positivity_risk"]
)
def test_models_handle_empty_input(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("table", ["cases", "hospital"])
def test_outlook_matches_later_backtest(spark, larger_dir, tmp_path, table):
    raw_df = getattr(Tables(spark, larger_dir), table)
    forecaster = FORECASTERS[table]
    history_df = raw_df.filter(col("date") < str(DEFAULT_CUTOFF))
    outlook = {
        row[:3]: row[-1] for row in OUTLOOKS[table](history_df, str(tmp_path)).collect()
    }
    backtest = {
        row[:3]: row[-1] for row in forecaster.backtest(raw_df, str(tmp_path)).collect()
    }
    assert len({key[:2] for key in outlook}) == len(outlook)
    common_keys = sorted(outlook.keys() & backtest.keys())
    assert len(common_keys) >= 5
    assert [outlook[k] for k in common_keys] == pytest.approx(
        [backtest[k] for k in common_keys]
    )


@pytest.mark.parametrize("table", FORECASTERS)
def test_models_give_finite_non_negative_predictions_on_edge_cases(
    odd, tmp_path, table
):
    raw_df = getattr(odd, table)
    forecaster = FORECASTERS[table]
    actual = forecaster.backtest(
        raw_df, str(tmp_path), cutoff=day("2021-01-11")
    ).collect()
    assert actual and all(math.isfinite(row[-1]) and row[-1] >= 0 for row in actual)


@pytest.mark.parametrize("table", OUTLOOKS)
def test_outlooks_handle_edge_cases_and_empty_input(odd, tmp_path, table):
    raw_df = getattr(odd, table)
    forecasts = [
        row[-1] for row in OUTLOOKS[table](raw_df, str(tmp_path)).dropna().collect()
    ]
    assert forecasts and all(math.isfinite(value) and value >= 0 for value in forecasts)
    assert OUTLOOKS[table](raw_df.limit(0), str(tmp_path)).isEmpty()


def test_case_outlook_uses_same_target_week_and_flags_silent_sources(spark, tmp_path):
    wednesday = day("2021-03-03")
    days_ago = {
        "steady": range(28),
        "patchy": [1, 5, 40],
        "gone": range(30, 60),
        "early": [-90, 0],
    }
    base_row = {
        "country_code": "XAA",
        "indicator": "cases",
        "landed_at": at("2021-03-04"),
    }
    rows = [
        base_row
        | {"source": source, "date": str(wednesday - timedelta(n)), "daily_count": "10"}
        for source, offsets in days_ago.items()
        for n in offsets
    ]
    actual_df = coming_cases(make_df(spark, "raw_cases_deaths", rows), str(tmp_path))
    expected = [
        ("steady", day("2021-03-04"), wednesday, "model", 70.0),
        ("patchy", day("2021-03-04"), day("2021-03-02"), "recent_mean", 70.0),
        ("gone", day("2021-03-04"), day("2021-02-01"), "silent", None),
        ("early", day("2021-03-04"), wednesday, "recent_mean", 70.0),
    ]
    assert_rows_equal(actual_df.drop("country_code"), expected)


def test_occupancy_outlook_uses_latest_report_per_source(spark, larger_dir):
    actual = queries.occupancy_outlook(spark, larger_dir).collect()
    expected = query_definition(
        "SELECT country, source, max(reported_date) + 7 FROM given "
        "WHERE indicator = 'hospital' GROUP BY ALL",
        "revised_levels",
        larger_dir,
    )
    assert_rows_equal(
        [row[:3] for row in actual if row.forecast_level is not None], expected
    )
    names = run_sql(
        "SELECT source FROM raw_hospital WHERE source NOT NULL", larger_dir
    ).fetchall()
    assert {(row.source,) for row in actual} == set(names)


def test_linear_model_save_load_round_trip(spark, tmp_path):
    model = LinearModel(0.25, {"growth": -1.5, "tilt": 1e-9})
    model.save(spark, str(tmp_path))
    assert LinearModel.load(spark, str(tmp_path)) == model


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_k_means_inertia(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 6, replace=False)
    for _ in range(100):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == n].mean(axis=0) for n in np.unique(labels)]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


@pytest.mark.parametrize("folder", ["larger_dir", "largest_dir", "odd_dir"])
def test_cluster_inertia_is_close_to_best_reference_k_means(
    spark, folder, request, tmp_path
):
    tables_dir = request.getfixturevalue(folder)
    profiles = sorted(
        query_definition(
            "FROM given WHERE COLUMNS(*) NOT NULL", "age_profiles", tables_dir
        )
    )
    actual = sorted(
        queries.age_profile_clusters(spark, tables_dir, str(tmp_path)).collect()
    )
    assert [row.area_code for row in actual] == [row[0] for row in profiles]

    points = np.array([row[1:] for row in profiles], dtype=float)
    cluster_ids = np.array([row.cluster_id for row in actual])
    centroids = np.array([points[cluster_ids == n].mean(axis=0) for n in range(6)])
    sq_dists = squared_distances(points, centroids)
    sq_errors = sq_dists[np.arange(len(cluster_ids)), cluster_ids]
    assert [row.cluster_size for row in actual] == np.bincount(cluster_ids)[
        cluster_ids
    ].tolist()
    assert np.allclose([row.distance for row in actual], np.sqrt(sq_errors))
    assert (sq_errors <= sq_dists.min(axis=1) + 1e-9).mean() >= 0.97
    assert sq_errors.sum() <= 1.1 * min(
        reference_k_means_inertia(points, seed) for seed in range(10)
    )
    saved_centroids = sorted(spark.read.parquet(str(tmp_path / "model")).collect())
    assert np.allclose([row[2:] for row in saved_centroids], centroids)


def test_clusters_and_waves_handle_empty_input(spark, empty_dir):
    assert queries.age_profile_clusters(spark, empty_dir).isEmpty()
    assert queries.epidemic_waves(spark, empty_dir).isEmpty()


def test_detects_one_wave_per_peak_despite_missing_weekends(spark):
    def simulate_cases(n: int) -> int:
        peaks = [(400, 60), (900, 200), (900, 420)]
        return round(
            sum(
                height * math.exp(-(((n - centre) / 20) ** 2))
                for height, centre in peaks
            )
        )

    start = day("2021-01-04")
    counts = {start + timedelta(n): simulate_cases(n) for n in range(410) if n % 7 < 5}
    rows = [
        {
            "country_code": code,
            "indicator": "cases",
            "daily_count": str(n),
            "date": str(date),
        }
        for date, count in counts.items()
        for code, n in [("XAA", count), ("XAB", 1), (None, count)]
    ]
    waves = sorted(
        detect_epidemic_waves(make_df(spark, "raw_cases_deaths", rows)).collect()
    )
    assert [row[:3] for row in waves] == [
        ("XAA", 1, True),
        ("XAA", 2, True),
        ("XAA", 3, False),
    ]
    assert [(row.peak_date - start).days for row in waves[:2]] == pytest.approx(
        [60, 200], abs=3
    )
    assert sum(row.cases for row in waves) == sum(counts.values())


@pytest.mark.parametrize("folder", ["larger_dir", "odd_dir"])
def test_waves_do_not_overlap_and_totals_match_daily_counts(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    counts = defaultdict(list)
    statement = "SELECT country_code, reported_date, indicator, amount FROM given"
    for code, *row in query_definition(statement, "case_counts", tables_dir):
        counts[code].append(row)
    waves = sorted(queries.epidemic_waves(spark, tables_dir).collect())
    assert waves
    for previous_wave, wave in zip([None, *waves], waves):
        assert wave.start_date <= wave.peak_date <= wave.end_date
        assert wave.wave == 1 or previous_wave.end_date < wave.start_date
        in_wave = [
            r
            for r in counts[wave.country_code]
            if wave.start_date <= r[0] <= wave.end_date
        ]
        for name in ("cases", "deaths"):
            assert wave[name] == sum(
                amount for _, indicator, amount in in_wave if indicator == name
            )


def test_approx_source_counts_are_within_tolerance_at_every_cube_level(
    spark, tables_dir
):
    exact = query_definition(
        "SELECT country_code, date_trunc('month', reported_date)::DATE AS month_start, count(*), "
        "count(DISTINCT source) FROM given "
        "WHERE country_code NOT NULL AND source NOT NULL AND reported_date NOT NULL "
        "GROUP BY CUBE (country_code, month_start) HAVING count(*) > 0",
        "parsed_cases",
        tables_dir,
    )
    actual = {
        row[:3]: row.sources
        for row in approx_active_sources(spark, tables_dir).collect()
    }
    assert actual == pytest.approx({row[:3]: row[3] for row in exact}, rel=0.05)


def test_source_sketches_merge_without_double_counting(spark):
    raw_df = spark.range(60_000).selectExpr(
        "'XAA' AS country_code",
        "string(id % 40000) AS source",
        "if(id < 30000, '2021-01-01', '2021-02-01') AS date",
    )
    world_df = estimate_active_sources(build_source_sketches(raw_df)).filter(
        "country_code IS NULL"
    )
    actual = [row.sources for row in world_df.orderBy("month_start").collect()]
    assert actual == pytest.approx([40_000, 30_000, 30_000], rel=0.04)


@pytest.mark.parametrize("folder", ["larger_dir", "odd_dir", "empty_dir"])
def test_approx_quantile_rank_error_is_within_half_percent(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    groups = query_definition(
        "SELECT indicator, date_trunc('month', reported_date)::DATE AS month_start, "
        "list_sort(list(number::DOUBLE)) FROM given "
        "WHERE indicator IN ('hospital', 'icu') AND reported_date NOT NULL AND number NOT NULL "
        "GROUP BY indicator, ROLLUP (month_start)",
        "parsed_hospital",
        tables_dir,
    )
    actual = {
        row[:2]: row for row in approx_occupancy_quantiles(spark, tables_dir).collect()
    }
    assert len(actual) == len(groups)
    for indicator, month, values in groups:
        row, n = actual[indicator, month], len(values)
        assert (row.row_count, row.smallest, row.largest) == (n, values[0], values[-1])
        for estimate, q in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            allowed = values[
                max(math.floor((q - 0.005) * n) - 1, 0) : math.ceil((q + 0.005) * n) + 1
            ]
            assert allowed[0] <= estimate <= allowed[-1]
