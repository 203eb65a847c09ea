"""Reports for the testing page: positivity and coverage, derived from counts, not reported rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.functions.measures import PER_100, PER_100K, ratio
from epilake.operators.feeds import deduplicate_testing
from epilake.operators.lookups import (
    ALPHA2_COL,
    filter_known_weeks,
    filter_known_countries,
)
from epilake.operators.reshape import aggregate_by_country_and_world, filter_not_null


def weekly_positivity(
    raw: DataFrame, calendar: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute weekly cases per 100 tests, per country and globally, from rows with both counts."""
    return aggregate_by_country_and_world(
        filter_not_null(
            _get_distinct_matched_rows(raw, calendar, countries),
            "new_cases",
            "tests_done",
        ),
        "country_code",
        ["year_week"],
        new_cases=F.sum("new_cases"),
        tests_done=F.sum("tests_done"),
    ).withColumn("positivity", ratio("new_cases", "tests_done", PER_100))


def compute_weekly_coverage(
    raw: DataFrame, calendar: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute weekly tests per 100,000 people, per country and globally."""
    country_weeks = aggregate_tests_and_population(
        _get_distinct_matched_rows(raw, calendar, countries), "country_code"
    )
    return aggregate_by_country_and_world(
        filter_not_null(country_weeks, "tests_done", "population"),
        "country_code",
        ["year_week"],
        tests_done=F.sum("tests_done"),
        population=F.sum("population"),
    ).withColumn("tests_per_100k", ratio("tests_done", "population", PER_100K))


def aggregate_tests_and_population(testing: DataFrame, country_col: str) -> DataFrame:
    """Sum tests per country and week. Population repeats for every laboratory, so take its max."""
    return testing.groupBy(country_col, "year_week").agg(
        F.sum("tests_done").alias("tests_done"), F.max("population").alias("population")
    )


def _get_distinct_matched_rows(
    raw: DataFrame, calendar: DataFrame, countries: DataFrame
) -> DataFrame:
    matched = filter_known_weeks(
        filter_known_countries(raw, "country_code", countries, ALPHA2_COL), calendar
    )
    return deduplicate_testing(matched)
