"""Reports that combine multiple feeds, each of which uses a different country key.

Each feed is aggregated by country and period before being combined, to avoid join fan-out.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    covar_pop,
    datediff,
    explode,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from epilake.functions.dates import iso_week_monday, start_of_week
from epilake.functions.measures import PER_100, PER_100K, ratio, ratio_if_positive
from epilake.operators.feeds import (
    CASES,
    HOSPITAL,
    ICU,
    aggregate_country_occupancy,
    aggregate_country_days,
    deduplicate_testing,
    aggregate_known_country_days,
    latest_testing,
)
from epilake.operators.lookups import (
    ALPHA2_COL,
    ALPHA3_COL,
    COUNTRY_NAME_COL,
    join_lookup,
    get_populations,
    to_three_letter_code,
)
from epilake.operators.reshape import (
    filter_not_null,
    full_outer_join_all,
    union_all,
    with_columns_evaluated_once,
)
from epilake.operators.series import daily_window, sum_by_week
from epilake.session import get_task_slots

_COUNTRY_WEEK_KEYS = ("country_code", "week_start")


class RiskThresholds(NamedTuple):
    """Risk level thresholds in 14-day cases per 100,000, and the positivity cutoff for undertesting."""

    raised: float = 25
    high_if_undertested: float = 50
    high: float = 150
    cases_per_100_tests: float = 4


def build_weekly_surveillance(
    cases: DataFrame, hospital: DataFrame, testing: DataFrame, countries: DataFrame
) -> DataFrame:
    """Join cases, deaths, peak occupancy and tests by country and Monday-to-Sunday week."""
    week_start = start_of_week("reported_date").alias("week_start")
    weekly_cases = sum_by_week(
        aggregate_known_country_days(cases, countries), "country_code"
    )
    weekly_peaks = (
        _aggregate_daily_occupancy(hospital, countries, [HOSPITAL, ICU])
        .groupBy("country_code", week_start)
        .agg(F.max(HOSPITAL).alias("peak_hospital"), F.max(ICU).alias("peak_icu"))
    )
    testing_with_week = with_columns_evaluated_once(
        deduplicate_testing(testing), week_start=iso_week_monday("year_week")
    )
    weekly_tests = _aggregate_weekly_tests(testing_with_week, countries)
    return full_outer_join_all(
        _COUNTRY_WEEK_KEYS, weekly_cases, weekly_peaks, weekly_tests
    )


def classify_risk_levels(
    cases: DataFrame,
    testing: DataFrame,
    countries: DataFrame,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Classify each country-week as ``low``, ``raised`` or ``high`` by incidence and positivity.

    Low case counts are unreliable when few people are tested, so high positivity raises the level.
    The level is ``unknown`` if the population or the previous week's cases are missing, or if test
    counts are needed to determine it but are unavailable. Only a laboratory's latest revision of
    each week is used.
    """
    weekly_cases = sum_by_week(aggregate_country_days(cases, [CASES]), "country_code")
    weekly_tests = _aggregate_weekly_tests(latest_testing(testing), countries)
    country_weeks = full_outer_join_all(_COUNTRY_WEEK_KEYS, weekly_cases, weekly_tests)
    previous_week_window = daily_window(["country_code"], "week_start").rangeBetween(
        -7, -7
    )
    cases_14_day = col(CASES) + F.sum(CASES).over(previous_week_window)
    with_population = join_lookup(
        filter_not_null(country_weeks, CASES),
        "country_code",
        get_populations(countries, ALPHA3_COL),
    )
    rates = with_population.select(
        *_COUNTRY_WEEK_KEYS,
        ratio(cases_14_day, "population", PER_100K).alias("per_100k_14_day"),
        ratio_if_positive(CASES, "tests", PER_100).alias("cases_per_100_tests"),
    )
    incidence = col("per_100k_14_day")
    is_undertested = col("cases_per_100_tests") >= thresholds.cases_per_100_tests
    risk_level = (
        when(incidence >= thresholds.high, "high")
        .when(incidence.isNull() | is_undertested.isNull(), "unknown")
        .when((incidence >= thresholds.high_if_undertested) & is_undertested, "high")
        .when((incidence >= thresholds.raised) | is_undertested, "raised")
        .otherwise("low")
    )
    return rates.withColumn("risk_level", risk_level)


def compute_occupancy_lag_correlation(
    cases: DataFrame,
    hospital: DataFrame,
    countries: DataFrame,
    max_lag_days: int = 21,
    min_pairs: int = 30,
) -> DataFrame:
    """Correlate each country's daily cases with its hospital occupancy 0 to ``max_lag_days`` later."""
    daily_occupancy = _aggregate_daily_occupancy(hospital, countries, [HOSPITAL])
    cases_and_occupancy = union_all(
        aggregate_country_days(cases, [CASES]), daily_occupancy
    )
    occupancy_struct = when(
        col(HOSPITAL).isNotNull(), struct("reported_date", HOSPITAL)
    )
    lookahead_window = daily_window(["country_code"]).rangeBetween(0, max_lag_days)
    # Spark's built-in corr fails in ANSI mode when either column has zero variance.
    future_occupancy = col("later")[HOSPITAL]
    stddev_product = stddev_pop(CASES) * stddev_pop(future_occupancy)
    correlation = try_divide(covar_pop(CASES, future_occupancy), stddev_product)
    return (
        cases_and_occupancy.repartition(
            get_task_slots(cases_and_occupancy.sparkSession), "country_code"
        )
        .withColumn(
            "levels_ahead", collect_list(occupancy_struct).over(lookahead_window)
        )
        .filter(col(CASES).isNotNull())
        .withColumn("later", explode("levels_ahead"))
        .withColumn("lag_days", datediff("later.reported_date", "reported_date"))
        .groupBy("country_code", "lag_days")
        .agg(count("*").alias("pairs"), correlation.alias("correlation"))
        .filter(col("pairs") >= min_pairs)
    )


def _aggregate_daily_occupancy(
    hospital: DataFrame, countries: DataFrame, indicators: Sequence[str]
) -> DataFrame:
    """Sum occupancy per alpha-3 country code and day. Several country names can map to one code."""
    occupancy_with_alpha3 = to_three_letter_code(
        aggregate_country_occupancy(hospital, indicators),
        "country",
        countries,
        COUNTRY_NAME_COL,
    )
    sum_exprs = [F.sum(name).alias(name) for name in indicators]
    return occupancy_with_alpha3.groupBy("country_code", "reported_date").agg(
        *sum_exprs
    )


def _aggregate_weekly_tests(testing: DataFrame, countries: DataFrame) -> DataFrame:
    """Sum tests per alpha-3 country code and week, skipping rows with no count or ``week_start``."""
    valid_rows = filter_not_null(testing, "tests_done", "week_start")
    return (
        to_three_letter_code(valid_rows, "country_code", countries, ALPHA2_COL)
        .groupBy(*_COUNTRY_WEEK_KEYS)
        .agg(F.sum("tests_done").alias("tests"))
    )
