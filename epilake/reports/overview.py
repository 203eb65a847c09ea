"""Reports for the overview page: cases and deaths over time, globally and by country.

Every report pre-aggregates the feed to at most one row per series and day. Window functions run
only on those aggregates, so the number of rows per partition key is bounded by the number of days.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    row_number,
    struct,
    trunc,
    when,
)

from epilake.functions.columns import alias_columns
from epilake.functions.dates import start_of_month
from epilake.functions.measures import (
    PER_100,
    PER_100K,
    or_zero,
    ratio,
    ratio_if_positive,
    sum_where,
)
from epilake.operators.feeds import (
    CASE_SOURCE_KEYS,
    CASES,
    DEATHS,
    amount_for_indicator,
    case_counts,
    aggregate_country_days,
    get_known_country_case_counts,
    aggregate_known_country_days,
    parse_cases,
    sum_cases_and_deaths,
)
from epilake.operators.joins import materialize_for_join
from epilake.operators.lookups import (
    ALPHA3_COL,
    join_lookup,
    min_per_country,
    get_populations,
)
from epilake.operators.reshape import filter_not_null, summarize
from epilake.operators.series import (
    daily_window,
    fill_missing_days,
    sum_by_week,
    sum_into_series,
)

GRAINS = ("day", "week", "month")
MEASURES = (CASES, DEATHS)


def case_trend(
    raw: DataFrame, countries: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Compute global cases, the reporting country count and a running total at each time grain."""
    reported_date = col("reported_date")
    period_starts = {
        grain: reported_date if grain == "day" else trunc(reported_date, grain)
        for grain in grains
    }
    periods = [
        struct(*alias_columns(grain=lit(grain), period_start=start))
        for grain, start in period_starts.items()
    ]
    cumulative_window = Window.partitionBy("grain").orderBy("period_start")
    return (
        aggregate_known_country_days(raw, countries, [CASES])
        .select(inline(array(*periods)), "country_code", "cases")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("cases").alias("cases"),
            count_distinct("country_code").alias("countries"),
        )
        .withColumn("cumulative_cases", F.sum("cases").over(cumulative_window))
    )


def mortality_trend(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute global deaths and deaths per 100 cases by day.

    The ratio uses only sources that reported both cases and deaths that day. Otherwise a source
    with a missing case count would inflate mortality.
    """
    daily_source_totals = sum_cases_and_deaths(
        get_known_country_case_counts(raw, countries),
        *CASE_SOURCE_KEYS,
        "reported_date",
    )
    has_both_counts = col("cases").isNotNull() & col("deaths").isNotNull()
    return (
        daily_source_totals.groupBy("reported_date")
        .agg(
            F.sum("deaths").alias("deaths"),
            sum_where(has_both_counts, "cases").alias("paired_cases"),
            sum_where(has_both_counts, "deaths").alias("paired_deaths"),
        )
        .withColumn(
            "deaths_per_100_cases", ratio("paired_deaths", "paired_cases", PER_100)
        )
    )


def build_drilldown(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute global, continent and country totals, by month and for all time.

    Distinct counts are not additive across levels. A single scan therefore pre-aggregates the feed
    to one row per source and one per date within each country and month, and only those rows are
    rolled up.
    """
    counts = case_counts(raw).withColumn("month_start", start_of_month("reported_date"))
    country_month_keys = ["country_code", "month_start"]
    distinct_cols = ["source", "reported_date"]
    pre_aggregated = counts.groupingSets(
        [[*country_month_keys, col_name] for col_name in distinct_cols],
        *country_month_keys,
        *distinct_cols,
    ).agg(*[F.sum(amount_for_indicator(name)).alias(name) for name in MEASURES])
    continents = min_per_country(countries, ALPHA3_COL, "continent").fillna(
        "unknown", "continent"
    )

    geo_levels = (["continent", "country_code"], ["continent"], [])
    grouping_sets = [
        [*geo_keys, *period_keys, *distinct_cols]
        for geo_keys, period_keys in product(geo_levels, (["month_start"], []))
    ]
    rolled_up = (
        join_lookup(pre_aggregated, "country_code", continents)
        .groupingSets(grouping_sets, "continent", *country_month_keys, *distinct_cols)
        .agg(*[F.sum(name).alias(name) for name in MEASURES])
    )
    scope = (
        when(col("country_code").isNotNull(), "country")
        .when(col("continent").isNotNull(), "continent")
        .otherwise("world")
    )
    is_date_row = col("reported_date").isNotNull()
    return (
        rolled_up.groupBy("continent", *country_month_keys)
        .agg(
            *[sum_where(is_date_row, name).alias(name) for name in MEASURES],
            count("source").alias("sources"),
            count("reported_date").alias("report_days"),
        )
        .select(scope.alias("scope"), "*")
    )


def rank_top_countries_by_week(
    raw: DataFrame, countries: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each week's top countries by cases per 100,000 people, with the prior week's rank."""
    weekly_cases = sum_by_week(aggregate_country_days(raw, [CASES]), "country_code")
    populations = filter_not_null(get_populations(countries, ALPHA3_COL), "population")
    rank_window = Window.partitionBy("week_start").orderBy(
        desc("cases_per_100k"), "country_code"
    )
    previous_week_window = daily_window(["country_code"], "week_start").rangeBetween(
        -7, -7
    )
    return (
        join_lookup(weekly_cases, "country_code", populations)
        .withColumn("cases_per_100k", ratio("cases", "population", PER_100K))
        .withColumn("place", row_number().over(rank_window))
        .withColumn("previous_place", F.max("place").over(previous_week_window))
        .filter(col("place") <= top_n)
        .select(
            "week_start",
            "place",
            "country_code",
            "cases",
            "cases_per_100k",
            "previous_place",
        )
    )


def running_totals(raw: DataFrame) -> DataFrame:
    """Compute cumulative cases and deaths per source and day, with the country's cumulative cases.

    Country totals are materialized first so that their size is known. If they are small enough to
    broadcast, the join avoids another shuffle of the per-source rows.
    """

    def cumulative_sum(measure: str, *partition_keys: str) -> Column:
        return or_zero(
            F.sum(measure).over(
                Window.partitionBy(*partition_keys).orderBy("reported_date")
            )
        )

    join_keys = ["country_code", "reported_date"]
    country_total = cumulative_sum(CASES, "country_code").alias(
        "country_cumulative_cases"
    )
    by_country = materialize_for_join(
        aggregate_country_days(raw).select(*join_keys, country_total), "totals"
    )

    amounts = {name: amount_for_indicator(name) for name in MEASURES}
    counts = case_counts(filter_not_null(raw, "country_code")).withColumns(amounts)
    by_source = sum_into_series(counts, CASE_SOURCE_KEYS, *MEASURES).select(
        *CASE_SOURCE_KEYS,
        "reported_date",
        *[
            cumulative_sum(name, *CASE_SOURCE_KEYS).alias(f"cumulative_{name}")
            for name in MEASURES
        ],
    )
    joined = by_source.join(by_country, join_keys)
    return joined.select(*by_source.columns, "country_cumulative_cases")


def compute_incidence(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute the 7-day mean, 14-day cases per 100,000 and weekly growth per country and day.

    Calendar days without reports are filled with 0.
    """
    reported_cases = aggregate_known_country_days(raw, countries, [CASES])
    daily_cases = fill_missing_days(reported_cases, ["country_code"], ["cases"])
    country_window = daily_window(["country_code"])
    rolling_sums = daily_cases.withColumns(
        {
            "this_week": F.sum("cases").over(country_window.rangeBetween(-6, 0)),
            "last_week": or_zero(
                F.sum("cases").over(country_window.rangeBetween(-13, -7))
            ),
        }
    )
    cases_14_day = col("this_week") + col("last_week")
    return join_lookup(
        rolling_sums, "country_code", get_populations(countries, ALPHA3_COL)
    ).select(
        "country_code",
        "reported_date",
        "cases",
        (col("this_week") / 7).alias("mean_7_day"),
        ratio(cases_14_day, "population", PER_100K).alias("per_100k_14_day"),
        ratio_if_positive("this_week", "last_week").alias("weekly_growth"),
    )


def compute_lagged_fatality_ratio(
    raw: DataFrame, countries: DataFrame, lag_weeks: int = 2
) -> DataFrame:
    """Compute each country's weekly deaths per 100 cases ``lag_weeks`` earlier, as deaths lag cases."""
    lag_window = daily_window(["country_code"], "week_start").rangeBetween(
        -7 * lag_weeks, -7 * lag_weeks
    )
    return (
        sum_by_week(aggregate_known_country_days(raw, countries), "country_code")
        .withColumn("earlier_cases", F.sum("cases").over(lag_window))
        .filter(col("deaths").isNotNull())
        .withColumn(
            "deaths_per_100_cases",
            ratio_if_positive("deaths", "earlier_cases", PER_100),
        )
        .drop("cases")
    )


def summarize_indicators(raw: DataFrame) -> DataFrame:
    """Compute summary statistics per country, indicator and month. No rows are filtered out."""
    group_keys = [
        "country_code",
        "indicator",
        start_of_month("reported_date").alias("month_start"),
    ]
    return summarize(parse_cases(raw), group_keys, "amount")
