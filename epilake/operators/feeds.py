"""Parse and filter the raw feeds, applying each feed's rules for duplicates and revisions.

Case counts are increments, so duplicates and negative corrections are summed. Hospital figures are
snapshots, so the latest value for a day replaces earlier ones. Testing rows restate a whole week.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from epilake import schemas
from epilake.functions.columns import ColumnOrName, alias_columns
from epilake.functions.dates import iso_week_monday
from epilake.functions.measures import sum_where
from epilake.functions.parsing import to_date, to_integer, to_rounded_integer
from epilake.operators.lookups import ALPHA3_COL, filter_known_countries
from epilake.operators.reshape import (
    max_per_key,
    pivot_sums,
    filter_not_null,
    with_columns_evaluated_once,
)
from epilake.operators.series import sum_into_series

CASES = "cases"
DEATHS = "deaths"
HOSPITAL = "hospital"
ICU = "icu"

# Maps each daily occupancy indicator to its weekly admissions indicator.
ADMISSIONS = {HOSPITAL: "hospital_weekly", ICU: "icu_weekly"}

CASE_SOURCE_KEYS = ("country_code", "source")
CASE_SERIES_KEYS = ("country_code", "source", "indicator")
HOSPITAL_SERIES_KEYS = ("country", "source", "indicator")
TESTING_RECORD_KEYS = ("country_code", "year_week", "testing_data_source")


def filter_valid_dates(raw_df: DataFrame) -> DataFrame:
    """Parse a daily feed's ``date`` as ``reported_date`` and drop rows with invalid dates."""
    return filter_not_null(
        with_columns_evaluated_once(raw_df, reported_date=to_date("date")),
        "reported_date",
    )


def aggregate_by_day(
    raw_df: DataFrame, keys: Sequence[ColumnOrName], **aggregations: Column
) -> DataFrame:
    """Aggregate a daily feed by key and ``reported_date``, excluding invalid dates.

    Each valid date has exactly one string representation, so rows are grouped by the raw string
    and the date is parsed once per group.
    """
    return filter_valid_dates(
        raw_df.groupBy(*keys, "date").agg(*alias_columns(**aggregations))
    ).drop("date")


def aggregate_country_days(
    raw_df: DataFrame, indicators: Sequence[str] = (CASES, DEATHS)
) -> DataFrame:
    """Sum valid case feed counts by ``country_code`` and day, with one column per indicator."""
    return _sum_by_indicator(
        raw_df, "country_code", to_integer("daily_count"), indicators
    )


def aggregate_known_country_days(
    raw_df: DataFrame, countries: DataFrame, indicators: Sequence[str] = (CASES, DEATHS)
) -> DataFrame:
    """Return :func:`aggregate_country_days` for countries present in the lookup."""
    return filter_known_countries(
        aggregate_country_days(raw_df, indicators),
        "country_code",
        countries,
        ALPHA3_COL,
    )


def aggregate_country_occupancy(
    raw_df: DataFrame, indicators: Sequence[str] = (HOSPITAL, ICU)
) -> DataFrame:
    """Sum valid hospital feed values by ``country`` and day, with one column per indicator."""
    return _sum_by_indicator(raw_df, "country", to_rounded_integer("value"), indicators)


def parse_cases(raw_df: DataFrame) -> DataFrame:
    """Add ``reported_date`` and ``amount`` to the cases feed; unparseable values become null."""
    return with_columns_evaluated_once(
        raw_df, reported_date=to_date("date"), amount=to_integer("daily_count")
    )


def case_counts(
    raw_df: DataFrame, indicators: Sequence[str] = (CASES, DEATHS)
) -> DataFrame:
    """Return rows for the given indicators with a valid ``reported_date`` and ``amount``."""
    filtered_df = raw_df.filter(col("indicator").isin(*indicators))
    return filter_not_null(parse_cases(filtered_df), "reported_date", "amount")


def get_known_country_case_counts(
    raw_df: DataFrame, countries: DataFrame, indicators: Sequence[str] = (CASES, DEATHS)
) -> DataFrame:
    """Return :func:`case_counts` for countries present in the lookup."""
    return case_counts(
        filter_known_countries(raw_df, "country_code", countries, ALPHA3_COL),
        indicators,
    )


def amount_for_indicator(indicator: str) -> Column:
    """Return ``amount`` for rows matching the indicator, and null otherwise."""
    return when(col("indicator") == indicator, col("amount"))


def sum_cases_and_deaths(counts: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sum ``cases`` and ``deaths`` by key, returning null where an indicator has no rows."""
    return pivot_sums(
        counts, keys, "indicator", "amount", {CASES: "cases", DEATHS: "deaths"}
    )


def aggregate_daily_source_counts(raw_df: DataFrame) -> DataFrame:
    """Sum daily ``amount`` by non-null country, source and indicator, partitioned by series."""
    return sum_into_series(
        case_counts(filter_not_null(raw_df, *CASE_SOURCE_KEYS)),
        CASE_SERIES_KEYS,
        "amount",
    )


def aggregate_daily_source_cases(raw_df: DataFrame) -> DataFrame:
    """Sum daily ``cases`` by non-null country and source, partitioned by those keys."""
    counts = case_counts(
        filter_not_null(raw_df, *CASE_SOURCE_KEYS), [CASES]
    ).withColumnRenamed("amount", CASES)
    return sum_into_series(counts, CASE_SOURCE_KEYS, CASES)


def bed_counts(
    raw_df: DataFrame, indicators: Sequence[str] = (HOSPITAL, ICU)
) -> DataFrame:
    """Return rows for the given indicators with a valid ``reported_date`` and rounded ``beds``."""
    filtered_df = raw_df.filter(col("indicator").isin(*indicators))
    parsed_df = with_columns_evaluated_once(
        filtered_df, reported_date=to_date("date"), beds=to_rounded_integer("value")
    )
    return filter_not_null(parsed_df, "reported_date", "beds")


def revised_levels(
    raw_df: DataFrame, indicators: Sequence[str] = (HOSPITAL, ICU)
) -> DataFrame:
    """Return the latest ``beds`` revision per series and date, breaking ties by highest value."""
    counts = bed_counts(filter_not_null(raw_df, "country", "source"), indicators)
    keys = [*HOSPITAL_SERIES_KEYS, "reported_date"]
    return max_per_key(counts, keys, ["landed_at", "beds"]).drop("landed_at")


def deduplicate_testing(raw_df: DataFrame) -> DataFrame:
    """Drop exact duplicates from the testing feed, keeping every distinct revision."""
    return raw_df.select(*schemas.RAW_TESTING.names).distinct()


def latest_testing(raw_df: DataFrame) -> DataFrame:
    """Return each record's latest revision for valid ISO weeks, with Monday as ``week_start``."""
    keyed_df = filter_not_null(raw_df, "country_code", "year_week")
    latest_df = max_per_key(
        keyed_df, TESTING_RECORD_KEYS, ["landed_at", "tests_done", "new_cases"]
    )
    return filter_not_null(
        with_columns_evaluated_once(latest_df, week_start=iso_week_monday("year_week")),
        "week_start",
    )


def _sum_by_indicator(
    raw_df: DataFrame, country_col: str, value_expr: Column, indicators: Sequence[str]
) -> DataFrame:
    filtered_df = filter_not_null(raw_df, country_col).filter(
        col("indicator").isin(*indicators)
    )
    sums = {name: sum_where(col("indicator") == name, "number") for name in indicators}
    daily_df = aggregate_by_day(
        filtered_df.withColumn("number", value_expr), [country_col], **sums
    )
    return daily_df.filter(coalesce(*indicators).isNotNull())
