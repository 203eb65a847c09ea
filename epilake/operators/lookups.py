"""Joins to the country and calendar lookup tables.

Neither lookup has a unique key: rows can be duplicated, codes can be null and one code can have
two names. Each function therefore reduces the lookup to what it needs before joining to the facts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from epilake.functions.dates import iso_week_label, week_label
from epilake.functions.parsing import to_integer
from epilake.operators.joins import broadcast_if_small
from epilake.operators.reshape import filter_not_null

# Columns that can serve as the join key of the country lookup.
COUNTRY_NAME_COL = "country"
ALPHA2_COL = "country_code_2_digit"
ALPHA3_COL = "country_code_3_digit"

WEEK_RULES = ("calendar", "iso")


def join_lookup(
    df: DataFrame, join_key: str, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``join_key`` to the lookup's ``key`` column, then drop ``key``."""
    return df.join(
        broadcast_if_small(lookup_df), col(join_key) == col("key"), how
    ).drop("key")


def select_country_keys(countries: DataFrame, lookup_key: str) -> DataFrame:
    """Select the country lookup's ``lookup_key`` column as ``key``."""
    return countries.select(col(lookup_key).alias("key"))


def filter_known_countries(
    df: DataFrame, join_key: str, countries: DataFrame, lookup_key: str
) -> DataFrame:
    """Keep rows whose ``join_key`` value exists in the lookup's ``lookup_key`` column."""
    return join_lookup(
        df, join_key, select_country_keys(countries, lookup_key), "left_semi"
    )


def join_country_attributes(
    df: DataFrame,
    join_key: str,
    countries: DataFrame,
    lookup_key: str,
    attributes: Sequence[str] = (ALPHA2_COL, ALPHA3_COL),
    how: str = "inner",
) -> DataFrame:
    """Join country ``attributes``, emitting each row once per distinct matching combination."""
    lookup_df = (
        cast_country_population(countries)
        .select(col(lookup_key).alias("key"), *attributes)
        .distinct()
    )
    return join_lookup(df, join_key, lookup_df, how)


def cast_country_population(countries: DataFrame) -> DataFrame:
    """Parse the lookup's ``population`` column as an integer, if present."""
    if "population" not in countries.columns:
        return countries
    return countries.withColumn("population", to_integer("population"))


def min_per_country(countries: DataFrame, lookup_key: str, attribute: str) -> DataFrame:
    """Return the minimum non-null value of an attribute for each ``key``."""
    return countries.groupBy(col(lookup_key).alias("key")).agg(
        F.min(attribute).alias(attribute)
    )


def to_three_letter_code(
    df: DataFrame, join_key: str, countries: DataFrame, lookup_key: str
) -> DataFrame:
    """Replace a feed's country key with the alpha-3 ``country_code``, dropping unmatched rows."""
    codes = min_per_country(
        filter_not_null(countries, ALPHA3_COL), lookup_key, ALPHA3_COL
    )
    return (
        join_lookup(df, join_key, codes)
        .drop(join_key)
        .withColumnRenamed(ALPHA3_COL, "country_code")
    )


def get_populations(countries: DataFrame, lookup_key: str) -> DataFrame:
    """Return the maximum positive ``population`` for each ``key``, or null if there is none."""
    positive_population = when(col("population") > 0, col("population"))
    return (
        cast_country_population(countries)
        .groupBy(col(lookup_key).alias("key"))
        .agg(F.max(positive_population).alias("population"))
    )


def add_week_labels(calendar: DataFrame, weeks: str = "calendar") -> DataFrame:
    """Return each ``the_date`` in the calendar with its week label as ``key``.

    The ``calendar`` rule combines the calendar year with the week number. These can disagree at
    year boundaries, so a week may be partial or contain days from both January and December. The
    ``iso`` rule labels each date with its ISO year and week.
    """
    if weeks not in WEEK_RULES:
        raise ValueError(f"weeks must be one of {WEEK_RULES}, not {weeks!r}")
    label = (
        iso_week_label("the_date")
        if weeks == "iso"
        else week_label("the_year", "week_of_year")
    )
    return calendar.select(label.alias("key"), "the_date")


def get_week_bounds(calendar: DataFrame, weeks: str = "calendar") -> DataFrame:
    """Return the first and last date of each week, with the week label as ``key``."""
    return (
        add_week_labels(calendar, weeks)
        .groupBy("key")
        .agg(
            F.min("the_date").alias("week_start_date"),
            F.max("the_date").alias("week_end_date"),
        )
    )


def with_week_bounds(
    df: DataFrame, calendar: DataFrame, weeks: str = "calendar"
) -> DataFrame:
    """Add the start and end dates of ``year_week``, dropping rows with no calendar match.

    The calendar is aggregated to one row per week first to avoid join fan-out.
    """
    return join_lookup(df, "year_week", get_week_bounds(calendar, weeks))


def filter_known_weeks(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep rows whose ``year_week`` matches a week label in the calendar."""
    return join_lookup(df, "year_week", add_week_labels(calendar), "left_semi")
