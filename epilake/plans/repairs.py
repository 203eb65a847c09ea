"""Repairs for data that the transformations would otherwise drop or set to null.

The transformations match text exactly so that their output is traceable to the published data.
These functions are an optional preprocessing step and record what they changed in each row.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    regexp_replace,
    struct,
    translate,
    trim,
    try_divide,
    when,
)

from epilake import schemas
from epilake.functions.columns import alias_columns
from epilake.functions.measures import or_zero, sum_where
from epilake.functions.parsing import to_date, to_share
from epilake.functions.text import concat_matching_names
from epilake.operators.age_bands import split_key
from epilake.operators.feeds import CASES, DEATHS, bed_counts
from epilake.operators.lookups import (
    ALPHA2_COL,
    ALPHA3_COL,
    COUNTRY_NAME_COL,
    filter_known_countries,
    join_lookup,
)
from epilake.operators.reshape import filter_not_null, with_columns_evaluated_once
from epilake.quality.country_keys import suggest_names
from epilake.sources.scratch import materialize

_GROUPED_INTEGER = r"\A *[+-]?[0-9]{1,3}(?:,[0-9]{3})+ *\z"
_DAY_FIRST_DATE = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def repair_cases(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Fix unambiguous errors in the cases feed and list the changed columns in ``repairs``.

    ``country_code``  a lowercase or alpha-2 code, or a missing code with a known country name
    ``indicator``     a label with uppercase letters or surrounding spaces
    ``daily_count``   a number with commas as thousands separators
    ``date``          a valid date in dd/MM/yyyy format
    """
    code = col("country_code")
    count = col("daily_count")
    date = col("date")
    unmatched_code = when(col("exact").isNull(), _normalize_text(code))
    join_keys = {
        "exact": (code, col(ALPHA3_COL)),
        "by_long_code": (unmatched_code, _normalize_text(ALPHA3_COL)),
        "by_short_code": (unmatched_code, _normalize_text(ALPHA2_COL)),
        "by_name": (
            when(code.isNull(), _normalize_text("country")),
            _normalize_text(COUNTRY_NAME_COL),
        ),
    }
    df = raw
    for name, (source_key, lookup_key) in join_keys.items():
        lookup = _get_unambiguous_codes(countries, lookup_key).withColumnRenamed(
            ALPHA3_COL, name
        )
        df = join_lookup(df.withColumn("given", source_key), "given", lookup, "left")

    normalized_indicator = when(
        ~col("indicator").isin(CASES, DEATHS), _normalize_text("indicator")
    )
    has_thousands_separator = count.contains(",") & count.rlike(_GROUPED_INTEGER)
    iso_date = regexp_replace(date, _DAY_FIRST_DATE, "$3-$2-$1")
    corrections = {
        "country_code": coalesce(*join_keys),
        "indicator": when(
            normalized_indicator.isin(CASES, DEATHS), normalized_indicator
        ),
        "daily_count": when(has_thousands_separator, translate(count, ", ", "")),
        "date": when(date.contains("/"), to_date(iso_date).cast("string")),
    }
    repaired_cols = {name: coalesce(col("mended")[name], name) for name in corrections}
    repairs = concat_matching_names(
        {name: ~value.eqNullSafe(col(name)) for name, value in repaired_cols.items()}
    )
    return (
        with_columns_evaluated_once(df, mended=struct(*alias_columns(**corrections)))
        .withColumns({**repaired_cols, "repairs": repairs})
        .select(*raw.columns, "repairs")
    )


def repair_country_names(
    raw: DataFrame, countries: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fix misspelt country names in the hospital feed, flagging changed rows as ``renamed``."""
    suggestions = filter_not_null(
        suggest_names(raw, countries, max_distance), "suggestion"
    )
    name_lookup = materialize(
        suggestions.select(col("country").alias("key"), "suggestion"), "names"
    )
    updates = {
        "country": coalesce("suggestion", "country"),
        "renamed": isnotnull("suggestion"),
    }
    return (
        join_lookup(raw, "country", name_lookup, "left")
        .withColumns(updates)
        .drop("suggestion")
    )


def recovered_occupancy(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute national daily occupancy after name repair, with recovered bed and row counts."""
    matched_df = filter_known_countries(
        repair_country_names(raw, countries), "country", countries, COUNTRY_NAME_COL
    )
    return (
        bed_counts(matched_df)
        .groupBy("country", "indicator", "reported_date")
        .agg(
            F.sum("beds").alias("occupancy"),
            or_zero(sum_where(col("renamed"), "beds")).alias("recovered_beds"),
            count_if("renamed").alias("recovered_rows"),
        )
    )


def fill_population_gaps(
    raw: DataFrame, years: Sequence[int] = schemas.POPULATION_YEARS
) -> DataFrame:
    """Impute missing yearly ``share`` values for each area and band with at least one value.

    ``origin`` is ``reported`` (duplicates are averaged), ``interpolated`` (linearly, between the
    nearest reported years) or ``carried`` (forward- or back-filled when only one side has data).
    """
    yearly_means = [
        avg(to_share(schemas.year_column(year)).cast("double")) for year in years
    ]
    shares = map_from_arrays(lit(list(years)), array(*yearly_means)).alias("shares")
    yearly_df = split_key(raw).groupBy("area_code", "band").agg(shares)
    yearly_df = yearly_df.withColumn("data_year", explode(lit(list(years))))

    data_year = col("data_year")
    share_by_year = col("shares")
    reported_years = {
        year: when(share_by_year[year].isNotNull(), year) for year in sorted(years)
    }
    bounds_df = with_columns_evaluated_once(
        yearly_df,
        earlier=coalesce(
            *[when(data_year >= y, reported_years[y]) for y in reversed(reported_years)]
        ),
        later=coalesce(
            *[when(data_year <= y, reported_years[y]) for y in reported_years]
        ),
    )
    prev_year = col("earlier")
    next_year = col("later")
    slope = try_divide(
        share_by_year[next_year] - share_by_year[prev_year], next_year - prev_year
    )
    interpolated = share_by_year[prev_year] + slope * (data_year - prev_year)
    origin = when(prev_year == next_year, "reported").when(
        prev_year < next_year, "interpolated"
    )
    return bounds_df.filter(coalesce(prev_year, next_year).isNotNull()).select(
        "area_code",
        "band",
        "data_year",
        coalesce(
            interpolated, share_by_year[prev_year], share_by_year[next_year]
        ).alias("share"),
        origin.otherwise("carried").alias("origin"),
    )


def _normalize_text(text: Column | str) -> Column:
    """Trim and lowercase ASCII letters. ``lower`` would take seconds to load Unicode tables."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def _get_unambiguous_codes(countries: DataFrame, key: Column) -> DataFrame:
    """Return the alpha-3 code for each ``key`` that maps to exactly one code."""
    return (
        countries.groupBy(key.alias("key"))
        .agg(
            when(F.min(ALPHA3_COL) == F.max(ALPHA3_COL), F.min(ALPHA3_COL)).alias(
                ALPHA3_COL
            )
        )
        .dropna()
    )
