"""Reports on the share of people aged 65 and over."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, substring

from epilake import schemas
from epilake.functions.measures import PER_100, or_zero, ratio_if_positive, sum_where
from epilake.functions.parsing import to_share
from epilake.operators.age_bands import DEFAULT_YEAR, split_key
from epilake.operators.feeds import CASES, DEATHS, aggregate_country_days
from epilake.operators.lookups import (
    ALPHA2_COL,
    ALPHA3_COL,
    filter_known_countries,
    join_lookup,
    min_per_country,
)
from epilake.operators.reshape import filter_not_null
from epilake.sources.scratch import materialize

_OLD, _OLDEST = "Y65_79", "Y80_MAX"


def compute_mortality_by_age_structure(
    cases: DataFrame,
    population: DataFrame,
    countries: DataFrame,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Compute each country's deaths per 100 cases and its share of people aged 65 and over."""
    sum_exprs = [or_zero(F.sum(name)).alias(name) for name in (CASES, DEATHS)]
    totals = aggregate_country_days(cases).groupBy("country_code").agg(*sum_exprs)
    totals_with_alpha2 = join_lookup(
        totals, "country_code", min_per_country(countries, ALPHA3_COL, ALPHA2_COL)
    )
    country_age_bands = filter_known_countries(
        split_key(population), "area_code", countries, ALPHA2_COL
    )
    elderly_shares = _compute_elderly_shares(
        country_age_bands, [year]
    ).withColumnRenamed("area_code", ALPHA2_COL)
    return totals_with_alpha2.join(elderly_shares, ALPHA2_COL, "left").select(
        "country_code",
        "cases",
        "deaths",
        ratio_if_positive("deaths", "cases", PER_100).alias("deaths_per_100_cases"),
        col(f"share_{year}").alias("share_65_plus"),
    )


def rank_regions_by_ageing(
    population: DataFrame,
    countries: DataFrame,
    start_year: int = 2015,
    end_year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Rank each country's regions by the growth in their share of people aged 65 and over.

    Regions can be heavily skewed towards one country, so this avoids sorting them in a single
    task. Growth has two decimal places and therefore low cardinality, so ranks are derived from a
    running count over its distinct values.
    """
    share_cols = [f"share_{start_year}", f"share_{end_year}"]
    region_shares = _compute_elderly_shares(
        split_key(population).filter(length("area_code") > 2), [start_year, end_year]
    )
    with_growth = filter_not_null(region_shares, *share_cols).withColumns(
        {
            "country_code": substring("area_code", 1, 2),
            "growth": (col(share_cols[1]) - col(share_cols[0])).cast(schemas.SHARE_SUM),
        }
    )
    regions = materialize(
        filter_known_countries(with_growth, "country_code", countries, ALPHA2_COL),
        "regions",
    )
    higher_growth_window = (
        Window.partitionBy("country_code")
        .orderBy(desc("growth"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        regions.groupBy("country_code", "growth")
        .count()
        .withColumn(
            "rank_in_country", or_zero(F.sum("count").over(higher_growth_window)) + 1
        )
    )
    return regions.join(ranks, ["country_code", "growth"]).select(
        "area_code", "country_code", *share_cols, "growth", "rank_in_country"
    )


def _compute_elderly_shares(age_bands: DataFrame, years: Sequence[int]) -> DataFrame:
    """Sum the two oldest age bands into ``share_<year>`` per area; null if either is missing."""
    share_exprs = []
    for year in years:
        share = to_share(schemas.year_column(year))
        elderly_share = sum_where(col("band") == _OLD, share) + sum_where(
            col("band") == _OLDEST, share
        )
        share_exprs.append(elderly_share.cast(schemas.SHARE_SUM).alias(f"share_{year}"))
    return (
        age_bands.filter(col("band").isin(_OLD, _OLDEST))
        .groupBy("area_code")
        .agg(*share_exprs)
    )
