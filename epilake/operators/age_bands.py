"""Parse and reshape the wide population table, which is keyed by age band and area."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    get,
    inline,
    length,
    lit,
    replace,
    split,
    struct,
)

from epilake import schemas
from epilake.functions.columns import alias_columns
from epilake.functions.parsing import flags_of, to_share
from epilake.operators.reshape import (
    pivot_sums,
    filter_not_null,
    with_columns_evaluated_once,
)

DEFAULT_YEAR = 2019

# Marks a band as a percentage. Every occurrence is removed, not just a leading one.
_PERCENT_PREFIX = "PC_"


def split_key(raw_df: DataFrame) -> DataFrame:
    """Add ``band`` and ``area_code`` from keys like ``PC_Y0_14,XA``; drop rows without an area."""
    key_parts = split(schemas.POPULATION_KEY, ",")
    band = replace(get(key_parts, 0), lit(_PERCENT_PREFIX), lit(""))
    return filter_not_null(
        with_columns_evaluated_once(raw_df, band=band, area_code=get(key_parts, 1)),
        "area_code",
    )


def extract_year_shares(raw_df: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Split the composite key and parse the given year's value as ``share``."""
    return split_key(raw_df).withColumn("share", to_share(schemas.year_column(year)))


def unpivot_year_shares(
    raw_df: DataFrame, years: Sequence[int] = schemas.POPULATION_YEARS
) -> DataFrame:
    """Unpivot year columns into rows, parsing each into ``share`` and statistical ``flags``."""
    year_structs = [
        struct(*alias_columns(data_year=lit(year), text=schemas.year_column(year)))
        for year in years
    ]
    return (
        split_key(raw_df)
        .select("area_code", "band", inline(array(*year_structs)))
        .withColumns({"share": to_share("text"), "flags": flags_of("text")})
        .drop("text")
    )


def age_profiles(shares: DataFrame, *keys: str) -> DataFrame:
    """Sum shares by area and any additional keys, pivoting the six age bands into columns."""
    return pivot_sums(shares, [*keys, "area_code"], "band", "share", schemas.AGE_BANDS)


def filter_country_rows(shares: DataFrame) -> DataFrame:
    """Keep rows with a two-character country code. Regions and country groups have longer codes."""
    return shares.filter(length("area_code") == 2)
