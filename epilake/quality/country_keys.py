"""Find country keys missing from the lookup, whose rows the jobs' inner joins silently drop."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    levenshtein,
    lit,
    pandas_udf,
    sequence,
    struct,
    when,
)

from epilake.functions.columns import alias_columns
from epilake.operators.lookups import (
    ALPHA2_COL,
    ALPHA3_COL,
    COUNTRY_NAME_COL,
    select_country_keys,
    join_lookup,
)
from epilake.operators.reshape import filter_not_null, union_all
from epilake.session import ship_package


def find_unmatched_keys(
    cases: DataFrame, hospital: DataFrame, testing: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return each feed's unmatched country keys, including null, with row and source counts."""

    def select_unmatched(
        dataset: str, raw: DataFrame, key_col: str, lookup_col: str, source_col: str
    ) -> DataFrame:
        unmatched_df = join_lookup(
            raw, key_col, select_country_keys(countries, lookup_col), "left_anti"
        )
        output_cols = alias_columns(
            dataset=lit(dataset), country_key=key_col, source=source_col
        )
        return unmatched_df.select(*output_cols, "landed_at")

    return (
        union_all(
            select_unmatched(
                "raw_cases_deaths", cases, "country_code", ALPHA3_COL, "source"
            ),
            select_unmatched(
                "raw_hospital", hospital, "country", COUNTRY_NAME_COL, "source"
            ),
            select_unmatched(
                "raw_testing",
                testing,
                "country_code",
                ALPHA2_COL,
                "testing_data_source",
            ),
        )
        .groupBy("dataset", "country_key")
        .agg(
            count("*").alias("row_count"),
            count_distinct("source").alias("sources"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def suggest_names(
    raw: DataFrame, countries: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest lookup name within ``max_distance`` for each unmatched country name.

    Matching uses Levenshtein distance, ignoring case, accents and surrounding spaces. Each edit
    changes the length by at most one, so joining on nearby lengths finds every candidate.
    """
    ship_package(raw.sparkSession)
    name_counts = (
        filter_not_null(raw, "country")
        .groupBy("country")
        .agg(count("*").alias("row_count"))
    )
    unmatched_df = (
        join_lookup(
            name_counts,
            "country",
            select_country_keys(countries, COUNTRY_NAME_COL),
            "left_anti",
        )
        .withColumn("folded", _folded("country"))
        .withColumn("length", F.length("folded"))
    )
    length = F.length("known")
    name_lookup = (
        filter_not_null(countries, COUNTRY_NAME_COL)
        .select(
            *alias_columns(suggestion=COUNTRY_NAME_COL, known=_folded(COUNTRY_NAME_COL))
        )
        .withColumn(
            "key", explode(sequence(length - max_distance, length + max_distance))
        )
    )
    candidate = when(col("distance") <= max_distance, struct("distance", "suggestion"))
    return (
        join_lookup(unmatched_df, "length", name_lookup, "left")
        .withColumn("distance", levenshtein("folded", "known"))
        .groupBy("country", "row_count")
        .agg(F.min(candidate).alias("best"))
        .select("country", "row_count", "best.suggestion", "best.distance")
    )


def _folded(name: str) -> Column:
    """Normalize each distinct name in a pandas UDF, since Spark has no Unicode normalization."""

    @pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.map(_normalize_name, na_action="ignore")

    return normalize_names(name)


def _normalize_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name)
    base_chars = (
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )
    return "".join(base_chars).lower().strip(" ")
