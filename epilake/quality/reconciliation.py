"""Reconcile every raw row, since the jobs drop invalid data or set it to null."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, try_divide, when

from epilake import schemas
from epilake.concurrency import run_in_parallel
from epilake.functions.measures import or_zero
from epilake.functions.parsing import to_date, to_integer, to_plain_decimal
from epilake.operators.feeds import CASES, DEATHS, HOSPITAL, ICU
from epilake.operators.joins import skew_join
from epilake.operators.lookups import (
    ALPHA2_COL,
    ALPHA3_COL,
    COUNTRY_NAME_COL,
    select_country_keys,
    join_lookup,
    add_week_labels,
)
from epilake.operators.reshape import union_all, with_columns_evaluated_once
from epilake.sources.scratch import store

CLEAN = "clean"


def reconcile(
    cases: DataFrame,
    hospital: DataFrame,
    testing: DataFrame,
    calendar: DataFrame,
    countries: DataFrame,
    quarantine_folder: str,
) -> DataFrame:
    """Count each feed's clean rows, and its invalid rows by failure reason.

    Invalid rows are written to a quarantine folder per feed, with their ``outcome`` and the
    number of identical rows they represent (``copies``).
    """
    invalid_dfs = {
        "raw_cases_deaths": find_invalid_case_rows(cases, countries),
        "raw_hospital": find_invalid_hospital_rows(hospital, countries),
        "raw_testing": find_invalid_testing_rows(testing, calendar, countries),
    }
    write_tasks = [
        partial(store, df, f"{quarantine_folder}/{name}")
        for name, df in invalid_dfs.items()
    ]
    quarantine_dfs = run_in_parallel(cases.sparkSession, write_tasks)
    outcome_counts = union_all(
        *map(_count_outcomes, invalid_dfs, (cases, hospital, testing), quarantine_dfs)
    )

    total_count = F.max("table_rows").over(Window.partitionBy("dataset"))
    invalid_count = or_zero(F.sum("faulty_rows").over(Window.partitionBy("dataset")))
    row_count = coalesce("faulty_rows", total_count - invalid_count)
    return outcome_counts.select(
        "dataset",
        "outcome",
        row_count.alias("row_count"),
        try_divide(row_count, total_count).alias("share"),
    ).filter(col("row_count") > 0)


def find_invalid_case_rows(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Return invalid rows from the cases feed, each with its first failure reason."""
    flagged_df = _flag_lookup_matches(
        raw, "country_code", select_country_keys(countries, ALPHA3_COL), "country_found"
    )
    return _find_invalid_daily_rows(
        flagged_df, (CASES, DEATHS), to_integer("daily_count")
    )


def find_invalid_hospital_rows(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Return invalid rows from the hospital feed, each with its first failure reason."""
    flagged_df = _flag_lookup_matches(
        raw,
        "country",
        select_country_keys(countries, COUNTRY_NAME_COL),
        "country_found",
    )
    return _find_invalid_daily_rows(
        flagged_df, (HOSPITAL, ICU), to_plain_decimal("value")
    )


def find_invalid_testing_rows(
    raw: DataFrame, calendar: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return invalid rows from the testing feed, including duplicates after the first ingested."""
    content = struct(*schemas.RAW_TESTING.names).alias("content")
    ingest_counts = raw.groupBy(content, "landed_at").agg(count("*").alias("copies"))
    first_seen_df = ingest_counts.groupBy("content").agg(
        F.min("landed_at").alias("first_landed_at")
    )
    df = skew_join(ingest_counts, first_seen_df, ["content"]).select("content.*", "*")
    df = _flag_lookup_matches(
        df, "country_code", select_country_keys(countries, ALPHA2_COL), "country_found"
    )
    df = _flag_lookup_matches(df, "year_week", add_week_labels(calendar), "week_found")
    outcome = (
        when(col("country_found").isNull(), "unknown_country")
        .when(col("week_found").isNull(), "unknown_week")
        .otherwise("repeat")
    )
    includes_original = (outcome == "repeat") & (
        col("landed_at") == col("first_landed_at")
    )
    invalid_count = col("copies") - includes_original.cast("bigint")
    invalid_df = df.select(
        *raw.columns, outcome.alias("outcome"), invalid_count.alias("copies")
    )
    return invalid_df.filter(col("copies") > 0)


def _flag_lookup_matches(
    df: DataFrame, key_col: str, lookup: DataFrame, flag_col: str
) -> DataFrame:
    lookup_keys = lookup.select("key").distinct().withColumn(flag_col, lit(True))
    return join_lookup(df, key_col, lookup_keys, "left")


def _find_invalid_daily_rows(
    flagged_df: DataFrame, indicators: tuple[str, str], parsed_value: Column
) -> DataFrame:
    outcome = (
        when(~col("indicator").isin(*indicators).eqNullSafe(True), "other_indicator")
        .when(col("country_found").isNull(), "unknown_country")
        .when(to_date("date").isNull(), "bad_date")
        .when(parsed_value.isNull(), "bad_number")
    )
    return (
        with_columns_evaluated_once(flagged_df, outcome=outcome)
        .filter(col("outcome").isNotNull())
        .drop("country_found")
        .withColumn("copies", lit(1).cast("bigint"))
    )


def _count_outcomes(dataset: str, raw: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return ``faulty_rows`` per failure reason, plus a clean row with the total ``table_rows``."""
    invalid_counts = quarantine.groupBy("outcome").agg(
        F.sum("copies").alias("faulty_rows")
    )
    total_df = raw.agg(lit(CLEAN).alias("outcome"), count("*").alias("table_rows"))
    return union_all(invalid_counts, total_df).withColumn("dataset", lit(dataset))
