"""Reliability metrics for each source in the cases feed, used to prioritize follow-up."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    datediff,
    when,
)

from epilake.functions.columns import alias_columns
from epilake.functions.dates import day_of_month_bitmask, to_utc_date, start_of_month
from epilake.functions.measures import or_zero, ratio
from epilake.operators.feeds import CASE_SOURCE_KEYS, CASES, DEATHS, parse_cases


def score_sources(raw: DataFrame, max_delay_days: int = 1) -> DataFrame:
    """Count invalid, correction and late rows and reported days per country code and source.

    ``completeness`` is the fraction of days from the first to the last date with a valid row.
    Each month's reported days are encoded as a bitmask, giving an exact distinct count without
    shuffling one row per day.
    """
    is_valid = col("indicator").isin(CASES, DEATHS) & col("amount").isNotNull()
    day = col("day")
    count_aggs = {
        "row_count": count("*"),
        "unusable_rows": count_if(day.isNull()),
        "corrections": count_if(day.isNotNull() & (col("amount") < 0)),
        "late_rows": count_if(datediff(to_utc_date("landed_at"), day) > max_delay_days),
    }
    coverage_aggs = alias_columns(
        first_date=F.min(day),
        last_date=F.max(day),
        days=bit_or(day_of_month_bitmask(day)),
    )
    monthly_stats = (
        parse_cases(raw)
        .withColumn("day", when(is_valid, col("reported_date")))
        .groupBy(*CASE_SOURCE_KEYS, start_of_month(day))
        .agg(*alias_columns(**count_aggs), *coverage_aggs)
    )
    source_stats = monthly_stats.groupBy(*CASE_SOURCE_KEYS).agg(
        *[F.sum(name).alias(name) for name in count_aggs],
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        or_zero(F.sum(bit_count("days"))).alias("reported_days"),
    )
    expected_days = datediff("last_date", "first_date") + 1
    return source_stats.withColumn(
        "completeness", ratio("reported_days", expected_days)
    )
