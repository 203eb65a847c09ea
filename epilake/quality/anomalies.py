"""Detect reporting gaps and implausible spikes for each source in the cases feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    get,
    lead,
    lit,
    shiftright,
    size,
    sort_array,
)

from epilake.operators.feeds import (
    CASE_SERIES_KEYS,
    CASE_SOURCE_KEYS,
    case_counts,
    aggregate_daily_source_cases,
)
from epilake.operators.reshape import filter_not_null, with_columns_evaluated_once
from epilake.operators.series import daily_window, sum_into_series


def find_reporting_gaps(raw: DataFrame) -> DataFrame:
    """Find missing date ranges between consecutive reports for each source and indicator."""
    reports = case_counts(filter_not_null(raw, *CASE_SOURCE_KEYS)).withColumn(
        "rows", lit(1)
    )
    return (
        sum_into_series(reports, CASE_SERIES_KEYS, "rows")
        .withColumn(
            "next_date", lead("reported_date").over(daily_window(CASE_SERIES_KEYS))
        )
        .select(
            *CASE_SERIES_KEYS,
            date_add("reported_date", 1).alias("gap_start"),
            date_sub("next_date", 1).alias("gap_end"),
            (datediff("next_date", "reported_date") - 1).alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )


def case_spikes(
    raw: DataFrame,
    lookback_days: int = 14,
    min_baseline_days: int = 7,
    min_cases: int = 20,
    factor: float = 4,
) -> DataFrame:
    """Find days on which a source's case count exceeds ``factor`` times its trailing median.

    Days without a report are excluded from the baseline. Unlike the mean, the median is robust
    to earlier spikes.
    """
    lookback_window = daily_window(CASE_SOURCE_KEYS).rangeBetween(-lookback_days, -1)
    candidates = (
        aggregate_daily_source_cases(raw)
        .withColumn("baseline", collect_list("cases").over(lookback_window))
        .withColumn("baseline_days", size("baseline"))
        .filter(
            (col("cases") >= min_cases) & (col("baseline_days") >= min_baseline_days)
        )
    )
    median_low = get("baseline", shiftright(col("baseline_days") - 1, 1))
    median_high = get("baseline", shiftright("baseline_days", 1))
    return (
        with_columns_evaluated_once(candidates, baseline=sort_array("baseline"))
        .withColumn("baseline_median", median_low / 2 + median_high / 2)
        .filter(col("cases") > col("baseline_median") * factor)
        .drop("baseline")
    )
