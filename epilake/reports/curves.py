"""Correction and smoothing of each source's daily time series for charting."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    desc,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
)

from epilake.operators.feeds import (
    CASE_SERIES_KEYS,
    CASE_SOURCE_KEYS,
    aggregate_daily_source_cases,
    aggregate_daily_source_counts,
)

# Daily cases are capped at the previous smoothed value times the factor, plus the allowance.
_SPIKE_FACTOR = 3
_SPIKE_ALLOWANCE = 10


def absorb_negative_corrections(raw: DataFrame) -> DataFrame:
    """Subtract negative corrections from preceding days so that no daily count is negative.

    The adjusted running total on a date is the minimum running total on or after that date. It is
    non-decreasing and ends at the reported total, so a series keeps its sum unless that is negative.
    """
    series_window = Window.partitionBy(*CASE_SERIES_KEYS)
    ascending_window = series_window.orderBy("reported_date")
    # Sort descending because Spark evaluates an unbounded-following frame in quadratic time.
    descending_window = series_window.orderBy(desc("reported_date"))
    previous_total = col("total") - col("reported_count")
    adjusted_total = greatest("lowest_ahead", lit(0))
    previous_adjusted_total = greatest(least("lowest_ahead", previous_total), lit(0))
    return (
        aggregate_daily_source_counts(raw)
        .withColumnRenamed("amount", "reported_count")
        .withColumn("total", F.sum("reported_count").over(ascending_window))
        .withColumn("lowest_ahead", F.min("total").over(descending_window))
        .withColumn("adjusted_count", adjusted_total - previous_adjusted_total)
        .drop("total", "lowest_ahead")
    )


def compute_smoothed_trend(raw: DataFrame, alpha: float = 0.25) -> DataFrame:
    """Apply exponential smoothing to each source's daily cases, capping backlog spikes.

    The cap depends on the previous smoothed value, which no window function can express. Each
    series has at most one value per day, so it is collected into an array and the recurrence is
    vectorized with NumPy across all series in a batch. This is faster than folding arrays in Spark.
    """

    @arrow_udf("array<double>")
    def smooth(cases: pa.Array) -> pa.Array:
        values = cases.flatten().to_numpy().clip(min=0).astype(float)
        offsets = cases.offsets.to_numpy() - cases.offsets[0].as_py()
        indices = offsets[:-1] + 1
        end_offsets = offsets[1:]
        while (active_mask := indices < end_offsets).any():
            indices = indices[active_mask]
            end_offsets = end_offsets[active_mask]
            capped = np.minimum(
                values[indices], _SPIKE_FACTOR * values[indices - 1] + _SPIKE_ALLOWANCE
            )
            values[indices] = alpha * capped + (1 - alpha) * values[indices - 1]
            indices += 1
        return pa.ListArray.from_arrays(offsets, values)

    sorted_days = sort_array(collect_list(struct("reported_date", "cases"))).alias(
        "days"
    )
    series = (
        aggregate_daily_source_cases(raw).groupBy(*CASE_SOURCE_KEYS).agg(sorted_days)
    )
    smoothed = series.withColumn("smoothed", smooth("days.cases"))
    exploded = smoothed.select(
        *CASE_SOURCE_KEYS, inline(arrays_zip("days", "smoothed"))
    )
    return exploded.select(*CASE_SOURCE_KEYS, "days.*", "smoothed")
