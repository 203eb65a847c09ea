"""Approximate metrics from mergeable sketches, for views that do not need exact results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from epilake.functions.dates import start_of_month
from epilake.functions.parsing import to_plain_decimal
from epilake.operators.feeds import CASE_SOURCE_KEYS, HOSPITAL, ICU, filter_valid_dates
from epilake.operators.reshape import filter_not_null, with_columns_evaluated_once

# A sketch of 2^13 registers takes 4 kB and has a standard error of about 1.1 percent.
_SKETCH_SIZE_LOG2 = 13

# The relative rank error of an approximate percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_source_sketches(raw: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of reporting sources per country and month.

    Spark sorts the input of a sketch aggregate, so rows are pre-aggregated to one per source.
    """
    month_start = start_of_month("reported_date").alias("month_start")
    return (
        filter_valid_dates(filter_not_null(raw, *CASE_SOURCE_KEYS))
        .groupBy("country_code", month_start, xxhash64("source").alias("source_hash"))
        .count()
        .groupBy("country_code", "month_start")
        .agg(
            F.sum("count").alias("row_count"),
            hll_sketch_agg("source_hash", _SKETCH_SIZE_LOG2).alias("sketch"),
        )
    )


def estimate_active_sources(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sources per country and month. Null keys mark global or all-time totals."""
    return sketches.cube("country_code", "month_start").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("sources"),
    )


def estimate_occupancy_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate occupancy percentiles per indicator and month. A null month marks the all-time row."""
    daily_reports = filter_valid_dates(raw.filter(col("indicator").isin(HOSPITAL, ICU)))
    occupancy = filter_not_null(
        with_columns_evaluated_once(daily_reports, level=to_plain_decimal("value")),
        "level",
    )
    group_keys = ["indicator", "month_start"]
    return (
        occupancy.withColumn("month_start", start_of_month("reported_date"))
        .groupingSets([group_keys, ["indicator"]], *group_keys)
        .agg(
            count("*").alias("row_count"),
            F.min("level").alias("smallest"),
            percentile_approx("level", list(_QUANTILES.values()), _RANK_ACCURACY).alias(
                "bands"
            ),
            F.max("level").alias("largest"),
        )
        .select(
            *group_keys,
            "row_count",
            "smallest",
            *[col("bands")[index].alias(name) for index, name in enumerate(_QUANTILES)],
            "largest",
        )
    )
