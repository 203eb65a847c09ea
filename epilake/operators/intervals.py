"""Point-in-interval range joins, implemented as equi-joins on time buckets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    when,
    xxhash64,
)

from epilake.functions.columns import alias_columns
from epilake.functions.dates import MICROS_PER_SECOND, to_micros
from epilake.functions.measures import floor_divide
from epilake.operators.joins import skew_join
from epilake.operators.partitioning import sort_for_shuffle_compression

_BUCKET_MICROS = 7 * 24 * 3600 * MICROS_PER_SECOND


def mark_covered(
    df: DataFrame, time_col: str, intervals: DataFrame, key: str
) -> DataFrame:
    """Add ``covered``: whether an interval with the row's key has ``start <= time_col < end``.

    Intervals are split into weekly buckets and merged where they overlap or are adjacent. Each row
    is compared only with the few segments in its bucket and matches at most one, so the join never
    duplicates rows. The segment count grows with the input, so both sides are shuffled; ``df`` is
    sorted first to improve shuffle compression.
    """
    time_micros = to_micros(time_col)
    bucketed_df = sort_for_shuffle_compression(df, xxhash64(key), time_col)
    bucketed_df = bucketed_df.withColumn(
        "bucket", floor_divide(time_micros, _BUCKET_MICROS)
    )
    in_interval = (time_micros >= col("start")) & (time_micros < col("end"))
    segments = _split_and_merge_intervals(intervals, key).hint("merge")
    joined_df = skew_join(bucketed_df, segments, [key, "bucket"], "left", in_interval)
    return joined_df.select(*df.columns, col("start").isNotNull().alias("covered"))


def _split_and_merge_intervals(intervals: DataFrame, key: str) -> DataFrame:
    start = col("start")
    end = col("end")
    bucket = col("bucket")
    buckets = sequence(
        floor_divide(start, _BUCKET_MICROS), floor_divide(end - 1, _BUCKET_MICROS)
    )
    segments = (
        intervals.select(
            key, *alias_columns(start=to_micros(start), end=to_micros(end))
        )
        .filter(start < end)
        .withColumn("bucket", explode(buckets))
        .groupBy(key, "bucket", greatest(start, bucket * _BUCKET_MICROS).alias("start"))
        .agg(F.max(end).alias("end"))
    )
    bucket_window = Window.partitionBy(key, "bucket").orderBy(start)
    prev_max_end = F.max(end).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.withColumn(
            "opening", when(coalesce(start > prev_max_end, lit(True)), start)
        )
        .withColumn("opening", F.max("opening").over(bucket_window))
        .groupBy(key, "bucket", col("opening").alias("start"))
        .agg(F.max(end).alias("end"))
    )
