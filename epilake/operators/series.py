"""Operators for daily time series with at most one row per key and day."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    getbit,
    lead,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)

from epilake.functions.columns import quoted
from epilake.functions.dates import start_of_week
from epilake.functions.measures import or_zero
from epilake.operators.partitioning import partition_for_sorting

_DAYS_PER_ROW = 16


def sum_into_series(df: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Sum the measures by key and ``reported_date``, with all days of a key in one partition.

    Rows are aggregated before repartitioning by key, so even a key with a third of all rows causes
    no skew. This takes two shuffles. To reduce their size, each bucket of consecutive days is
    packed into one row that stores the keys once. Days where all measures are null are dropped.
    The partition count scales with the input to keep downstream window tasks bounded in size.
    """
    day_buckets = partition_for_sorting(
        _sum_into_day_buckets(df, keys, measures), *keys
    )
    sorted_df = day_buckets.sortWithinPartitions(*keys, "first_day")
    daily_df = _explode_slots(sorted_df).select(*keys, *_slot_columns(measures))
    return daily_df.filter(coalesce(*measures).isNotNull())


def pivot_daily_sums(
    df: DataFrame, keys: Sequence[str], on: str, value: str, columns: Mapping[str, str]
) -> DataFrame:
    """Sum ``value`` by key and ``reported_date``, pivoting the labels in ``on`` into columns.

    Every key and date in the input is preserved, including null dates; cells without values are
    null. Each bucket of consecutive days is packed into one row for the single shuffle. Those days
    stay adjacent in the output, which also improves file compression.
    """
    pivot_cols = {
        name: when(col(on) == label, col(value)) for label, name in columns.items()
    }
    slot_bitmask = expr("bit_or(shiftleft(1L, slot))").alias("filled_slots")
    day_buckets = _sum_into_day_buckets(
        df.withColumns(pivot_cols), keys, list(pivot_cols), slot_bitmask
    )
    slots = _explode_slots(day_buckets).filter(getbit("filled_slots", "slot") == 1)
    return slots.select(*keys, *_slot_columns(list(pivot_cols)))


def daily_window(keys: Sequence[str], date_col: str = "reported_date") -> WindowSpec:
    """Return a per-series window whose range frames count calendar days, including missing ones."""
    return Window.partitionBy(*keys).orderBy(unix_date(date_col))


def sum_by_week(daily_df: DataFrame, *keys: str) -> DataFrame:
    """Sum all measure columns by key and Monday-to-Sunday week, identified by ``week_start``."""
    measures = [
        name for name in daily_df.columns if name not in (*keys, "reported_date")
    ]
    week_start = start_of_week("reported_date").alias("week_start")
    return daily_df.groupBy(*keys, week_start).agg(
        *[F.sum(name).alias(name) for name in measures]
    )


def fill_missing_days(
    daily_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Fill gaps between each series' first and last ``reported_date``; missing measures are 0."""
    gap_days = or_zero(
        datediff(lead("reported_date").over(daily_window(keys)), "reported_date") - 1
    )
    is_reported = col("days_later") == 0
    return (
        daily_df.withColumn("gap", gap_days)
        .withColumn("days_later", explode(sequence(lit(0), "gap")))
        .select(
            *keys,
            date_add("reported_date", "days_later").alias("reported_date"),
            *[or_zero(when(is_reported, col(name))).alias(name) for name in measures],
        )
    )


def _sum_into_day_buckets(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Sum each measure into an array with one slot per day, by key and bucket ``first_day``."""

    def build_daily_sums_sql(measure: str) -> str:
        sums = (
            f"sum(if(slot = {slot}, {quoted(measure)}, null))"
            for slot in range(_DAYS_PER_ROW)
        )
        return f"array({', '.join(sums)})"

    return (
        df.withColumn(
            "slot", or_zero(pmod(unix_date("reported_date"), lit(_DAYS_PER_ROW)))
        )
        .groupBy(*keys, date_sub("reported_date", "slot").alias("first_day"))
        .agg(
            *[expr(build_daily_sums_sql(name)).alias(name) for name in measures],
            *aggregations,
        )
    )


def _explode_slots(day_buckets: DataFrame) -> DataFrame:
    return day_buckets.withColumn(
        "slot", explode(sequence(lit(0), lit(_DAYS_PER_ROW - 1)))
    )


def _slot_columns(measures: Sequence[str]) -> list[Column]:
    reported_date = date_add("first_day", "slot").alias("reported_date")
    return [reported_date, *[get(name, "slot").alias(name) for name in measures]]
