"""Global row numbering without a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from epilake.sources.scratch import materialize

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_ROW_INDEX_BITS = 33


def with_global_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a zero-based row number in the given order. Ties get consecutive numbers.

    Rows are range-partitioned, sorted in parallel and materialized to fix the sampled partition
    bounds. Sampling scans ``df`` an extra time, so materialize it first if it is expensive.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized_df = materialize(
        sorted_df.withColumn("position", monotonically_increasing_id()), "sorted"
    )
    materialized_df = materialized_df.withColumn(
        "range", shiftright("position", _ROW_INDEX_BITS)
    )
    row_index = col("position").bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    with_offsets_df = with_range_offsets(materialized_df, lit(1))
    return with_offsets_df.withColumn("position", col("range_start") + row_index).drop(
        "range", "range_start"
    )


def with_range_offsets(df: DataFrame, size: Column) -> DataFrame:
    """Add ``range_start``: the total ``size`` of all rows with a smaller ``range``.

    A range is a shuffle partition, so the window and the broadcast hold one row per partition.
    """
    totals_df = df.groupBy("range").agg(F.sum(size).alias("total"))
    range_start = F.sum("total").over(Window.orderBy("range")) - col("total")
    return df.join(
        broadcast(totals_df.select("range", range_start.alias("range_start"))), "range"
    )
