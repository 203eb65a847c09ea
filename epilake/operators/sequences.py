"""Skew-resistant lag, lead and row numbering for groups that may be too large for one task.

A standard window sends all rows of a key to one task. That works for one row per day, but not for
event logs, where a hot key can hold a third of all rows. Here the sorted rows are split into
blocks: windows run within each block, and a second window over the boundary rows links the blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    last,
    lead,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from epilake.functions.columns import alias_columns
from epilake.functions.measures import floor_divide, or_zero
from epilake.operators.joins import materialize_for_join
from epilake.sources.scratch import materialize

BLOCK_ROWS = 1024


def with_adjacent_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str] = (),
    only_changes: bool = False,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, and its ``previous`` and ``next`` rows.

    Adjacent rows are structs of the ``order`` and ``values`` columns, null at either end of the
    group. With ``only_changes``, consecutive duplicates of ``values`` are removed first. ``order``
    must be unique within a key. Keys and values are compared with null-safe equality.
    """
    # Struct comparison treats null fields as equal.
    key = struct(*keys)
    item = struct(*order, *values)
    state = struct(*keys, *values) if only_changes else struct(*keys, *order)
    blocks = _assign_blocks(rows, keys, order)
    if only_changes:
        is_change = ~_over_block_window(lag(state)).eqNullSafe(state)
        blocks = (
            blocks.withColumn("is_change", is_change)
            .filter("is_change")
            .drop("is_change")
        )
    positioned_df = materialize(_add_block_positions(blocks, key, item), "blocks")

    block_links = materialize_for_join(
        _link_block_boundaries(positioned_df, key, item, state), "links"
    )
    join_condition = (col("block") == col("linked")) & (key == col("linked_key"))
    local_position = col("position") - or_zero("repeats")
    result_cols = alias_columns(
        position=or_zero("rows_before") + local_position,
        previous=when(local_position == 1, col("before_block")).otherwise(
            col("previous")
        ),
        next=coalesce("next", "after_block"),
    )
    joined_df = positioned_df.join(block_links, join_condition, "left")
    return joined_df.filter(local_position > 0).select(*rows.columns, *result_cols)


def _assign_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add an increasing row ID (``place``) and a ``block`` ID for up to ``BLOCK_ROWS`` rows each.

    Rows are sorted into range partitions of roughly equal size, which splits hot keys. The result
    must be evaluated only once, because range boundaries are sampled and are not deterministic.
    """
    # Equal keys only need to be contiguous, and a leading hash sorts faster than strings.
    hashed_df = rows.withColumn("place", xxhash64(*keys))
    sort_cols = ["place", *keys, *order]
    sorted_df = hashed_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    numbered_df = sorted_df.withColumn("place", monotonically_increasing_id())
    return numbered_df.withColumn("block", floor_divide("place", BLOCK_ROWS))


def _over_block_window(window_function: Column) -> Column:
    return window_function.over(Window.partitionBy("block").orderBy("place"))


def _add_block_positions(blocks: DataFrame, key: Column, item: Column) -> DataFrame:
    """Add block-local positions and adjacent rows, and flag each block's first and last row."""
    prev_key = _over_block_window(lag(key))
    next_key = _over_block_window(lead(key))
    local_cols = {
        "number": _over_block_window(row_number()),
        "previous": when(prev_key == key, _over_block_window(lag(item))),
        "next": when(next_key == key, _over_block_window(lead(item))),
        "is_head": prev_key.isNull(),
        "is_tail": next_key.isNull(),
    }
    group_start = _over_block_window(
        F.max(when(col("previous").isNull(), col("number")))
    )
    positioned_df = blocks.withColumns(local_cols).withColumn(
        "position", col("number") - group_start + 1
    )
    return positioned_df.drop("place", "number")


def _link_block_boundaries(
    positioned_df: DataFrame, key: Column, item: Column, state: Column
) -> DataFrame:
    """Compute the row offset and cross-block adjacent rows for each block's first and last key.

    ``repeats`` is 1 if the block's first row duplicates the previous block's final ``state``.
    """
    boundary_row = struct("position", "next", *alias_columns(item=item, state=state))
    aggregations = {
        boundary: F.max(when(col(f"is_{boundary}"), boundary_row))
        for boundary in ("head", "tail")
    }
    grouped_boundaries = positioned_df.filter("is_head OR is_tail").groupBy(
        *alias_columns(linked_key=key, linked="block")
    )
    key_window = Window.partitionBy("linked_key").orderBy("linked")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(desc("linked"))
    is_duplicate = lag("tail.state").over(key_window) == col("head.state")
    segments = grouped_boundaries.agg(*alias_columns(**aggregations)).withColumn(
        "repeats", or_zero(is_duplicate.cast("int"))
    )

    row_count = col("tail.position") - col("repeats")
    first_item = when(col("repeats") == 0, col("head.item")).otherwise(col("head.next"))
    link_cols = alias_columns(
        before_block=last(when(row_count > 0, col("tail.item")), ignorenulls=True).over(
            preceding_window
        ),
        after_block=last(first_item, ignorenulls=True).over(following_window),
        rows_before=F.sum(row_count).over(preceding_window),
    )
    return segments.select("linked", "linked_key", "repeats", *link_cols)
