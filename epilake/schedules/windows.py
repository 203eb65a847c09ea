"""Due windows, run outcomes, readiness and backfill ranges for tumbling window triggers.

A trigger's due windows start at ``start_time`` and every ``window_seconds`` after it, and end by
``due_until``. Times are in microseconds, so alignment checks use exact integer arithmetic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_add,
    try_multiply,
    when,
)

from epilake.functions.columns import alias_columns
from epilake.functions.dates import MICROS_PER_SECOND, from_micros, to_micros
from epilake.functions.measures import floor_divide, or_zero, sum_where
from epilake.operators.joins import skew_join
from epilake.operators.reshape import max_per_key, filter_not_null, union_all
from epilake.session import get_shuffle_partitions

SUCCEEDED = "succeeded"
RUNNING = "running"
UNSUCCESSFUL = ("failed", "cancelled")

# Triggers with a large number of windows are processed in blocks of this size.
_WINDOWS_PER_BLOCK = 10_000


def schedules(triggers: DataFrame) -> DataFrame:
    """Return each trigger's ``offset`` and ``schedule`` (first start, window length, due count)."""
    first_start = to_micros("start_time")
    length = when(col("window_seconds") > 0, _seconds_to_micros(col("window_seconds")))
    due_count = greatest(
        floor_divide(to_micros("due_until") - first_start, length), lit(0)
    )
    return triggers.select(
        "trigger_id",
        "parent_trigger_id",
        _seconds_to_micros(or_zero("offset_seconds")).alias("offset"),
        struct(*alias_columns(first=first_start, length=length, due=due_count)).alias(
            "schedule"
        ),
    )


def window_index(schedule: Column, start: Column) -> Column:
    """Return the zero-based index of the due window starting exactly at ``start``, or null."""
    elapsed = start - schedule["first"]
    index = floor_divide(elapsed, schedule["length"])
    is_aligned = elapsed % schedule["length"] == 0
    return when(is_aligned & index.between(0, schedule["due"] - 1), index)


def window_start(schedule: Column, index: Column) -> Column:
    """Return the start time of the window at ``index``."""
    return schedule["first"] + index * schedule["length"]


def expand_dependent_windows(scheduled: DataFrame) -> DataFrame:
    """Explode dependent triggers into one row per due window, with ``start`` and ``parent_start``."""
    last_index = col("schedule.due") - 1
    block = col("block")
    block_starts = sequence(lit(0), last_index, lit(_WINDOWS_PER_BLOCK))
    indexes = sequence(block, least(block + _WINDOWS_PER_BLOCK - 1, last_index))
    return (
        filter_not_null(scheduled, "parent_trigger_id")
        .filter(last_index >= 0)
        .withColumn("block", explode(block_starts))
        .repartition(
            get_shuffle_partitions(scheduled.sparkSession), "trigger_id", "block"
        )
        .withColumn("index", explode(indexes))
        .withColumn("start", window_start(col("schedule"), col("index")))
        .withColumn("parent_start", try_add("start", "offset"))
        .drop("block", "index")
    )


def with_parent_schedule(scheduled: DataFrame) -> DataFrame:
    """Return dependent triggers with their ``parent_schedule`` (null if the parent was deleted)."""
    parents = scheduled.select(
        *alias_columns(parent_trigger_id="trigger_id", parent_schedule="schedule")
    )
    return filter_not_null(scheduled, "parent_trigger_id").join(
        parents, "parent_trigger_id", "left"
    )


def outcomes(runs: DataFrame) -> DataFrame:
    """Return the latest run ``status`` and number of ``attempts`` per trigger and window ``start``."""
    return max_per_key(
        runs.withColumn("start", to_micros("window_start")),
        ["trigger_id", "start"],
        ["started_at", "run_id", "status"],
        attempts=count("*"),
    ).drop("started_at", "run_id")


def ready_windows(triggers: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the readiness ``state`` of each due window of a dependent trigger.

    ``orphaned``    the parent trigger no longer exists
    ``misaligned``  no due parent window starts at ``parent_window_start``
    ``waiting``     the parent window has not run yet
    ``ready``       the parent window's latest run succeeded
    ``blocked``     the parent window's latest run has not succeeded
    """
    parent_outcomes = outcomes(runs).select(
        *alias_columns(parent_trigger_id="trigger_id", parent_start="start"), "status"
    )
    parent_schedule = col("parent_schedule")
    state = (
        when(parent_schedule.isNull(), "orphaned")
        .when(window_index(parent_schedule, col("parent_start")).isNull(), "misaligned")
        .when(col("status").isNull(), "waiting")
        .when(col("status") == SUCCEEDED, "ready")
        .otherwise("blocked")
    )
    windows = expand_dependent_windows(with_parent_schedule(schedules(triggers)))
    join_keys = ["parent_trigger_id", "parent_start"]
    return skew_join(windows, parent_outcomes, join_keys, "left").select(
        "trigger_id",
        from_micros("start").alias("window_start"),
        "parent_trigger_id",
        from_micros("parent_start").alias("parent_window_start"),
        state.alias("state"),
    )


def find_backfill_ranges(triggers: DataFrame, runs: DataFrame) -> DataFrame:
    """Find contiguous ranges of due windows that have not succeeded and are not running.

    Each range is the gap between two closed (succeeded or running) windows. Windows without a run
    are never enumerated, so the cost scales with the run history rather than the schedule length.
    """
    schedule = col("schedule")
    window_count = col("until") - col("since")
    gaps = _merge_gaps_across_blocks(
        _find_gaps_in_blocks(_marks(schedules(triggers), runs))
    )
    return gaps.filter(window_count > 0).select(
        "trigger_id",
        from_micros(window_start(schedule, col("since"))).alias("range_start"),
        from_micros(window_start(schedule, col("until"))).alias("range_end"),
        window_count.alias("windows"),
        (window_count - col("tried")).alias("never_run"),
        "attempts",
    )


def _marks(scheduled: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the ``index`` and ``closed`` flag of each due window that has a run.

    Closed sentinel rows are added just before the first due window and just after the last.
    """
    schedule = col("schedule")
    state_columns = {
        "index": window_index(schedule, col("start")),
        "closed": col("status").isin(SUCCEEDED, RUNNING),
    }
    attempted = outcomes(runs).join(scheduled, "trigger_id").withColumns(state_columns)
    sentinels = scheduled.withColumn("index", explode(array(lit(-1), schedule["due"])))
    return union_all(
        filter_not_null(attempted, "index"), sentinels.withColumn("closed", lit(True))
    )


def _find_gaps_in_blocks(window_states: DataFrame) -> DataFrame:
    """Find the ranges ``[since, until)`` of open windows within each block.

    A bound is null if it lies in another block. For those gaps, and the gap ending at a block's
    last closed window, ``block`` is set to null so that they can be merged across blocks.
    """
    index, is_open = col("index"), ~col("closed")
    last_closed = F.max(when(col("closed"), index))
    block_window = Window.partitionBy("trigger_id", "block").orderBy(index)
    preceding_frame = block_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_interior = col("since").isNotNull() & (col("until") < col("block_end"))
    return (
        window_states.withColumn("block", floor_divide(index, _WINDOWS_PER_BLOCK))
        .withColumns(
            {
                "since": last_closed.over(preceding_frame) + 1,
                "block_end": last_closed.over(full_frame),
            }
        )
        .groupBy("trigger_id", "schedule", "block", "block_end", "since")
        .agg(
            last_closed.alias("until"),
            F.max(index).alias("index"),
            count_if(is_open).alias("tried"),
            or_zero(sum_where(is_open, "attempts")).alias("attempts"),
        )
        .withColumn("block", when(is_interior, col("block")))
        .filter(col("block").isNull() | (col("since") < col("until")))
    )


def _merge_gaps_across_blocks(gaps: DataFrame) -> DataFrame:
    """Merge gaps that span blocks. Each block sends at most three rows to the merging task."""
    gap_window = Window.partitionBy("trigger_id", "block").orderBy("index")
    previous_closed = F.max("until").over(
        gap_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        gaps.withColumn("since", coalesce("since", previous_closed + 1))
        .groupBy("trigger_id", "schedule", "block", "since")
        .agg(
            *alias_columns(
                until=F.max("until"), tried=F.sum("tried"), attempts=F.sum("attempts")
            )
        )
    )


def _seconds_to_micros(seconds: Column) -> Column:
    return try_multiply(seconds, lit(MICROS_PER_SECOND))
