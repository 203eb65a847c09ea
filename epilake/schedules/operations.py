"""Operational reports for schedules: reliability, concurrency and misaligned offsets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_add,
    try_subtract,
    when,
)

from epilake.functions.columns import alias_columns
from epilake.functions.dates import MICROS_PER_SECOND, to_micros
from epilake.functions.measures import floor_divide
from epilake.schedules.windows import SUCCEEDED, schedules, with_parent_schedule

_SECONDS_PER_DAY = 86_400


def suggest_offset_repairs(triggers: DataFrame) -> DataFrame:
    """Suggest offsets for triggers whose first window is misaligned with the parent's schedule.

    Such a trigger never fires, because it depends on a time between two parent window starts. The
    suggested offset rounds that time down to the start of the parent window containing it.
    ``aligns_all_windows`` is true if the trigger's window length is a multiple of the parent's.
    """
    dependency_time = try_add("schedule.first", "offset")
    drift = pmod(
        try_subtract(dependency_time, "parent_schedule.first"), "parent_schedule.length"
    )
    repair_columns = alias_columns(
        due_windows="schedule.due",
        offset_seconds=floor_divide("offset", MICROS_PER_SECOND),
        suggested_offset_seconds=(col("offset") - col("drift")) / MICROS_PER_SECOND,
        aligns_all_windows=col("schedule.length") % col("parent_schedule.length") == 0,
    )
    return (
        with_parent_schedule(schedules(triggers))
        .withColumn("drift", drift)
        .filter((col("drift") > 0) & (col("schedule.due") > 0))
        .select("trigger_id", "parent_trigger_id", *repair_columns)
    )


def compute_trigger_reliability(runs: DataFrame) -> DataFrame:
    """Count each trigger's attempted windows that succeeded on the first try, on retry, or never.

    ``mean_hours_to_data`` and ``max_hours_to_data`` measure data latency for consumers: the time
    from the end of a window to the end of its first successful run.
    """
    is_success = col("status") == SUCCEEDED
    window_stats = runs.groupBy("trigger_id", "window_start").agg(
        count("*").alias("attempts"),
        F.min("started_at").alias("first_try"),
        F.min(when(is_success, col("started_at"))).alias("first_success"),
        F.min(when(is_success, to_micros("ended_at") - to_micros("window_end"))).alias(
            "wait"
        ),
    )
    latency_hours = col("wait") / (3600 * MICROS_PER_SECOND)
    return window_stats.groupBy("trigger_id").agg(
        count("*").alias("windows_tried"),
        F.sum("attempts").alias("attempts"),
        count_if(col("first_success") == col("first_try")).alias("succeeded_at_once"),
        count_if(col("first_success") > col("first_try")).alias("succeeded_on_retry"),
        count_if(col("first_success").isNull()).alias("never_succeeded"),
        avg(latency_hours).alias("mean_hours_to_data"),
        F.max(latency_hours).alias("max_hours_to_data"),
    )


def compute_run_concurrency(runs: DataFrame) -> DataFrame:
    """Compute peak concurrency, at one-second resolution, and total run seconds per UTC day.

    Only finished runs are included. Runs are split at midnight and their start and end events are
    aggregated per second, so each day's sweep has at most one row per second regardless of the
    number of runs.
    """
    start = col("start")
    stop = col("stop")
    day = col("day")
    run_bounds = alias_columns(
        start=floor_divide(to_micros("started_at"), MICROS_PER_SECOND),
        stop=floor_divide(to_micros("ended_at") - 1, MICROS_PER_SECOND) + 1,
    )
    days = sequence(
        *[floor_divide(second, _SECONDS_PER_DAY) for second in (start, stop - 1)]
    )
    midnight = day * _SECONDS_PER_DAY
    clipped_start = greatest(start - midnight, lit(0))
    clipped_stop = least(stop - midnight, lit(_SECONDS_PER_DAY))
    events = array(
        struct(*alias_columns(second=clipped_start, step=lit(1))),
        struct(*alias_columns(second=clipped_stop, step=lit(-1))),
    )
    deltas = (
        runs.filter(col("ended_at") > col("started_at"))
        .select(*run_bounds)
        .withColumn("day", explode(days))
        .select(date_from_unix_date(day.cast("int")).alias("run_date"), inline(events))
        .groupBy("run_date", "second")
        .agg(F.sum("step").alias("step"), count_if(col("step") > 0).alias("starts"))
    )
    sweep_window = Window.partitionBy("run_date").orderBy("second")
    return (
        deltas.withColumn("running", F.sum("step").over(sweep_window))
        .groupBy("run_date")
        .agg(
            F.sum("starts").alias("runs"),
            F.max("running").alias("peak_runs"),
            F.sum(-col("step") * col("second")).alias("run_seconds"),
        )
    )
