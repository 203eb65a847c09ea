"""Partitioning helpers based on estimated input size."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from epilake.functions.columns import ColumnOrName
from epilake.session import get_shuffle_partitions, get_task_slots, with_small_tasks

# Spark's minimum split size for a scan task, regardless of the uncompressed size.
_SMALLEST_SPLIT_BYTES = 4 << 20
_REPARTITION_TASK_BYTES = 64 << 10

# On-disk input size that one task can comfortably sort: a few hundred thousand feed rows.
SORTED_TASK_BYTES = 4 << 20

# Optimizer estimates at or above this value mean that the size is unknown.
_UNKNOWN_BYTES = 1 << 50


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's file-based size estimate, which ignores rows added by ``explode``."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def has_full_scan_parallelism(table: DataFrame) -> bool:
    """Return whether the table is large enough for at least one scan task per core."""
    return (
        estimate_size_bytes(table)
        >= get_task_slots(table.sparkSession) * _SMALLEST_SPLIT_BYTES
    )


def partition_for_sorting(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the size of the input files.

    Adaptive query execution sizes partitions by shuffle bytes, so it would assign far too many
    rows to each task when the data is packed or compresses well.
    """
    input_bytes = _estimate_input_bytes(rows)
    spark = rows.sparkSession
    num_partitions = (
        input_bytes // SORTED_TASK_BYTES
        if input_bytes < _UNKNOWN_BYTES
        else get_shuffle_partitions(spark)
    )
    return rows.repartition(max(num_partitions, get_task_slots(spark)), *keys)


def size_tasks_by_input(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a high-cardinality aggregation query to size its tasks by input file size.

    With nearly unique keys, both the partial and final aggregates hold all rows of their task.
    Repartitioning by key first would send every duplicate of a row to one task, so this tunes the
    configuration and leaves the plan unchanged. The settings must apply until the caller runs an
    action, so the result is bound to a copy of the session.
    """

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        session = with_small_tasks(spark, SORTED_TASK_BYTES)
        rows = query(session, *args, **kwargs)
        if (input_bytes := _estimate_input_bytes(rows)) < _UNKNOWN_BYTES:
            num_partitions = max(
                input_bytes // SORTED_TASK_BYTES, get_shuffle_partitions(spark)
            )
            session.conf.set("spark.sql.shuffle.partitions", str(num_partitions))
        return rows

    return wrapper


def sort_for_shuffle_compression(rows: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Sort within partitions so that similar rows are adjacent and compress better in a shuffle.

    Catalyst eliminates a sort followed by a join or aggregate. A one-row generator prevents that.
    """
    return rows.sortWithinPartitions(*order).select(inline(array(struct("*"))))


def repartition_if_small(table: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a small table to parallelize expensive per-row work, such as unpacking files.

    A large table already has enough input splits and is not shuffled.
    """
    num_partitions = min(
        estimate_size_bytes(table) // _REPARTITION_TASK_BYTES,
        get_task_slots(table.sparkSession),
    )
    return (
        table
        if num_partitions < 2 or has_full_scan_parallelism(table)
        else table.repartition(num_partitions, unique_key)
    )


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the sizes of all leaf scans. The output estimate is unreliable, as joins inflate it."""
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(scans.apply(index).stats().sizeInBytes()))
        for index in range(scans.size())
    )
