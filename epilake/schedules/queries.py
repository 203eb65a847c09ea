"""Entry points that run the schedule queries against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from epilake.schedules import dependencies, operations, windows
from epilake.schedules.gated_load import GatedCases
from epilake.sources.lake import Lake
from epilake.sources.scratch import resolve_output_folder
from epilake.sources.tables import Tables


def ready_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which dependent windows are ready to run and why the others are not."""
    tables = Tables(spark, tables_dir)
    return windows.ready_windows(tables.triggers, tables.runs)


def window_backfill_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ranges of due windows to backfill for each trigger."""
    tables = Tables(spark, tables_dir)
    return windows.find_backfill_ranges(tables.triggers, tables.runs)


def trigger_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each trigger's root ingest trigger, dependency depth and total offset."""
    return dependencies.resolve_trigger_lineage(Tables(spark, tables_dir).triggers)


def failed_window_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the downstream windows that depend on each failed window."""
    tables = Tables(spark, tables_dir)
    return dependencies.compute_failed_window_impact(tables.triggers, tables.runs)


def trigger_offset_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find triggers that are misaligned with their parent and suggest corrected offsets."""
    return operations.suggest_offset_repairs(Tables(spark, tables_dir).triggers)


def trigger_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report first-try successes, retry successes, unsuccessful windows and latency per trigger."""
    return operations.compute_trigger_reliability(Tables(spark, tables_dir).runs)


def run_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the daily peak concurrency of finished runs, for cluster sizing."""
    return operations.compute_run_concurrency(Tables(spark, tables_dir).runs)


def gated_cases_load(spark: SparkSession, tables_dir: str, keep: str = "") -> DataFrame:
    """Load case rows from successful ingestion windows, hold the rest, and count both.

    Set ``keep`` to a lake path to persist the results, so that later runs process only held rows
    and new files.
    """
    tables = Tables(spark, tables_dir)
    lake = Lake(spark, resolve_output_folder(spark, keep))
    gated_cases = GatedCases(lake, tables.triggers, tables.runs)
    gated_cases.update(tables.stream("raw_cases_deaths"))
    return gated_cases.summary()
