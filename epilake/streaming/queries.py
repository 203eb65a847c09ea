"""Entry points that run the incremental jobs over all available data in a folder of tables.

With ``output_dir``, a job persists its table and checkpoint there and processes only the files
added since its last run. Without it, the job reprocesses everything in a scratch folder.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epilake.sources.lake import Lake
from epilake.sources.scratch import resolve_output_folder
from epilake.sources.tables import FEEDS, Tables
from epilake.streaming.batches import run_available_now, split_into_deliveries
from epilake.streaming.corrections import CorrectedCasesTable
from epilake.streaming.daily_slices import update_daily_slices
from epilake.streaming.freshness import update_source_freshness
from epilake.streaming.landing_windows import update_landing_windows
from epilake.streaming.occupancy import (
    update_cases_with_occupancy,
    update_latest_levels,
)
from epilake.streaming.population import update_population
from epilake.streaming.testing import LatestTestingTable, append_weekly_testing


def population_on_arrival(
    spark: SparkSession, tables_dir: str, output_dir: str = ""
) -> DataFrame:
    """Rebuild population by age as new uploads arrive."""
    tables = Tables(spark, tables_dir)
    lake = Lake(spark, resolve_output_folder(spark, output_dir))
    return update_population(
        tables.stream("population_uploads"), tables.countries, lake
    )


def cases_daily_slices(
    spark: SparkSession, tables_dir: str, output_dir: str = ""
) -> DataFrame:
    """Incrementally update the daily slices of cases and deaths per country."""
    tables = Tables(spark, tables_dir)
    folder = resolve_output_folder(spark, output_dir)
    return update_daily_slices(
        tables.stream("raw_cases_deaths"), tables.countries, folder
    )


def landing_windows_stream(
    spark: SparkSession, tables_dir: str, output_dir: str = ""
) -> DataFrame:
    """Summarise the landed data per feed and 24-hour window."""
    return update_landing_windows(
        _read_feed_streams(spark, tables_dir), resolve_output_folder(spark, output_dir)
    )


def source_freshness_stream(
    spark: SparkSession, tables_dir: str, output_dir: str = ""
) -> DataFrame:
    """Track the last delivery time and overdue status per feed and source."""
    return update_source_freshness(
        _read_feed_streams(spark, tables_dir), resolve_output_folder(spark, output_dir)
    )


def weekly_testing_stream(
    spark: SparkSession, tables_dir: str, output_dir: str = ""
) -> DataFrame:
    """Process incoming testing rows and append each one exactly once."""
    tables = Tables(spark, tables_dir)
    lake = Lake(spark, resolve_output_folder(spark, output_dir))
    stream = tables.stream("raw_testing")
    return append_weekly_testing(stream, tables.calendar, tables.countries, lake)


def latest_occupancy_stream(
    spark: SparkSession, tables_dir: str, output_dir: str = ""
) -> DataFrame:
    """Track the latest hospital and ICU occupancy for each source."""
    stream = Tables(spark, tables_dir).stream("raw_hospital")
    return update_latest_levels(stream, resolve_output_folder(spark, output_dir))


def cases_with_occupancy_stream(
    spark: SparkSession, tables_dir: str, output_dir: str = ""
) -> DataFrame:
    """Combine the case and hospital occupancy streams by country and day."""
    tables = Tables(spark, tables_dir)
    folder = resolve_output_folder(spark, output_dir)
    cases = tables.stream("raw_cases_deaths")
    hospital = tables.stream("raw_hospital")
    return update_cases_with_occupancy(cases, hospital, tables.countries, folder)


def testing_upsert(
    spark: SparkSession, tables_dir: str, output_dir: str = ""
) -> DataFrame:
    """Upsert each delivery and return the latest revision of every testing record."""
    target_table = LatestTestingTable(spark, resolve_output_folder(spark, output_dir))
    _merge_deliveries(
        Tables(spark, tables_dir), "raw_testing", target_table.upsert, output_dir
    )
    return target_table.read()


def cases_corrections_merge(
    spark: SparkSession, tables_dir: str, output_dir: str = ""
) -> DataFrame:
    """Merge each delivery into daily counts per source, adding corrections and skipping duplicates."""
    target_table = CorrectedCasesTable(spark, resolve_output_folder(spark, output_dir))
    _merge_deliveries(
        Tables(spark, tables_dir), "raw_cases_deaths", target_table.merge, output_dir
    )
    return target_table.read()


def _read_feed_streams(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: Tables(spark, tables_dir).stream(name) for name in FEEDS}


def _merge_deliveries(
    tables: Tables, feed: str, merge_fn: Callable, output_dir: str
) -> None:
    """Merge only new files if ``output_dir`` is set; otherwise replay all of the feed's deliveries."""
    if output_dir:
        run_available_now(tables.stream(feed), f"{output_dir}/checkpoint", merge_fn)
    else:
        for delivery_id, delivery_df in split_into_deliveries(tables.read(feed)):
            merge_fn(delivery_df, delivery_id)
