"""Batch job entry points that run against a directory of tables.

Jobs that read or write the lake use a scratch lake. For transformation jobs, its raw zone is
restored as gzipped delimited text. Downstream jobs mount the tables as the raw zone instead.
"""

from pyspark.sql import DataFrame, SparkSession

from epilake.ingest.manifest_files import DEFAULT_BASE_URL
from epilake.operators.age_bands import unpivot_year_shares
from epilake.operators.partitioning import size_tasks_by_input
from epilake.operators.reshape import filter_not_null
from epilake.plans import repairs
from epilake.plans.calendar import extend_calendar
from epilake.plans.published_cases import load_published_cases
from epilake.plans.views import COUNTRY_DIGEST_SQL, query_zones
from epilake.reports.dashboard import refresh_pages
from epilake.sources.database import DatabaseStore
from epilake.sources.hosts import RecordedHosts
from epilake.sources.lake import (
    CALENDAR,
    COUNTRIES,
    RAW_HOSPITAL,
    RAW_TESTING,
    Dataset,
    Lake,
)
from epilake.sources.manifest import write_manifest
from epilake.sources.scratch import resolve_output_folder, create_scratch_folder
from epilake.sources.tables import Tables


def extend_date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the calendar lookup to cover every year in the weekly feeds."""
    tables = Tables(spark, tables_dir)
    lake = tables.mount(create_scratch_folder(spark, "lake"), RAW_TESTING, RAW_HOSPITAL)
    lake.write(CALENDAR, tables.calendar)
    calendar_df = extend_calendar(lake)
    return calendar_df.withColumn("date_key", calendar_df["date_key"].cast("int"))


def repaired_case_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair codes, indicators, counts and dates in the cases feed and return the changed rows."""
    tables = Tables(spark, tables_dir)
    return filter_not_null(
        repairs.repair_cases(tables.cases, tables.countries), "repairs"
    )


def recovered_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute national daily occupancy, including rows with a misspelt country name."""
    tables = Tables(spark, tables_dir)
    return repairs.recovered_occupancy(tables.hospital, tables.countries)


def population_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot the population table to long format by area, age band and year."""
    return unpivot_year_shares(Tables(spark, tables_dir).population)


def population_gaps_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each area's age shares for all years, imputing gaps from the nearest years."""
    return repairs.fill_population_gaps(Tables(spark, tables_dir).population)
