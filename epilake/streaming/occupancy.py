"""Streaming hospital occupancy: the latest level per source, and daily cases with occupancy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from epilake import schemas
from epilake.functions.dates import start_of_month
from epilake.operators.feeds import (
    CASES,
    HOSPITAL,
    HOSPITAL_SERIES_KEYS,
    bed_counts,
    get_known_country_case_counts,
)
from epilake.operators.lookups import COUNTRY_NAME_COL, to_three_letter_code
from epilake.operators.reshape import max_per_key, filter_not_null, union_all
from epilake.streaming.batches import run_available_now
from epilake.streaming.layered_table import LayeredTable
from epilake.streaming.merged_table import MergedTable

_LEVELS_SCHEMA = schemas.schema(
    country=schemas.TEXT,
    source=schemas.TEXT,
    indicator=schemas.TEXT,
    reported_date=schemas.DATE,
    occupancy=schemas.LONG,
    landed_at=schemas.UTC_TIME,
    report_rows=schemas.LONG,
)
_CASES_WITH_OCCUPANCY_SCHEMA = schemas.schema(
    country_code=schemas.TEXT,
    reported_date=schemas.DATE,
    cases=schemas.LONG,
    hospital_occupancy=schemas.LONG,
    month=schemas.DATE,
)


def update_latest_levels(stream: DataFrame, folder: str) -> DataFrame:
    """Update the latest occupancy level for each source and return the stored table.

    The latest level is the newest revision of the most recent reported date. Late-arriving rows
    for earlier dates do not overwrite it, and a source that stops reporting keeps its last row.
    """
    table = LayeredTable(
        stream.sparkSession, folder, _LEVELS_SCHEMA, _get_latest_levels
    )
    reports = bed_counts(filter_not_null(stream, "country", "source")).withColumns(
        {"occupancy": col("beds"), "report_rows": lit(1)}
    )
    run_available_now(
        reports.select(*_LEVELS_SCHEMA.names), table.checkpoint, table.merge
    )
    return table.read()


def update_cases_with_occupancy(
    cases: DataFrame, hospital: DataFrame, countries: DataFrame, folder: str
) -> DataFrame:
    """Update daily cases and hospital occupancy per country and return the stored table.

    A stream-stream join would need unbounded state and produce many-to-many matches. Instead,
    each stream is summed into its own column of the same row, regardless of arrival order or delay.
    """
    table = MergedTable(
        cases.sparkSession,
        folder,
        _CASES_WITH_OCCUPANCY_SCHEMA,
        "month",
        _aggregate_cases_and_occupancy,
        small_partitions=True,
    )
    keys = [
        "country_code",
        "reported_date",
        start_of_month("reported_date").alias("month"),
    ]
    case_counts = get_known_country_case_counts(cases, countries, [CASES])
    occupancy = to_three_letter_code(
        bed_counts(hospital, [HOSPITAL]), "country", countries, COUNTRY_NAME_COL
    )
    updates = union_all(
        case_counts.select(*keys, col("amount").alias("cases")),
        occupancy.select(*keys, col("beds").alias("hospital_occupancy")),
    )
    run_available_now(updates, table.checkpoint, table.merge)
    return table.read().drop("month")


def _get_latest_levels(rows: DataFrame) -> DataFrame:
    return max_per_key(
        rows,
        HOSPITAL_SERIES_KEYS,
        ["reported_date", "landed_at", "occupancy"],
        report_rows=F.sum("report_rows"),
    )


def _aggregate_cases_and_occupancy(rows: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("cases", "hospital_occupancy")]
    return rows.groupBy("country_code", "reported_date", "month").agg(*sum_exprs)
