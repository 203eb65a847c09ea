"""Cases and deaths per country, stored in one partition (slice) per reported date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from epilake import schemas
from epilake.functions.columns import alias_columns
from epilake.operators.feeds import (
    CASES,
    DEATHS,
    amount_for_indicator,
    get_known_country_case_counts,
)
from epilake.streaming.batches import run_available_now
from epilake.streaming.merged_table import MergedTable

_SLICES_SCHEMA = schemas.schema(
    slice_date=schemas.DATE,
    country_code=schemas.TEXT,
    report_rows=schemas.LONG,
    cases=schemas.LONG,
    deaths=schemas.LONG,
    last_landed_at=schemas.UTC_TIME,
)


def get_slices_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the slices table. A slice has at most one row per country, regardless of feed size."""
    return MergedTable(
        spark,
        folder,
        _SLICES_SCHEMA,
        "slice_date",
        _aggregate_slices,
        small_partitions=True,
    )


def update_daily_slices(
    stream: DataFrame, countries: DataFrame, folder: str
) -> DataFrame:
    """Merge new case rows into their daily slices and return all slices.

    No watermark is used: the table itself holds the state, so late-arriving rows always count.
    """
    table = get_slices_table(stream.sparkSession, folder)
    increment_columns = alias_columns(
        slice_date="reported_date",
        report_rows=lit(1),
        cases=amount_for_indicator(CASES),
        deaths=amount_for_indicator(DEATHS),
        last_landed_at="landed_at",
    )
    changes = get_known_country_case_counts(stream, countries).select(
        "country_code", *increment_columns
    )
    run_available_now(changes, table.checkpoint, table.merge)
    return table.read()


def _aggregate_slices(rows: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("report_rows", "cases", "deaths")]
    last_landed_at = F.max("last_landed_at").alias("last_landed_at")
    return rows.groupBy("slice_date", "country_code").agg(*sums, last_landed_at)
