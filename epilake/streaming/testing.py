"""Incremental loads of the testing feed: append new rows, or upsert one row per record key."""

from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from epilake import schemas
from epilake.concurrency import run_in_parallel
from epilake.functions.dates import iso_week_monday, start_of_month
from epilake.operators.feeds import TESTING_RECORD_KEYS
from epilake.operators.reshape import max_per_key
from epilake.plans.testing import weekly_testing
from epilake.sources import delimited
from epilake.sources.lake import PROCESSED_TESTING, Lake
from epilake.sources.storage import Storage
from epilake.streaming.batches import run_available_now
from epilake.streaming.ledger import AppendOnlyTable
from epilake.streaming.merged_table import MergedTable
from epilake.streaming.quarantine import Quarantine

_FIGURES_SCHEMA = schemas.schema(
    country_code=schemas.TEXT,
    year_week=schemas.TEXT,
    testing_data_source=schemas.TEXT,
    new_cases=schemas.LONG,
    tests_done=schemas.LONG,
    population=schemas.LONG,
    first_landed_at=schemas.UTC_TIME,
    updated_at=schemas.UTC_TIME,
    month=schemas.TEXT,
)


def append_weekly_testing(
    stream: DataFrame, calendar: DataFrame, countries: DataFrame, lake: Lake
) -> DataFrame:
    """Enrich incoming rows, append those not yet stored, and return the processed testing table.

    The output folder is the only deduplication state. Rows resent months later, replayed batches
    and partially written batches are all handled the same way: rows already stored are skipped.
    """
    Storage(lake.spark).make_folder(lake.path(PROCESSED_TESTING))

    def process_batch(raw_df: DataFrame, _: int) -> None:
        _append_missing(
            weekly_testing(raw_df, calendar, countries), lake.path(PROCESSED_TESTING)
        )

    run_available_now(
        stream.drop("landed_at"),
        lake.folder("checkpoints", "weekly_testing"),
        process_batch,
    )
    return lake.read(PROCESSED_TESTING)


def _append_missing(rows: DataFrame, folder: str) -> None:
    """Append rows not yet stored, using a Parquet index by week so each CSV file is parsed only once.

    The index is hidden inside the output folder, so it is removed when the batch job overwrites it.
    """
    index = AppendOnlyTable(
        rows.sparkSession, f"{folder}/_index", rows.schema, "week_start_date"
    )
    _index_new_part_files(folder, index)
    rows, weeks = index.with_days(rows)
    existing_df = index.read(weeks)
    join_condition = [
        rows[name].eqNullSafe(existing_df[name]) for name in existing_df.columns
    ]
    delimited.write_folder(
        rows.join(existing_df, join_condition, "left_anti"),
        f"{folder}/batch-{uuid4().hex}",
    )
    _index_new_part_files(folder, index)


def _index_new_part_files(folder: str, index: AppendOnlyTable) -> None:
    """Index any new files written by this micro-batch, an interrupted one or the batch job."""
    storage = Storage(index.spark)
    part_names = {
        name for name in storage.names(folder) if not name.startswith(("_", "."))
    }
    if unindexed := sorted(part_names.difference(storage.names(f"{folder}/_indexed"))):
        paths = [f"{folder}/{name}" for name in unindexed]
        index.append(
            delimited.read_folder(index.spark, paths, PROCESSED_TESTING.schema)
        )
        for name in unindexed:
            storage.touch(f"{folder}/_indexed/{name}")


@dataclass(frozen=True)
class LatestTestingTable:
    """A persisted table with the latest revision of each laboratory's weekly testing record."""

    spark: SparkSession
    folder: str

    @property
    def quarantine(self) -> Quarantine:
        """The quarantine for rows with a null country code or week."""
        feed_schema = schemas.with_landing_time(schemas.RAW_TESTING)
        return Quarantine(self.spark, f"{self.folder}/quarantine", feed_schema)

    def upsert(self, raw_df: DataFrame, delivery_id: str | int) -> None:
        """Insert a delivery's new records and update those for which it has a later revision.

        The latest revision is kept in full, so upserts are idempotent and order-independent.
        """
        has_key = col("country_code").isNotNull() & col("year_week").isNotNull()
        updates = raw_df.filter(has_key).withColumns(
            {
                "first_landed_at": col("landed_at"),
                "updated_at": col("landed_at"),
                "month": _month_label(iso_week_monday("year_week")),
            }
        )
        quarantine_invalid = partial(
            self.quarantine.keep, raw_df.filter(~has_key), delivery_id
        )
        run_in_parallel(
            self.spark,
            [quarantine_invalid, partial(self._table.merge, updates, delivery_id)],
        )

    def read(self) -> DataFrame:
        """Return one row per country code, week and laboratory."""
        return self._table.read().drop("month")

    @property
    def _table(self) -> MergedTable:
        return MergedTable(
            self.spark, self.folder, _FIGURES_SCHEMA, "month", _get_latest_revisions
        )


def _get_latest_revisions(rows: DataFrame) -> DataFrame:
    return max_per_key(
        rows,
        [*TESTING_RECORD_KEYS, "month"],
        ["updated_at", "tests_done", "new_cases", "population"],
        first_landed_at=F.min("first_landed_at"),
    )


def _month_label(date_col: Column) -> Column:
    return coalesce(start_of_month(date_col).cast("string"), lit("unknown"))
