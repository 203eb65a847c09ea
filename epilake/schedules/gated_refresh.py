"""Full refresh of the cases serving table, using only rows whose ingestion window succeeded."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from epilake import schemas
from epilake.plans import refresh
from epilake.plans.cases import CaseLabels, cases_and_deaths
from epilake.schedules.gated_load import flag_released_rows
from epilake.sources.catalog import ServingStore
from epilake.sources.lake import COUNTRIES, PROCESSED_CASES, RAW_CASES, Lake

_GATED_SCHEMA = schemas.with_landing_time(schemas.RAW_CASES).add(
    "released", schemas.BOOLEAN
)


def refresh_released_cases(
    lake: Lake,
    serving: ServingStore,
    triggers: DataFrame,
    runs: DataFrame,
    labels: CaseLabels = CaseLabels(),
) -> DataFrame:
    """Transform and publish the released raw case rows, and return the serving table.

    A row is released if its file landed during a window that its source's ingest trigger has run
    successfully. Held rows are available from :func:`read_held_cases` and are included in the
    aggregates on the first refresh after a successful retry. Every step overwrites its output, so
    reruns and restarts are idempotent. If the transformation fails, the serving table is unchanged.
    """
    transform = partial(_transform_released, triggers, runs, labels)
    refresh.refresh(lake, serving, [replace(refresh.CASES, transform=transform)])
    return serving.read(refresh.CASES.fact.table)


def read_held_cases(lake: Lake) -> DataFrame:
    """Read the raw rows held by the last refresh."""
    return _read_gated_cases(lake).filter("NOT released").drop("released")


def _transform_released(
    triggers: DataFrame, runs: DataFrame, labels: CaseLabels, lake: Lake
) -> DataFrame:
    writer = flag_released_rows(
        lake.read_landed(RAW_CASES), triggers, runs
    ).write.partitionBy("released")
    writer.option("partitionOverwriteMode", "static").parquet(
        _folder(lake), mode="overwrite"
    )
    released_cases = _read_gated_cases(lake).filter("released")
    lake.write(
        PROCESSED_CASES, cases_and_deaths(released_cases, lake.read(COUNTRIES), labels)
    )
    return lake.read(PROCESSED_CASES)


def _folder(lake: Lake) -> str:
    return lake.folder("gated", RAW_CASES.name)


def _read_gated_cases(lake: Lake) -> DataFrame:
    return lake.spark.read.schema(_GATED_SCHEMA).parquet(_folder(lake))
