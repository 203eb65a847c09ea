"""Rebuild the processed population table whenever a newer snapshot is uploaded."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from epilake import schemas
from epilake.ingest.population_uploads import UPLOAD_ORDER
from epilake.operators.age_bands import (
    DEFAULT_YEAR,
    age_profiles,
    filter_country_rows,
    extract_year_shares,
)
from epilake.operators.joins import join_payloads
from epilake.operators.partitioning import repartition_if_small
from epilake.operators.reshape import max_per_key, union_all
from epilake.plans.population import name_countries
from epilake.sources import uploads as packed
from epilake.sources.lake import PROCESSED_POPULATION, Lake
from epilake.sources.scratch import materialize_and_measure
from epilake.sources.storage import Storage
from epilake.streaming.batches import run_available_now
from epilake.streaming.layered_table import LayeredTable

AGE_SHARE_COLUMNS = list(schemas.AGE_BANDS.values())

_UPLOAD_KEY = ["file_name", *UPLOAD_ORDER]

# Country rows of the latest upload per file name. Uploads with no countries get a null-area row.
_SNAPSHOTS_SCHEMA = schemas.schema(
    file_name=schemas.TEXT,
    landed_at=schemas.UTC_TIME,
    upload_id=schemas.LONG,
    area_code=schemas.TEXT,
    **dict.fromkeys(AGE_SHARE_COLUMNS, schemas.SHARE_SUM),
)


def update_population(
    uploads: DataFrame, countries: DataFrame, lake: Lake, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Process a stream of new uploads and return the processed population table.

    Each upload is a full snapshot, so only the latest readable upload per file name is used.
    Stale or corrupt uploads are ignored, and the result does not depend on arrival order.
    """
    folder = lake.folder("checkpoints", "population")
    snapshots = LayeredTable(
        lake.spark, folder, _SNAPSHOTS_SCHEMA, _get_latest_snapshots
    )
    Storage(lake.spark).make_folder(lake.path(PROCESSED_POPULATION))
    run_available_now(
        uploads,
        snapshots.checkpoint,
        partial(_process_batch, snapshots, countries, lake, year),
    )
    return lake.read(PROCESSED_POPULATION)


def build_country_profiles(uploads: DataFrame, year: int) -> DataFrame:
    """Return the age shares per country and ``upload_id`` for all readable uploads."""
    raw_df = packed.cells(
        uploads.select("upload_id", "content"), year
    ).withColumnsRenamed(
        {"cell_key": schemas.POPULATION_KEY, "value": schemas.year_column(year)}
    )
    return age_profiles(
        filter_country_rows(extract_year_shares(raw_df, year)), "upload_id"
    )


def rebuild_population(lake: Lake, profiles: DataFrame, countries: DataFrame) -> None:
    """Overwrite the processed population table using the country rows of all current snapshots."""
    totals = profiles.groupBy("area_code").agg(
        *[F.sum(name).alias(name) for name in AGE_SHARE_COLUMNS]
    )
    lake.write(PROCESSED_POPULATION, name_countries(totals, countries))


def _process_batch(
    snapshots: LayeredTable,
    countries: DataFrame,
    lake: Lake,
    year: int,
    batch: DataFrame,
    number: int,
) -> None:
    batch = repartition_if_small(batch, "upload_id")
    incoming = (
        packed.inspect_uploads(batch)
        .filter("readable")
        .select(*_UPLOAD_KEY, lit(True).alias("arrived"))
    )
    # Ties go to the incoming upload, so retrying a batch that failed before the rebuild completes it.
    candidates = union_all(incoming, snapshots.read().select(*_UPLOAD_KEY))
    latest_uploads = max_per_key(candidates, ["file_name"], [*UPLOAD_ORDER, "arrived"])
    new_uploads, upload_count = materialize_and_measure(
        latest_uploads.filter("arrived"), "uploads", count("*")
    )
    if not upload_count:
        return

    profiles = build_country_profiles(
        join_payloads(batch, new_uploads.select("upload_id"), "upload_id"), year
    )
    snapshots.merge(new_uploads.join(profiles, "upload_id", "left"), number)
    rebuild_population(lake, snapshots.read(), countries)


def _get_latest_snapshots(rows: DataFrame) -> DataFrame:
    latest_uploads = max_per_key(rows, ["file_name"], UPLOAD_ORDER)
    return rows.join(latest_uploads, _UPLOAD_KEY, "left_semi").distinct()
