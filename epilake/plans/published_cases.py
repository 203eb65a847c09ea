"""Pipeline for newly published case files, from manifest ingestion to the daily overview."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from epilake import schemas
from epilake.ingest.manifest_files import ingest_manifest
from epilake.operators.conform import text_widths
from epilake.operators.lookups import ALPHA2_COL, ALPHA3_COL
from epilake.plans.cases import cases_and_deaths
from epilake.plans.publish import CASES_FACT, publish
from epilake.reports.dashboard import build_daily_overview
from epilake.sources.catalog import ServingStore
from epilake.sources.hosts import Hosts
from epilake.sources.lake import COUNTRIES, PROCESSED_CASES, RAW_CASES, Lake
from epilake.sources.storage import Storage


def load_published_cases(
    lake: Lake,
    manifest_path: str,
    default_base_url: str,
    hosts: Hosts,
    serving: ServingStore,
) -> DataFrame:
    """Ingest the manifest's files, transform and publish the cases, and return the daily overview.

    Steps run sequentially and each overwrites its own output, so the job is idempotent and can be
    restarted after a failure at any point.
    """
    ingest_manifest(lake, manifest_path, default_base_url, hosts)
    Storage(lake.spark).make_folder(lake.path(RAW_CASES))
    country_codes = _deduplicate_country_codes(lake.read(COUNTRIES))
    lake.write(PROCESSED_CASES, cases_and_deaths(lake.read(RAW_CASES), country_codes))
    publish(lake, CASES_FACT, serving)
    return build_daily_overview(serving.read(CASES_FACT.table))


def _deduplicate_country_codes(countries: DataFrame) -> DataFrame:
    """Return one row per alpha-3 code with the minimum alpha-2 code that fits the serving schema.

    This prevents multiple or overlong alpha-2 codes for a country from changing the world totals.
    """
    max_length = text_widths(schemas.SERVING[CASES_FACT.table])[ALPHA2_COL]
    valid_alpha2 = when(length(ALPHA2_COL) <= max_length, col(ALPHA2_COL))
    return countries.groupBy(ALPHA3_COL).agg(F.min(valid_alpha2).alias(ALPHA2_COL))
