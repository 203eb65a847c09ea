"""Queries that run the ingestion jobs on a folder of tables and write to a scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from epilake.ingest.manifest_files import ingest_manifest
from epilake.ingest.population_uploads import ingest_uploads, diff_uploads
from epilake.ingest.responses import land_and_scan
from epilake.sources.hosts import RecordedHosts
from epilake.sources.lake import RAW_HOSPITAL, RAW_TESTING, Lake
from epilake.sources.manifest import write_manifest
from epilake.sources.tables import Tables


def ingest_manifest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the manifest's files from recorded HTTP responses and report each entry's status."""
    tables = Tables(spark, tables_dir)
    lake = Lake.scratch(spark)
    write_manifest(tables.manifest, lake.manifest)
    return ingest_manifest(lake, lake.manifest, hosts=RecordedHosts(tables.responses))


def ingest_population_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decompress the latest readable upload per file name and report each upload's status."""
    return ingest_uploads(Lake.scratch(spark), Tables(spark, tables_dir).uploads)


def population_upload_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cells that each population upload added, removed or changed."""
    return diff_uploads(Tables(spark, tables_dir).uploads)


def scan_testing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all testing source files, applying the schema by position and adding the source URL."""
    testing_df = land_and_scan(
        Lake.scratch(spark), Tables(spark, tables_dir).responses, RAW_TESTING
    )
    return testing_df.withColumnRenamed("file_url", "url")


def scan_hospital_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all hospital source files, mapping columns by each file's header."""
    return land_and_scan(
        Lake.scratch(spark), Tables(spark, tables_dir).responses, RAW_HOSPITAL
    )
