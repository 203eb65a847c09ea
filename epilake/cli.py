"""Public-health reporting on Spark: from source files to serving tables and reports."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from epilake.ingest.manifest_files import DEFAULT_BASE_URL, ingest_manifest
from epilake.ingest.population_uploads import ingest_uploads
from epilake.operators.age_bands import DEFAULT_YEAR
from epilake.operators.lookups import WEEK_RULES
from epilake.plans.calendar import build_calendar, extend_calendar, replace_calendar
from epilake.plans.cases import CaseLabels, transform_cases
from epilake.plans.hospital import HospitalLabels, export_feed, transform_hospital
from epilake.plans.population import transform_population
from epilake.plans.publish import FACTS, publish
from epilake.plans.refresh import RefreshFailed, describe_outputs, flows_with, refresh
from epilake.plans.testing import transform_testing
from epilake.plans.views import register_views
from epilake.quality.checked_load import AllowedShares, validate_and_load
from epilake.queries import (
    PACKAGES,
    get_all_queries,
    accepts_output_folder,
    get_package_queries,
)
from epilake.reports.dashboard import refresh_pages
from epilake.schedules.gated_refresh import refresh_released_cases
from epilake.session import build_session
from epilake.sources.catalog import DEFAULT_SCHEMA, CatalogStore, ServingStore
from epilake.sources.database import DatabaseStore
from epilake.sources.lake import PROCESSED_POPULATION, RAW_HOSPITAL, Lake
from epilake.sources.storage import Storage
from epilake.sources.tables import Tables
from epilake.sources.uploads import read_landing_folder
from epilake.streaming.landing_folder import LandingFolder

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        _print_queries()
        return 0
    if (
        arguments.command == "query"
        and arguments.keep
        and not accepts_output_folder(arguments.name)
    ):
        parser.error(f"{arguments.name} stores nothing to keep")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result_df = arguments.run(spark or build_session(), arguments)
    except RefreshFailed as exc:
        print("\n".join(f"{outcome.job}: {outcome.status}" for outcome in exc.outcomes))
        return 1
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.rows, truncate=60)
    return 0


def _ingest_manifest(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """download the files listed in a manifest into the raw zone"""
    lake = Lake(spark, arguments.lake)
    return ingest_manifest(
        lake, arguments.manifest or lake.manifest, arguments.base_url
    )


def _ingest_uploads(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """decompress gzipped population uploads into the raw zone"""
    uploads_df = read_landing_folder(spark, arguments.landing)
    return ingest_uploads(Lake(spark, arguments.lake), uploads_df)


def _on_arrival(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """process new and overwritten uploads, and rebuild the processed population dataset"""
    lake = Lake(spark, arguments.lake)
    LandingFolder(arguments.landing, lake, arguments.year).look()
    Storage(spark).make_folder(lake.path(PROCESSED_POPULATION))
    return lake.read(PROCESSED_POPULATION)


def _archive(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """archive the raw and lookup zones to a new folder of tables for use as query input"""
    table_names = Tables(spark, arguments.tables).archive(Lake(spark, arguments.lake))
    return spark.createDataFrame([(name,) for name in table_names], "table_name string")


def _restore(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """restore the raw and lookup zones from a folder of tables"""
    lake = Tables(spark, arguments.tables).restore(
        arguments.lake, compression=arguments.compression
    )
    return spark.createDataFrame(
        [(name,) for name in register_views(lake)], "dataset string"
    )


def _calendar(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """overwrite the calendar lookup with the dates in a range of years"""
    calendar_df = build_calendar(spark, arguments.first_year, arguments.last_year)
    return replace_calendar(Lake(spark, arguments.lake), calendar_df)


def _extend_calendar(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """extend the calendar lookup to cover every year in the weekly feeds"""
    return extend_calendar(_create_lake(spark, arguments))


def _population(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """rebuild the processed population by age dataset"""
    return transform_population(_create_lake(spark, arguments), arguments.year)


def _testing(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """rebuild the processed weekly testing dataset"""
    return transform_testing(_create_lake(spark, arguments), arguments.weeks)


def _cases(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """rebuild the processed cases and deaths dataset"""
    return transform_cases(
        _create_lake(spark, arguments), CaseLabels(*arguments.case_labels)
    )


def _hospital(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """rebuild the processed daily hospital occupancy dataset"""
    return transform_hospital(
        _create_lake(spark, arguments), HospitalLabels(*arguments.bed_labels)
    )


def _publish(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """load one serving table from the processed zone"""
    fact = next(fact for fact in FACTS if fact.table == arguments.table)
    serving = _get_serving_store(spark, arguments)
    publish(_create_lake(spark, arguments), fact, serving)
    return serving.read(fact.table)


def _refresh(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """run all four transformations and three loads"""
    lake = _create_lake(spark, arguments)
    serving = _get_serving_store(spark, arguments)
    labels = CaseLabels(*arguments.case_labels), HospitalLabels(*arguments.bed_labels)
    refresh(
        lake,
        serving,
        flows_with(*labels, arguments.weeks, arguments.year),
        arguments.run_id,
    )
    return describe_outputs(lake, serving)


def _gated_refresh(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """refresh the cases serving table from the rows whose ingestion window has succeeded"""
    lake = _create_lake(spark, arguments)
    serving = _get_serving_store(spark, arguments)
    triggers_df = spark.read.parquet(arguments.triggers)
    runs_df = spark.read.parquet(arguments.runs)
    return refresh_released_cases(
        lake, serving, triggers_df, runs_df, CaseLabels(*arguments.case_labels)
    )


def _checked_load(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """load the processed datasets that pass the quality rules"""
    thresholds = AllowedShares(*arguments.allowed_shares)
    return validate_and_load(
        _create_lake(spark, arguments), _get_serving_store(spark, arguments), thresholds
    )


def _dashboard(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """materialize the metrics for each dashboard page"""
    return refresh_pages(
        _create_lake(spark, arguments), _get_serving_store(spark, arguments)
    )


def _sql(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """run SQL over views named <zone>_<dataset>"""
    register_views(_create_lake(spark, arguments), _get_serving_store(spark, arguments))
    return spark.sql(arguments.statement)


def _export(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """export the raw hospital feed as delimited text"""
    raw_df = _create_lake(spark, arguments).read(RAW_HOSPITAL)
    return export_feed(raw_df, arguments.folder, arguments.format, arguments.delimiter)


def _query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """run a query on a folder of tables"""
    options = {"keep": arguments.keep} if arguments.keep else {}
    return get_all_queries()[arguments.name](spark, arguments.tables, **options)


def _create_lake(spark: SparkSession, arguments: Arguments) -> Lake:
    return Lake(
        spark, arguments.lake, arguments.uniform_raw, compression=arguments.compression
    )


def _get_serving_store(spark: SparkSession, arguments: Arguments) -> ServingStore:
    database = DatabaseStore.from_settings(spark, arguments.schema)
    return database or CatalogStore(_create_lake(spark, arguments), arguments.schema)


def _print_queries() -> None:
    for package in PACKAGES:
        print(package)
        for name, query in get_package_queries(package).items():
            print(f"  {name:30}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "lake": {"help": "root of the lake"},
        "landing": {"help": "folder of uploads"},
        "folder": {"help": "its content is replaced"},
        "first_year": {"type": int},
        "last_year": {"type": int},
        "table": {"choices": [fact.table for fact in FACTS]},
        "statement": {"help": "Spark SQL"},
        "name": {
            "choices": get_all_queries(),
            "metavar": "name",
            "help": "see the list command",
        },
        "--manifest": {"help": "by default configs/manifest.json in the lake"},
        "--base-url": {"default": DEFAULT_BASE_URL, "help": "for entries without one"},
        "--tables": {"required": True, "help": "folder of Parquet tables"},
        "--uniform-raw": {
            "action": "store_true",
            "help": "the raw zone came from restore",
        },
        "--compression": {
            "choices": ("none", "gzip"),
            "help": "of the CSV files written",
        },
        "--year": {
            "type": int,
            "default": DEFAULT_YEAR,
            "help": "year of the population",
        },
        "--weeks": {"choices": WEEK_RULES, "default": "calendar"},
        "--case-labels": {
            "nargs": 2,
            "default": CaseLabels(),
            "metavar": ("cases", "deaths"),
        },
        "--bed-labels": {
            "nargs": 2,
            "default": HospitalLabels(),
            "metavar": ("hospital", "icu"),
        },
        "--schema": {"default": DEFAULT_SCHEMA, "help": "schema of the serving tables"},
        "--run-id": {"help": "repeat it to resume that run"},
        "--triggers": {
            "required": True,
            "help": "Parquet table of the window triggers",
        },
        "--runs": {"required": True, "help": "Parquet table of their runs"},
        "--allowed-shares": {
            "nargs": 3,
            "type": float,
            "default": AllowedShares(),
            "metavar": AllowedShares._fields,
            "help": "share of the rows that may fail each rule",
        },
        "--format": {"default": "csv"},
        "--delimiter": {"default": ","},
        "--keep": {
            "help": "folder for what the query stores, and from which it resumes"
        },
        "--output": {"help": "write the result to this new Parquet folder"},
        "--rows": {"type": int, "default": 20, "help": "rows to print otherwise"},
    }
    commands = {
        _ingest_manifest: "lake --manifest --base-url",
        _ingest_uploads: "lake landing",
        _on_arrival: "lake landing --year",
        _calendar: "lake first_year last_year",
        _extend_calendar: "lake --uniform-raw",
        _population: "lake --uniform-raw --year",
        _testing: "lake --uniform-raw --weeks",
        _cases: "lake --uniform-raw --case-labels",
        _hospital: "lake --uniform-raw --bed-labels",
        _publish: "lake table --schema",
        _refresh: (
            "lake --uniform-raw --year --weeks --case-labels --bed-labels --schema --run-id "
            "--compression"
        ),
        _gated_refresh: "lake --triggers --runs --case-labels --schema --compression",
        _checked_load: "lake --allowed-shares --schema",
        _dashboard: "lake --schema",
        _sql: "lake statement --uniform-raw --schema",
        _export: "lake folder --uniform-raw --format --delimiter",
        _archive: "lake --tables",
        _restore: "lake --tables --compression",
        _query: "name --tables --keep",
    }
    parser = argparse.ArgumentParser(prog="epilake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for handler, arg_names in commands.items():
        subparser = subparsers.add_parser(
            handler.__name__[1:].replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler, uniform_raw=False, compression="none")
        for name in [*arg_names.split(), "--output", "--rows"]:
            subparser.add_argument(name, **arg_specs[name])
    subparsers.add_parser("list", help="list the queries")
    return parser
