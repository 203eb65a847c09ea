"""Data quality check entry points that run against a directory of tables.

Quarantined rows are written under ``output_dir`` if it is set, or to a scratch folder otherwise.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epilake.concurrency import run_in_parallel
from epilake.ingest.responses import filter_data_files
from epilake.quality import anomalies, consistency, country_keys, files
from epilake.quality.checked_load import validate_and_load
from epilake.quality.manifest import audit_manifest
from epilake.quality.profile import profile_text_columns
from epilake.quality.reconciliation import reconcile
from epilake.quality.scorecard import score_sources
from epilake.quality.week_labels import find_unmatched_weeks
from epilake.sources.scratch import resolve_output_folder, create_scratch_folder
from epilake.sources.tables import FEEDS, Tables


def manifest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the manifest for unlisted files, entries that load nothing and duplicate loads."""
    tables = Tables(spark, tables_dir)
    return audit_manifest(tables.manifest, filter_data_files(tables.responses))


def file_structure_check(
    spark: SparkSession, tables_dir: str, output_dir: str = ""
) -> DataFrame:
    """Check each source file's header against its declared schema and count malformed lines."""
    data_files = filter_data_files(Tables(spark, tables_dir).responses)
    return files.check_structure(
        data_files, f"{resolve_output_folder(spark, output_dir)}/misshapen_lines"
    )


def header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each dataset's distinct headers with their missing and unexpected columns."""
    return files.detect_header_drift(
        filter_data_files(Tables(spark, tables_dir).responses)
    )


def layer_reconciliation(
    spark: SparkSession, tables_dir: str, output_dir: str = ""
) -> DataFrame:
    """Count raw rows by their outcome in the raw-to-processed transformation."""
    tables = Tables(spark, tables_dir)
    quarantine_folder = f"{resolve_output_folder(spark, output_dir)}/quarantine"
    return reconcile(
        tables.cases,
        tables.hospital,
        tables.testing,
        tables.calendar,
        tables.countries,
        quarantine_folder,
    )


def source_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report completeness and invalid, correction and late row counts for each case source."""
    return score_sources(Tables(spark, tables_dir).cases)


def unmatched_country_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find country keys missing from the lookup, with affected row and source counts."""
    tables = Tables(spark, tables_dir)
    return country_keys.find_unmatched_keys(
        tables.cases, tables.hospital, tables.testing, tables.countries
    )


def unmatched_week_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find week labels missing from the calendar, with the dropped row count and reason."""
    tables = Tables(spark, tables_dir)
    return find_unmatched_weeks(tables.hospital, tables.testing, tables.calendar)


def country_name_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest the closest match for each unknown country name in the hospital feed."""
    tables = Tables(spark, tables_dir)
    return country_keys.suggest_names(tables.hospital, tables.countries)


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile every string column in the three feeds."""
    tables = Tables(spark, tables_dir)
    return profile_text_columns({name: tables.read(name) for name in FEEDS})


def testing_rate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find testing rows whose stated rates are inconsistent with their counts."""
    return consistency.audit_testing_rates(Tables(spark, tables_dir).testing)


def cases_against_testing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare weekly cases per country as reported by health offices and by laboratories."""
    tables = Tables(spark, tables_dir)
    return consistency.compare_cases_with_testing(
        tables.cases, tables.testing, tables.countries
    )


def population_share_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that each area's six age bands appear exactly once and sum to 100 percent."""
    return consistency.check_population_shares(Tables(spark, tables_dir).population)


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find unreported date ranges for each source of cases or deaths."""
    return anomalies.find_reporting_gaps(Tables(spark, tables_dir).cases)


def case_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find days on which a source's case count far exceeds its trailing two-week median."""
    return anomalies.case_spikes(Tables(spark, tables_dir).cases)
