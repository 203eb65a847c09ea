"""Entry points that run the models on a folder of tables.

Fitted models are saved under the ``keep`` folder if given, otherwise in a scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from epilake.models import waves
from epilake.models.age_clusters import cluster_age_profiles
from epilake.models.case_forecast import CASE_FORECASTER, coming_cases
from epilake.models.occupancy_forecast import OCCUPANCY_FORECASTER, coming_occupancy
from epilake.models.positivity_risk import POSITIVITY_FORECASTER
from epilake.sources.scratch import resolve_output_folder
from epilake.sources.tables import Tables


def case_forecast(spark: SparkSession, tables_dir: str, keep: str = "") -> DataFrame:
    """Backtest one-week-ahead forecasts against each source's weekly cases from 2022 on."""
    return CASE_FORECASTER.backtest(
        Tables(spark, tables_dir).cases, _model_folder(spark, keep)
    )


def case_outlook(spark: SparkSession, tables_dir: str, keep: str = "") -> DataFrame:
    """Forecast each source's cases for the week after the feed's latest reported date."""
    return coming_cases(Tables(spark, tables_dir).cases, _model_folder(spark, keep))


def occupancy_forecast(
    spark: SparkSession, tables_dir: str, keep: str = ""
) -> DataFrame:
    """Backtest seven-day-ahead forecasts against each source's bed occupancy from 2022 on."""
    raw = Tables(spark, tables_dir).hospital
    return OCCUPANCY_FORECASTER.backtest(raw, _model_folder(spark, keep))


def occupancy_outlook(
    spark: SparkSession, tables_dir: str, keep: str = ""
) -> DataFrame:
    """Forecast each source's bed occupancy seven days after its latest usable report."""
    return coming_occupancy(
        Tables(spark, tables_dir).hospital, _model_folder(spark, keep)
    )


def high_positivity_risk(
    spark: SparkSession, tables_dir: str, keep: str = ""
) -> DataFrame:
    """Backtest the predicted probability of high positivity per laboratory and week from 2022 on."""
    raw = Tables(spark, tables_dir).testing
    return POSITIVITY_FORECASTER.backtest(raw, _model_folder(spark, keep))


def age_profile_clusters(
    spark: SparkSession, tables_dir: str, keep: str = ""
) -> DataFrame:
    """Group countries and regions into six clusters by age structure."""
    raw = Tables(spark, tables_dir).population
    return cluster_age_profiles(raw, _model_folder(spark, keep))


def epidemic_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each country's epidemic waves, with start, peak, end, size and case fatality rate."""
    return waves.detect_epidemic_waves(Tables(spark, tables_dir).cases)


def _model_folder(spark: SparkSession, keep: str) -> str:
    return f"{resolve_output_folder(spark, keep)}/model"
