"""Query entry points that run each report against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from epilake.reports import (
    curves,
    demography,
    estimates,
    overview,
    strain,
    surveillance,
    testing,
    timeliness,
    transmission,
)
from epilake.sources.scratch import resolve_output_folder, store
from epilake.sources.tables import Tables


def case_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return global cases by day, week and month, with running totals."""
    tables = Tables(spark, tables_dir)
    return overview.case_trend(tables.cases, tables.countries)


def mortality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return global deaths and deaths per 100 cases by day."""
    tables = Tables(spark, tables_dir)
    return overview.mortality_trend(tables.cases, tables.countries)


def overview_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return global, continent and country totals, by month and for all time."""
    tables = Tables(spark, tables_dir)
    return overview.build_drilldown(tables.cases, tables.countries)


def top_countries_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each week's top ten countries by cases per 100,000 people."""
    tables = Tables(spark, tables_dir)
    return overview.rank_top_countries_by_week(tables.cases, tables.countries)


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return cumulative cases and deaths per source, with the country's cumulative cases."""
    return overview.running_totals(Tables(spark, tables_dir).cases)


def incidence_14_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 7-day mean, 14-day cases per 100,000 people and weekly growth per country and day."""
    tables = Tables(spark, tables_dir)
    return overview.compute_incidence(tables.cases, tables.countries)


def reproduction_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the reproduction number (secondary infections per case) by country and day."""
    tables = Tables(spark, tables_dir)
    return transmission.estimate_reproduction_number(tables.cases, tables.countries)


def lagged_fatality_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each country's weekly deaths per 100 cases reported two weeks earlier."""
    tables = Tables(spark, tables_dir)
    return overview.compute_lagged_fatality_ratio(tables.cases, tables.countries)


def indicator_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the count, sum, min, max and mean of each indicator per country and month."""
    return overview.summarize_indicators(Tables(spark, tables_dir).cases)


def absorb_negative_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return daily series with negative corrections subtracted from the preceding days."""
    return curves.absorb_negative_corrections(Tables(spark, tables_dir).cases)


def smoothed_case_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return exponentially smoothed daily cases per source, with spikes capped."""
    return curves.compute_smoothed_trend(Tables(spark, tables_dir).cases)


def occupancy_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return daily hospital and ICU occupancy, per country and globally."""
    tables = Tables(spark, tables_dir)
    return strain.occupancy_levels(tables.hospital, tables.countries)


def peak_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each country's peak occupancy and its latest occupancy as a share of that peak."""
    tables = Tables(spark, tables_dir)
    return strain.compute_peak_occupancy(tables.hospital, tables.countries)


def strain_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the periods in which a hospital source's occupancy stayed near its own peak."""
    return strain.strain_episodes(Tables(spark, tables_dir).hospital)


def occupancy_carried_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return daily occupancy per country, forward-filling each source for up to a week."""
    return strain.forward_fill_occupancy(Tables(spark, tables_dir).hospital)


def length_of_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the mean hospital and ICU length of stay in days, per country and quarter."""
    return strain.estimate_length_of_stay(Tables(spark, tables_dir).hospital)


def weekly_positivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return weekly cases per 100 tests, per country and globally."""
    tables = Tables(spark, tables_dir)
    return testing.weekly_positivity(tables.testing, tables.calendar, tables.countries)


def testing_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return weekly tests per 100,000 people, per country and globally."""
    tables = Tables(spark, tables_dir)
    return testing.compute_weekly_coverage(
        tables.testing, tables.calendar, tables.countries
    )


def country_week_surveillance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return cases, deaths, peak occupancy and tests, with one row per country and week."""
    tables = Tables(spark, tables_dir)
    return surveillance.build_weekly_surveillance(
        tables.cases, tables.hospital, tables.testing, tables.countries
    )


def country_risk_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each country's weekly risk level from its 14-day incidence and test positivity."""
    tables = Tables(spark, tables_dir)
    return surveillance.classify_risk_levels(
        tables.cases, tables.testing, tables.countries
    )


def occupancy_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlate each country's cases with its hospital occupancy 0 to 21 days later."""
    tables = Tables(spark, tables_dir)
    return surveillance.compute_occupancy_lag_correlation(
        tables.cases, tables.hospital, tables.countries
    )


def mortality_by_age_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each country's deaths per 100 cases and its share of people aged 65 and over."""
    tables = Tables(spark, tables_dir)
    return demography.compute_mortality_by_age_structure(
        tables.cases, tables.population, tables.countries
    )


def regional_ageing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each country's regions by growth in the share aged 65 and over from 2015 to 2019."""
    tables = Tables(spark, tables_dir)
    return demography.rank_regions_by_ageing(tables.population, tables.countries)


def cases_as_of_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return monthly case totals as of month end and as updated by late-arriving rows."""
    return timeliness.cases_as_of_month_end(Tables(spark, tables_dir).cases)


def reporting_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return exact percentiles of the case reporting delay in days, per country and month."""
    return timeliness.compute_reporting_delay(Tables(spark, tables_dir).cases)


def late_report_nowcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate final case counts for the last two weeks of each month, as of month end."""
    return timeliness.nowcast(Tables(spark, tables_dir).cases)


def approx_active_sources(
    spark: SparkSession, tables_dir: str, keep: str = ""
) -> DataFrame:
    """Write monthly sketches and merge them to estimate the number of distinct reporting sources."""
    sketches = estimates.build_source_sketches(Tables(spark, tables_dir).cases)
    return estimates.estimate_active_sources(
        store(sketches, f"{resolve_output_folder(spark, keep)}/sketches")
    )


def approx_occupancy_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of reported occupancy per month."""
    return estimates.estimate_occupancy_quantiles(Tables(spark, tables_dir).hospital)
