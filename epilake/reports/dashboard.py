"""Global metrics for the three dashboard pages, computed from the serving tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from epilake.concurrency import run_in_parallel
from epilake.functions.measures import PER_100, PER_100K, ratio_of_sums
from epilake.operators.lookups import ALPHA2_COL, ALPHA3_COL
from epilake.operators.reshape import filter_not_null, full_outer_join_all, union_all
from epilake.reports.testing import aggregate_tests_and_population
from epilake.sources.catalog import ServingStore
from epilake.sources.lake import Lake
from epilake.sources.scratch import store


def refresh_pages(lake: Lake, serving: ServingStore) -> DataFrame:
    """Overwrite each page's metrics in the lake's ``dashboard`` zone and return their union."""
    pages = {
        "overview": build_overview_page(serving.read("cases_and_deaths")),
        "strain": build_occupancy_page(serving.read("hospital_admissions_daily")),
        "testing": build_testing_page(serving.read("testing")),
    }
    write_tasks = [
        partial(store, _unpivot_page(name, page), lake.folder("dashboard", name))
        for name, page in pages.items()
    ]
    return union_all(*run_in_parallel(lake.spark, write_tasks))


def build_overview_page(cases: DataFrame) -> DataFrame:
    """Aggregate global cases, deaths and deaths per 100 cases by day."""
    return cases.groupBy("reported_date").agg(
        F.sum("cases_count").alias("cases"),
        F.sum("deaths_count").alias("deaths"),
        ratio_of_sums("deaths_count", "cases_count", PER_100).alias(
            "deaths_per_100_cases"
        ),
    )


def build_occupancy_page(hospital: DataFrame) -> DataFrame:
    """Aggregate global hospital and ICU occupancy by day."""
    return hospital.groupBy("reported_date").agg(
        F.sum("hospital_occupancy_count").alias("hospital_occupancy"),
        F.sum("icu_occupancy_count").alias("icu_occupancy"),
    )


def build_testing_page(testing: DataFrame) -> DataFrame:
    """Compute global test positivity and tests per 100,000 people by week."""
    positivity = testing.groupBy("year_week").agg(
        ratio_of_sums("new_cases", "tests_done", PER_100).alias("positivity")
    )
    coverage = (
        aggregate_tests_and_population(testing, ALPHA2_COL)
        .groupBy("year_week")
        .agg(
            ratio_of_sums("tests_done", "population", PER_100K).alias("tests_per_100k")
        )
    )
    return full_outer_join_all(["year_week"], positivity, coverage)


def build_daily_overview(cases: DataFrame) -> DataFrame:
    """Aggregate global cases, deaths and reporting countries by day, skipping rows with no counts."""
    with_counts = cases.filter(coalesce("cases_count", "deaths_count").isNotNull())
    return (
        filter_not_null(with_counts, "reported_date")
        .groupBy("reported_date")
        .agg(
            F.sum("cases_count").alias("cases"),
            F.sum("deaths_count").alias("deaths"),
            count_distinct(ALPHA3_COL).alias("countries"),
        )
    )


def _unpivot_page(name: str, page: DataFrame) -> DataFrame:
    """Unpivot a page to one row per period and measure. The first column must be the period."""
    period_col, *measure_cols = page.columns
    return filter_not_null(page, period_col).unpivot(
        [lit(name).alias("page"), col(period_col).cast("string").alias("period")],
        [col(measure).cast("double").alias(measure) for measure in measure_cols],
        "measure",
        "amount",
    )
