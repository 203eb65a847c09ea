"""Consistency checks within a row, within a table and across feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from epilake import schemas
from epilake.functions.columns import alias_columns
from epilake.functions.measures import PER_100, PER_100K, or_zero, ratio_if_positive
from epilake.operators.age_bands import unpivot_year_shares
from epilake.operators.feeds import (
    CASES,
    TESTING_RECORD_KEYS,
    aggregate_known_country_days,
    latest_testing,
)
from epilake.operators.lookups import ALPHA2_COL, to_three_letter_code
from epilake.operators.reshape import filter_not_null, full_outer_join_all
from epilake.operators.series import sum_by_week


def audit_testing_rates(raw: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return one row per testing record and violated rule, with the stated and expected values."""

    def check_rate(name: str, expected: Column) -> Column:
        stated = col(name)
        is_finite = F.abs(stated) < float("inf")
        return _build_rule_result(
            name, stated, expected, is_finite & (F.abs(stated - expected) > tolerance)
        )

    cases = col("new_cases")
    tests = col("tests_done")
    rule_results = array(
        check_rate("positivity_rate", ratio_if_positive(cases, tests, PER_100)),
        check_rate("testing_rate", ratio_if_positive(tests, "population", PER_100K)),
        _build_rule_result(
            "cases_exceed_tests",
            cases.cast("double"),
            tests.cast("double"),
            cases > tests,
        ),
    )
    results_df = raw.select(*TESTING_RECORD_KEYS, "landed_at", inline(rule_results))
    return results_df.filter("is_broken").drop("is_broken")


def compare_cases_with_testing(
    cases: DataFrame, testing: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compare each country's weekly health office cases with the latest laboratory counts."""
    daily_cases = aggregate_known_country_days(cases, countries, [CASES])
    office_cases = sum_by_week(daily_cases, "country_code").withColumnRenamed(
        CASES, "office_cases"
    )
    latest_testing_df = filter_not_null(latest_testing(testing), "new_cases")
    laboratory_cases = (
        to_three_letter_code(latest_testing_df, "country_code", countries, ALPHA2_COL)
        .groupBy("country_code", "week_start")
        .agg(F.sum("new_cases").alias("laboratory_cases"))
    )
    joined_df = full_outer_join_all(
        ["country_code", "week_start"], office_cases, laboratory_cases
    )
    return joined_df.withColumn(
        "difference", col("office_cases") - col("laboratory_cases")
    )


def check_population_shares(raw: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Check that each area and year has all six age bands exactly once, summing to 100 percent.

    The ``verdict`` is ``incomplete``, ``repeated``, ``off`` or ``ok``, whichever applies first.
    """
    # Use a bitmask with one bit per band to count distinct bands without a second shuffle.
    band_bits = [
        when(col("band") == band, 1 << bit)
        for bit, band in enumerate(schemas.AGE_BANDS)
    ]
    band_mask = bit_or(when(col("share").isNotNull(), coalesce(*band_bits)))
    verdict = (
        when(col("bands") < len(schemas.AGE_BANDS), "incomplete")
        .when(col("shares") > col("bands"), "repeated")
        .when(F.abs(col("total") - 100) > tolerance, "off")
        .otherwise("ok")
    )
    return (
        unpivot_year_shares(raw)
        .filter(col("band").isin(*schemas.AGE_BANDS))
        .groupBy("area_code", "data_year")
        .agg(
            or_zero(bit_count(band_mask)).alias("bands"),
            F.sum("share").alias("total"),
            count("share").alias("shares"),
        )
        .withColumn("verdict", verdict)
        .drop("shares")
    )


def _build_rule_result(
    rule: str, stated: Column, expected: Column, is_violated: Column
) -> Column:
    return struct(
        *alias_columns(
            rule_name=lit(rule), stated=stated, expected=expected, is_broken=is_violated
        )
    )
