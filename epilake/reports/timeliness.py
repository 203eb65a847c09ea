"""Case reporting delays and their effect on recent counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from epilake.functions.columns import alias_columns
from epilake.functions.dates import to_utc_date, start_of_month, start_of_next_month
from epilake.functions.measures import or_zero, ratio, sum_where
from epilake.operators.feeds import (
    CASE_SOURCE_KEYS,
    CASES,
    case_counts,
    filter_valid_dates,
)
from epilake.operators.reshape import filter_not_null, union_all

_PERCENTILES = {"median_days": 50, "p90_days": 90, "p99_days": 99}


def cases_as_of_month_end(
    raw: DataFrame, days_after: Sequence[int] = (7, 30)
) -> DataFrame:
    """Return monthly cases per country as of month end, ``days_after`` days later, and now."""
    days_late = col("days_late")
    cutoff_totals = {
        f"cases_after_{days}_days": or_zero(sum_where(days_late < days, "amount"))
        for days in days_after
    }
    return (
        case_counts(filter_not_null(raw, "country_code"), [CASES])
        .withColumn(
            "days_late",
            datediff(to_utc_date("landed_at"), start_of_next_month("reported_date")),
        )
        .groupBy("country_code", start_of_month("reported_date").alias("month_start"))
        .agg(
            or_zero(sum_where(days_late < 0, "amount")).alias("cases_at_close"),
            *alias_columns(**cutoff_totals),
            F.sum("amount").alias("cases_final"),
            count_if(days_late >= 0).alias("late_rows"),
        )
    )


def compute_reporting_delay(raw: DataFrame, on_time_days: int = 1) -> DataFrame:
    """Compute reporting delay statistics per country and month.

    The delay is the number of days until a source's first row for a date landed. Delays are
    integers, so exact percentiles come from a histogram without sorting or buffering a full group.
    """
    delay = datediff(to_utc_date("first_landed_at"), "reported_date").alias("delay")
    histogram = (
        filter_valid_dates(filter_not_null(raw, "country_code"))
        .groupBy(*CASE_SOURCE_KEYS, "reported_date")
        .agg(F.min("landed_at").alias("first_landed_at"))
        .groupBy(
            "country_code", start_of_month("reported_date").alias("month_start"), delay
        )
        .agg(count("*").alias("reports"))
    )
    month_window = Window.partitionBy("country_code", "month_start")
    report_count = F.sum("reports")
    cumulative = histogram.withColumns(
        {
            "so_far": report_count.over(month_window.orderBy("delay")),
            "all": report_count.over(month_window),
        }
    )
    percentiles = {
        name: F.min(when(col("so_far") * 100 >= col("all") * percent, col("delay")))
        for name, percent in _PERCENTILES.items()
    }
    return cumulative.groupBy("country_code", "month_start").agg(
        F.sum("reports").alias("reports"),
        or_zero(sum_where(col("delay") > on_time_days, "reports")).alias(
            "late_reports"
        ),
        *alias_columns(**percentiles),
        F.max("delay").alias("max_days"),
    )


def nowcast(raw: DataFrame, recent_days: int = 14, mature_days: int = 30) -> DataFrame:
    """Estimate the final case counts for recent days, as of the first of each month.

    Each day's known cases are divided by the completeness of the country's mature days at the same
    age. Only rows that landed before the as-of date are used, which avoids look-ahead bias when
    backtesting.
    """
    landings = (
        case_counts(filter_not_null(raw, "country_code"), [CASES])
        .filter(col("amount") > 0)
        .groupBy(
            "country_code", "reported_date", to_utc_date("landed_at").alias("landed_on")
        )
        .agg(F.sum("amount").alias("cases"))
    )
    recent_cases = (
        landings.withColumn("as_of", start_of_next_month("reported_date"))
        .withColumn("age", datediff("as_of", "reported_date"))
        .groupBy("country_code", "age", "as_of")
        .agg(
            sum_where(
                (col("age") <= recent_days) & (col("landed_on") < col("as_of")), "cases"
            ).alias("known_cases")
        )
    )
    # Assign each row to the first month it is mature in; a running sum covers the later months.
    maturity_date = start_of_next_month(
        greatest("landed_on", date_add("reported_date", mature_days))
    )
    delay = datediff("landed_on", "reported_date")
    mature_cases = (
        landings.withColumns({"as_of": maturity_date, "delay": delay})
        .withColumn("age", explode(sequence(lit(1), lit(recent_days))))
        .groupBy("country_code", "age", "as_of")
        .agg(
            sum_where(col("delay") < col("age"), "cases").alias("prompt"),
            F.sum("cases").alias("mature"),
        )
    )
    running_window = Window.partitionBy("country_code", "age").orderBy("as_of")
    completeness = ratio(
        or_zero(F.sum("prompt").over(running_window)),
        F.sum("mature").over(running_window),
    )
    return (
        union_all(recent_cases, mature_cases)
        .withColumn("completeness", completeness)
        .filter(col("known_cases").isNotNull())
        .select(
            "country_code",
            "as_of",
            date_sub("as_of", "age").alias("reported_date"),
            "known_cases",
            "completeness",
            ratio("known_cases", "completeness").alias("estimated_cases"),
        )
    )
