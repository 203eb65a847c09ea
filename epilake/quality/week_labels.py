"""Find week labels missing from the calendar. The weekly jobs silently drop these rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract, when

from epilake.functions.columns import alias_columns
from epilake.functions.dates import iso_week_monday, week_label
from epilake.operators.feeds import ADMISSIONS
from epilake.operators.lookups import join_lookup, add_week_labels
from epilake.operators.reshape import union_all, with_columns_evaluated_once

_LENIENT_LABEL_PATTERN = r"\A *([0-9]{4})-?[Ww]([0-9]{1,2}) *\z"


def find_unmatched_weeks(
    hospital: DataFrame, testing: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return each weekly feed's unmatched week labels, with the dropped row count and a reason.

    ``beyond_calendar``  a valid ISO week; the calendar needs extending
    ``misspelt``         a malformed label; ``intended`` holds the normalized form
    ``no_such_week``     the label is missing or is not a valid ISO week
    """

    def count_rows_by_week(dataset: str, df: DataFrame) -> DataFrame:
        agg_exprs = alias_columns(
            row_count=count("*"), last_landed_at=F.max("landed_at")
        )
        return df.groupBy(lit(dataset).alias("dataset"), "year_week").agg(*agg_exprs)

    admissions = hospital.filter(col("indicator").isin(*ADMISSIONS.values()))
    label_counts = union_all(
        count_rows_by_week("raw_hospital", admissions),
        count_rows_by_week("raw_testing", testing),
    )
    unmatched = join_lookup(
        label_counts, "year_week", add_week_labels(calendar), "left_anti"
    )

    year, week = (
        regexp_extract("year_week", _LENIENT_LABEL_PATTERN, group) for group in (1, 2)
    )
    intended = col("intended")
    reason = (
        when(intended == col("year_week"), "beyond_calendar")
        .when(intended.isNotNull(), "misspelt")
        .otherwise("no_such_week")
    )
    return (
        with_columns_evaluated_once(unmatched, intended=week_label(year, week))
        .withColumn("intended", when(iso_week_monday(intended).isNotNull(), intended))
        .withColumn("reason", reason)
    )
