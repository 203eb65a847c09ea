"""Early warning model for the probability that a laboratory's test positivity is high next week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, greatest, lit, log

from epilake.functions.columns import alias_columns
from epilake.functions.dates import iso_week_label
from epilake.models.forecaster import Forecaster
from epilake.models.linear import LinearModel, fit_log_odds, clip_feature, probability
from epilake.operators.feeds import latest_testing
from epilake.operators.reshape import filter_not_null
from epilake.operators.series import daily_window

HIGH_POSITIVITY_PERCENT = 5
FEATURES = ("margin", "last_change", "change_before")

_SOURCE_KEYS = ("country_code", "testing_data_source")

# Pseudo-count of tests added to each week, shrinking small-sample rates towards the threshold.
_PRIOR_TESTS = 10
_MARGIN_BOUND = 2.0
_CHANGE_BOUND = 1.0


def weekly_examples(raw: DataFrame) -> DataFrame:
    """Build one row of lagged features per laboratory and week that follows a week with tests.

    ``is_high`` is null if the target week has no usable data, e.g. for the upcoming week.
    """
    threshold = HIGH_POSITIVITY_PERCENT / 100
    cases = col("new_cases")
    tests = col("tests_done")
    smoothed_rate = (greatest(cases, lit(0)) + _PRIOR_TESTS * threshold) / (
        tests + float(_PRIOR_TESTS)
    )
    was_high = (
        cases.cast("decimal(19,0)") * 100
        >= tests.cast("decimal(19,0)") * HIGH_POSITIVITY_PERCENT
    )
    margin = clip_feature(log(smoothed_rate / threshold), _MARGIN_BOUND)
    valid_weeks = (
        latest_testing(filter_not_null(raw, "testing_data_source"))
        .filter((tests > 0) & cases.isNotNull())
        .withColumns({"was_high": was_high, "margin": margin})
    )

    def get_value_at_offset(column: str, weeks: int):
        offset_window = daily_window(_SOURCE_KEYS, "week_start").rangeBetween(
            7 * weeks, 7 * weeks
        )
        return F.max(column).over(offset_window)

    history = valid_weeks.withColumns(
        {
            "is_high": get_value_at_offset("was_high", 1),
            "one_back": coalesce(get_value_at_offset("margin", -1), "margin"),
            "two_back": get_value_at_offset("margin", -2),
        }
    )
    prev_margin = col("one_back")
    next_monday = date_add("week_start", 7)
    columns = alias_columns(
        week_start=next_monday,
        year_week=iso_week_label(next_monday),
        last_change=clip_feature(col("margin") - prev_margin, _CHANGE_BOUND),
        change_before=clip_feature(
            prev_margin - coalesce("two_back", prev_margin), _CHANGE_BOUND
        ),
    )
    return history.select(*_SOURCE_KEYS, "is_high", "was_high", "margin", *columns)


def fit(examples: DataFrame) -> LinearModel:
    """Fit a logistic regression on the labelled examples."""
    return fit_log_odds(filter_not_null(examples, "is_high"), FEATURES, "is_high")


def forecast(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Score the examples, replacing their features with the ``probability`` of high positivity."""
    passthrough_columns = [*_SOURCE_KEYS, "year_week", "is_high", "was_high"]
    return examples.select(
        *passthrough_columns, probability(model).alias("probability")
    )


POSITIVITY_FORECASTER = Forecaster(
    start="week_start",
    period_days=7,
    outcome="is_high",
    examples=weekly_examples,
    fit=fit,
    forecast=forecast,
)
