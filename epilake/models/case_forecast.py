"""Forecast each source's cases one week ahead from the trend over its last two weeks."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    greatest,
    lag,
    lead,
    least,
    lit,
    sort_array,
    struct,
    weekday,
    when,
)

from epilake.functions.columns import alias_columns
from epilake.functions.dates import to_utc_date
from epilake.functions.parsing import to_date
from epilake.models.forecaster import Forecaster
from epilake.models.linear import (
    LinearModel,
    fit_growth,
    predict_count,
    clip_feature,
    log_count,
)
from epilake.operators.feeds import (
    CASE_SOURCE_KEYS,
    CASES,
    case_counts,
    aggregate_daily_source_cases,
)
from epilake.operators.reshape import (
    pivot_sums,
    filter_not_null,
    with_columns_evaluated_once,
)
from epilake.operators.series import daily_window
from epilake.sources.scratch import materialize

FEATURES = ("growth", "weekend_growth", "tilt", "median_gap", "baseline")

_DAY_COLUMNS = tuple(f"day{number}" for number in range(1, 8))

# A source with no reports for this many days is considered inactive.
_RECENT_DAYS = 14

# A daily count above this multiple of the weekly median, plus the allowance, is treated as backlog.
_BACKLOG_FACTOR = 2.5
_BACKLOG_ALLOWANCE = 5
_FEATURE_BOUND = 1.5


def weekly_examples(raw: DataFrame, first_weekday: int = 0) -> DataFrame:
    """Build one feature row per source and week that follows two fully reported weeks.

    ``actual_cases`` is null if the target week is not fully reported, e.g. for the upcoming week.
    Weeks start on ``first_weekday``, which is 0 for Monday.
    """
    source_window = daily_window(CASE_SOURCE_KEYS, "first_date")
    with_adjacent_weeks = _aggregate_complete_weeks(raw, first_weekday).withColumns(
        {
            "before": lag("week").over(source_window),
            "after": lead("week").over(source_window),
        }
    )
    level = col("week.level")
    trend_features = {
        "growth": level - col("before.level"),
        "weekend_growth": col("week.weekend") - col("before.weekend"),
        "tilt": col("week.weekend") - level,
        "median_gap": col("week.median") - level,
    }
    has_next_week = datediff("after.first_date", "first_date") == 7
    columns = alias_columns(
        week_start=date_add("first_date", 7),
        actual_cases=when(has_next_week, col("after.cases")),
        previous_cases="week.cases",
        baseline=level,
        **{
            name: clip_feature(value, _FEATURE_BOUND)
            for name, value in trend_features.items()
        },
    )
    consecutive_weeks = with_adjacent_weeks.filter(
        datediff("first_date", "before.first_date") == 7
    )
    return consecutive_weeks.select(*CASE_SOURCE_KEYS, *columns)


def fit(examples: DataFrame) -> LinearModel:
    """Fit the growth model on the labelled examples."""
    return fit_growth(
        filter_not_null(examples, "actual_cases"), FEATURES, "actual_cases"
    )


def forecast(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Score the examples, replacing their feature columns with ``forecast_cases``."""
    passthrough_columns = [
        *CASE_SOURCE_KEYS,
        "week_start",
        "actual_cases",
        "previous_cases",
    ]
    return examples.select(
        *passthrough_columns, predict_count(model).alias("forecast_cases")
    )


def _aggregate_complete_weeks(raw: DataFrame, first_weekday: int) -> DataFrame:
    """Compute total cases and backlog-capped log levels per source and fully reported ``week``."""
    counts = case_counts(filter_not_null(raw, *CASE_SOURCE_KEYS), [CASES])
    by_weekday = pivot_sums(
        counts.withColumn(
            "weekday", (weekday("reported_date") + 7 - first_weekday) % 7
        ),
        [*CASE_SOURCE_KEYS, date_sub("reported_date", "weekday").alias("first_date")],
        on="weekday",
        value="amount",
        columns=dict(enumerate(_DAY_COLUMNS)),
    )
    median = sort_array(array(*_DAY_COLUMNS))[3].cast("double")
    summary = alias_columns(
        cases=sum(map(col, _DAY_COLUMNS)),
        level=_weekly_log_level(_DAY_COLUMNS),
        weekend=_weekly_log_level(_DAY_COLUMNS[-3:]),
        median=log_count(7 * col("median")),
    )
    complete_weeks = with_columns_evaluated_once(
        filter_not_null(by_weekday, *_DAY_COLUMNS), median=median
    )
    week = struct("first_date", *summary).alias("week")
    return complete_weeks.select(*CASE_SOURCE_KEYS, "first_date", week)


def _weekly_log_level(day_columns: tuple[str, ...]) -> Column:
    upper_bound = _BACKLOG_FACTOR * col("median") + _BACKLOG_ALLOWANCE
    clipped = [greatest(least(col(day), upper_bound), lit(0)) for day in day_columns]
    return log_count(sum(clipped) * 7 / len(day_columns))


CASE_FORECASTER = Forecaster(
    start="week_start",
    period_days=7,
    outcome="actual_cases",
    examples=weekly_examples,
    fit=fit,
    forecast=forecast,
)


def coming_cases(
    raw: DataFrame, model_folder: str, as_of: date | None = None
) -> DataFrame:
    """Forecast each source's cases for the seven days after ``as_of``, from all history up to then.

    ``as_of`` defaults to the latest date reported by any source, ignoring reports that were
    future-dated when they landed. ``basis`` identifies the forecast method:

    ``model``        the source reported each of the last 14 days
    ``recent_mean``  it reported some of them, and the forecast is seven times their mean
    ``silent``       it reported none, and the forecast is null
    """
    as_of = as_of or _get_latest_reported_date(raw)
    week_start = as_of + timedelta(1)
    history = raw.filter(to_date("date") <= as_of)
    examples = materialize(weekly_examples(history, week_start.weekday()), "examples")
    model = CASE_FORECASTER.stored_model(examples, model_folder)
    predictions = forecast(examples.filter(col("week_start") == week_start), model)

    is_recent = datediff(lit(as_of), "reported_date") < _RECENT_DAYS
    recent_aggs = alias_columns(
        last_reported_date=F.max("reported_date"),
        usual_cases=7 * avg(when(is_recent, greatest(CASES, lit(0)))),
    )
    source_stats = (
        aggregate_daily_source_cases(history)
        .groupBy(*CASE_SOURCE_KEYS)
        .agg(*recent_aggs)
    )
    basis = (
        when(col("forecast_cases").isNotNull(), "model")
        .when(col("usual_cases").isNotNull(), "recent_mean")
        .otherwise("silent")
    )
    columns = alias_columns(
        week_start=lit(week_start),
        last_reported_date="last_reported_date",
        basis=basis,
        forecast_cases=coalesce("forecast_cases", "usual_cases"),
    )
    return source_stats.join(predictions, list(CASE_SOURCE_KEYS), "left").select(
        *CASE_SOURCE_KEYS, *columns
    )


def _get_latest_reported_date(raw: DataFrame) -> date:
    counts = case_counts(filter_not_null(raw, *CASE_SOURCE_KEYS), [CASES])
    valid_date = when(
        col("reported_date") <= to_utc_date("landed_at"), col("reported_date")
    )
    return counts.agg(F.max(valid_date)).first()[0] or date.today()
