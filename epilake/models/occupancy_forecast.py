"""Forecast each source's bed occupancy seven days ahead from its recent trend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, date_add, lead, when

from epilake.functions.columns import alias_columns
from epilake.models.forecaster import Forecaster
from epilake.models.linear import (
    LinearModel,
    fit_growth,
    predict_count,
    clip_feature,
    log_count,
)
from epilake.operators.feeds import HOSPITAL, revised_levels
from epilake.operators.reshape import filter_not_null, union_all
from epilake.operators.series import daily_window
from epilake.sources.scratch import materialize

HORIZON_DAYS = 7

_SOURCE_KEYS = ("country", "source")

# Window frames, as day offsets from the date the forecast is made. The baseline is the mean
# occupancy over the first frame, and each feature compares the mean over its own frame with it.
_BASELINE_SPAN = (-2, 0)
_FEATURE_SPANS = {"today": (0, 0), "days_ago": (-6, -3), "week_ago": (-10, -7)}
_FEATURE_BOUND = 1.0

FEATURES = tuple(_FEATURE_SPANS)


def daily_examples(raw: DataFrame) -> DataFrame:
    """Build one feature row per source and ``target_date`` with reports 7 and 14 days earlier.

    ``actual_level`` is null if the target date has no reported occupancy, e.g. for future dates.
    """
    return filter_not_null(_build_report_features(raw), "earlier_level")


def _build_report_features(raw: DataFrame) -> DataFrame:
    """Build one feature row per occupancy report. An empty window frame is treated as no change."""
    source_window = daily_window(_SOURCE_KEYS)
    # Sources send -1 as a sentinel for "unknown"; exclude it so it does not bias the means.
    valid_beds = when(col("beds") >= 0, col("beds"))
    spans = {"recent": _BASELINE_SPAN, **_FEATURE_SPANS}
    rolling_means = {
        name: avg(valid_beds).over(source_window.rangeBetween(*span))
        for name, span in spans.items()
    }
    offset_levels = {
        name: F.max("beds").over(source_window.rangeBetween(offset, offset))
        for name, offset in {
            "actual_level": HORIZON_DAYS,
            "earlier_level": -HORIZON_DAYS,
        }.items()
    }
    history = revised_levels(raw, [HOSPITAL]).withColumns(rolling_means | offset_levels)

    recent_mean = coalesce(*spans)
    features = {
        name: clip_feature(
            log_count(coalesce(name, recent_mean)) - log_count(recent_mean),
            _FEATURE_BOUND,
        )
        for name in FEATURES
    }
    columns = alias_columns(
        target_date=date_add("reported_date", HORIZON_DAYS),
        actual_level="actual_level",
        previous_level="beds",
        earlier_level="earlier_level",
        is_latest=lead("reported_date").over(source_window).isNull(),
        baseline=log_count(recent_mean),
        **features,
    )
    return history.select(*_SOURCE_KEYS, *columns)


def fit(examples: DataFrame) -> LinearModel:
    """Fit the growth model on the examples with a known, non-negative ``actual_level``."""
    return fit_growth(
        examples.filter(col("actual_level") >= 0), FEATURES, "actual_level"
    )


def forecast(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Score the examples, replacing their feature columns with ``forecast_level``."""
    passthrough_columns = [
        *_SOURCE_KEYS,
        "target_date",
        "actual_level",
        "previous_level",
    ]
    return examples.select(
        *passthrough_columns, predict_count(model).alias("forecast_level")
    )


OCCUPANCY_FORECASTER = Forecaster(
    start="target_date",
    period_days=1,
    outcome="actual_level",
    examples=daily_examples,
    fit=fit,
    forecast=forecast,
)


def coming_occupancy(raw: DataFrame, model_folder: str) -> DataFrame:
    """Forecast each source's occupancy seven days after its latest report, training on all history.

    Returns one row per source and country that it reports beds for. A source that has never sent a
    usable value for a named country gets a single row with a null date and forecast.
    """
    report_features = materialize(_build_report_features(raw), "examples")
    model = OCCUPANCY_FORECASTER.stored_model(
        filter_not_null(report_features, "earlier_level"), model_folder
    )
    predictions = forecast(report_features.filter("is_latest"), model).drop(
        "actual_level"
    )
    sources = (
        filter_not_null(raw, "source")
        .groupBy("source")
        .agg(F.min("country").alias("country"))
    )
    return union_all(predictions, sources.join(predictions, "source", "left_anti"))
