"""Estimation of the reproduction number: the mean number of secondary infections per case."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, row_number, sqrt

from epilake.functions.columns import alias_columns
from epilake.operators.feeds import CASES, aggregate_known_country_days
from epilake.operators.series import daily_window, fill_missing_days

_WEEK_DAYS = 7
_INFECTIOUS_DAYS = 14

# The weak gamma prior of Cori et al., American Journal of Epidemiology 178(9), 2013.
_PRIOR_SHAPE = 1
_PRIOR_RATE = 0.2


def estimate_reproduction_number(
    raw: DataFrame,
    countries: DataFrame,
    interval_days: float = 5,
    interval_deviation: float = 2.5,
    min_infectious: float = 12,
) -> DataFrame:
    """Estimate each country's daily reproduction number and standard error over a trailing week.

    The week's ``cases`` are compared with ``infectious``, the sum of earlier cases weighted by a
    gamma-distributed serial interval. Missing days and negative counts are treated as 0. Days with
    insufficient history or fewer than ``min_infectious`` infectious cases are omitted.
    """
    country_window = daily_window(["country_code"])
    week_window = country_window.rowsBetween(1 - _WEEK_DAYS, 0)
    weights = _compute_serial_interval_weights(interval_days, interval_deviation)
    infectious = sum(
        F.lag(CASES, lag, 0).over(country_window) * weight
        for lag, weight in weights.items()
    )
    weekly = (
        fill_missing_days(
            aggregate_known_country_days(raw, countries, [CASES]),
            ["country_code"],
            [CASES],
        )
        .withColumn(CASES, greatest(CASES, lit(0)))
        .withColumns(
            {"infectious": infectious, "history": row_number().over(country_window)}
        )
        .withColumns(
            {name: F.sum(name).over(week_window) for name in (CASES, "infectious")}
        )
        .filter(col("history") >= _INFECTIOUS_DAYS + _WEEK_DAYS)
        .filter(col("infectious") >= min_infectious)
    )
    shape = col(CASES) + _PRIOR_SHAPE
    rate = col("infectious") + _PRIOR_RATE
    estimate_columns = alias_columns(
        reproduction_number=shape / rate, standard_error=sqrt(shape) / rate
    )
    return weekly.select(
        "country_code", "reported_date", CASES, "infectious", *estimate_columns
    )


def _compute_serial_interval_weights(mean: float, stddev: float) -> dict[int, float]:
    """Return the normalized gamma weight of the serial interval for each lag in days."""
    shape = (mean / stddev) ** 2
    scale = stddev**2 / mean
    lags = range(1, _INFECTIOUS_DAYS + 1)
    density = [lag ** (shape - 1) * math.exp(-lag / scale) for lag in lags]
    return {lag: value / sum(density) for lag, value in zip(lags, density)}
