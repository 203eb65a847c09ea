"""Segment each country's case curve into epidemic waves."""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, greatest, lit, max_by, struct, unix_date

from epilake.functions.measures import PER_100, ratio_if_positive
from epilake.operators.feeds import aggregate_country_days
from epilake.operators.series import daily_window, fill_missing_days
from epilake.session import ship_package, get_task_slots


def detect_epidemic_waves(
    raw: DataFrame,
    smoothing_days: int = 21,
    min_drop_ratio: float = 0.5,
    min_prominence: float = 5,
) -> DataFrame:
    """Detect each country's waves, with their start, peak, end, size and case fatality rate.

    The curve is the centred moving average of daily cases, with missing days filled with 0. Two
    peaks are separate waves if the trough between them is below each by at least ``min_drop_ratio``
    of its height and ``min_prominence`` cases a day. Waves do not overlap, and exclude leading and
    trailing days where the curve is 0. ``is_over`` is true once the curve has dropped that far from
    the wave's peak.
    """
    ship_package(raw.sparkSession)
    daily_counts = aggregate_country_days(raw).repartition(
        get_task_slots(raw.sparkSession), "country_code"
    )
    smoothing_window = daily_window(["country_code"]).rowsBetween(
        -(smoothing_days // 2), smoothing_days // 2
    )
    curves = fill_missing_days(
        daily_counts, ["country_code"], ["cases", "deaths"]
    ).withColumn("level", greatest(avg("cases").over(smoothing_window), lit(0.0)))
    # Each group fits in memory: a country has one row per day, however large the feed is.
    wave_days = curves.groupBy("country_code").applyInPandas(
        lambda curve: _label_waves(curve, min_drop_ratio, min_prominence),
        f"{curves.schema.toDDL()}, wave int, is_over boolean",
    )
    earliest_peak_key = struct("level", -unix_date("reported_date"))
    return (
        wave_days.groupBy("country_code", "wave", "is_over")
        .agg(
            F.min("reported_date").alias("start_date"),
            max_by("reported_date", earliest_peak_key).alias("peak_date"),
            F.max("reported_date").alias("end_date"),
            F.max("level").alias("peak_daily_cases"),
            F.sum("cases").alias("cases"),
            F.sum("deaths").alias("deaths"),
        )
        .withColumn(
            "deaths_per_100_cases", ratio_if_positive("deaths", "cases", PER_100)
        )
    )


def _label_waves(
    curve: pd.DataFrame, min_drop_ratio: float, min_prominence: float
) -> pd.DataFrame:
    """Label each day with its wave number, and drop the days outside any wave."""
    curve = curve.sort_values("reported_date", ignore_index=True).assign(
        wave=0, is_over=False
    )
    levels = curve["level"].to_numpy()
    boundaries = _find_wave_boundaries(levels.tolist(), min_drop_ratio, min_prominence)
    for wave_number, (start, stop, is_over) in enumerate(boundaries, start=1):
        nonzero_days = start + levels[start:stop].nonzero()[0]
        curve.loc[nonzero_days[0] : nonzero_days[-1], ["wave", "is_over"]] = (
            wave_number,
            is_over,
        )
    return curve[curve["wave"] > 0]


def _find_wave_boundaries(
    levels: Sequence[float], min_drop_ratio: float, min_prominence: float
) -> Iterator[tuple[int, int, bool]]:
    """Yield each wave's start index, exclusive stop index, and whether the wave is over."""

    def is_prominent(high: float, low: float) -> bool:
        return high > low and high - low >= max(min_drop_ratio * high, min_prominence)

    start = peak = trough = 0
    for day, level in enumerate(levels):
        has_dropped = is_prominent(levels[peak], levels[trough])
        if has_dropped and is_prominent(level, levels[trough]):
            yield start, trough + 1, True
            start, peak, trough = trough + 1, day, day
        elif level > levels[peak]:
            peak = trough = day
        elif level <= levels[trough]:
            trough = day
    if is_prominent(levels[peak], 0):
        yield start, len(levels), is_prominent(levels[peak], levels[trough])
