"""Row counts per feed over tumbling windows of landing time."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from epilake.operators.reshape import union_all
from epilake.sources.scratch import store
from epilake.sources.storage import Storage
from epilake.streaming.batches import run_available_now

DEFAULT_WINDOW_SIZE = timedelta(hours=24)
DEFAULT_WINDOW_OFFSET = timedelta(minutes=18, seconds=3)

# Each state store partition writes files in every batch, and the state gains only a few rows a day.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


def union_landings(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union all feeds into rows of ``dataset``, ``source`` and ``landed_at``."""
    return union_all(*[_select_landings(name, feed) for name, feed in feeds.items()])


def count_landings(
    feeds: Mapping[str, DataFrame],
    size: timedelta = DEFAULT_WINDOW_SIZE,
    offset: timedelta = DEFAULT_WINDOW_OFFSET,
) -> DataFrame:
    """Count batch or streaming rows per feed and window. Windows start ``offset`` after 00:00 UTC."""
    window = F.window(
        "landed_at", _format_interval(size), startTime=_format_interval(offset % size)
    )
    grouped = union_landings(feeds).groupBy("dataset", window)
    counts = grouped.agg(
        count("*").alias("row_count"),
        count_if(col("source").isNull()).alias("rows_without_source"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    bounds = [
        col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return counts.select("dataset", *bounds, *counts.columns[2:])


def update_landing_windows(
    streams: Mapping[str, DataFrame],
    folder: str,
    size: timedelta = DEFAULT_WINDOW_SIZE,
    offset: timedelta = DEFAULT_WINDOW_OFFSET,
) -> DataFrame:
    """Update the window counts with new rows and return the persisted counts for all windows.

    The state store holds one small row per feed and window, so state is never evicted. A watermark
    would drop out-of-order rows and hold back the last window.
    """
    counts = count_landings(streams, size, offset)
    output_path = f"{folder}/data"
    Storage(counts.sparkSession).make_folder(output_path)
    checkpoint = f"{folder}/checkpoint"
    run_available_now(
        counts,
        checkpoint,
        lambda df, _: store(df, output_path),
        "complete",
        _SMALL_STATE_CONF,
    )
    return counts.sparkSession.read.schema(counts.schema).parquet(output_path)


def _select_landings(name: str, feed: DataFrame) -> DataFrame:
    source_col = "source" if "source" in feed.columns else "testing_data_source"
    return feed.select(
        lit(name).alias("dataset"), col(source_col).alias("source"), "landed_at"
    )


def _format_interval(duration: timedelta) -> str:
    return f"{duration // timedelta(microseconds=1)} microseconds"
