"""Batch input for incremental jobs, from a stream or from a backlog split into deliveries."""

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from epilake.functions.dates import from_micros, to_micros
from epilake.session import session_settings


def run_available_now(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    spark_conf: Mapping[str, str] | None = None,
) -> None:
    """Process all data that has arrived since the last run with this checkpoint, then return.

    After an interruption, Spark replays the unfinished batch with the same batch ID. ``spark_conf``
    applies to this query, which copies the session configuration when it starts.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with session_settings(stream.sparkSession, spark_conf or {}):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def split_into_deliveries(
    feed: DataFrame, num_deliveries: int = 3
) -> Iterator[tuple[str, DataFrame]]:
    """Split a feed into named deliveries that cover equal intervals of landing time."""
    min_ts, max_ts = feed.agg(
        to_micros(F.min("landed_at")), to_micros(F.max("landed_at"))
    ).first()
    if min_ts is None:
        return
    interval = (max_ts - min_ts) // num_deliveries + 1
    for start in range(min_ts, max_ts + 1, interval):
        since = from_micros(lit(start))
        until = from_micros(lit(start + interval - 1))
        yield f"since{start}", feed.filter(col("landed_at").between(since, until))
