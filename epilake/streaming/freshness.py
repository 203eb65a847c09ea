"""Track source freshness across all feeds to detect sources that have stopped delivering."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, datediff, lit

from epilake import schemas
from epilake.functions.columns import alias_columns
from epilake.functions.dates import to_utc_date
from epilake.operators.reshape import filter_not_null
from epilake.streaming.batches import run_available_now
from epilake.streaming.landing_windows import union_landings
from epilake.streaming.layered_table import LayeredTable

_FRESHNESS_SCHEMA = schemas.schema(
    dataset=schemas.TEXT,
    source=schemas.TEXT,
    row_count=schemas.LONG,
    first_landed_at=schemas.UTC_TIME,
    last_landed_at=schemas.UTC_TIME,
)


def update_source_freshness(
    streams: Mapping[str, DataFrame], folder: str, overdue_days: int = 14
) -> DataFrame:
    """Merge new rows into the freshness table and return it with each source's staleness.

    A source that stops reporting can be mistaken for a declining epidemic. ``silent_days`` is
    measured against the feed's latest landing, not wall-clock time, so replays are deterministic.
    """
    increment_columns = alias_columns(
        row_count=lit(1), first_landed_at="landed_at", last_landed_at="landed_at"
    )
    changes = filter_not_null(union_landings(streams), "source").select(
        "dataset", "source", *increment_columns
    )
    table = LayeredTable(
        changes.sparkSession, folder, _FRESHNESS_SCHEMA, _aggregate_by_source
    )
    run_available_now(changes, table.checkpoint, table.merge)

    freshness = table.read()
    latest_per_feed = freshness.groupBy("dataset").agg(
        F.max("last_landed_at").alias("newest")
    )
    silent_days = datediff(to_utc_date("newest"), to_utc_date("last_landed_at"))
    return freshness.join(broadcast(latest_per_feed), "dataset").select(
        *freshness.columns,
        *alias_columns(silent_days=silent_days, is_overdue=silent_days > overdue_days)
    )


def _aggregate_by_source(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dataset", "source").agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )
