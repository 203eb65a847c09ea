"""Incremental loading of case rows, gated on the success of their ingestion window."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from epilake import schemas
from epilake.functions.columns import alias_columns
from epilake.functions.measures import sum_where
from epilake.operators.feeds import CASES, DEATHS, case_counts
from epilake.operators.intervals import mark_covered
from epilake.operators.reshape import filter_not_null, union_all
from epilake.schedules.windows import SUCCEEDED
from epilake.sources.lake import Lake
from epilake.sources.storage import Storage, validate_path_segment
from epilake.streaming.batches import run_available_now

_ROW_SCHEMA = schemas.schema(
    country_code=schemas.TEXT,
    source=schemas.TEXT,
    indicator=schemas.TEXT,
    reported_date=schemas.DATE,
    amount=schemas.LONG,
    landed_at=schemas.UTC_TIME,
)
_NO_DELIVERY = ""


def flag_released_rows(
    df: DataFrame, triggers: DataFrame, runs: DataFrame
) -> DataFrame:
    """Add a boolean ``released`` column that marks each row as released or held.

    A row is released if it landed during a window that its source's ingest trigger has run
    successfully at least once.
    """
    ingest_triggers = triggers.filter(col("parent_trigger_id").isNull()).select(
        "trigger_id", "source"
    )
    successful_windows = (
        runs.filter(col("status") == SUCCEEDED)
        .join(ingest_triggers, "trigger_id")
        .select("source", *alias_columns(start="window_start", end="window_end"))
    )
    flagged = mark_covered(df, "landed_at", successful_windows, "source")
    return flagged.withColumnRenamed("covered", "released")


@dataclass(frozen=True)
class GatedCases:
    """Store for released and held case rows in the lake's processed zone.

    Each load writes its newly released and still held rows to a separate folder, then writes a
    commit marker. A load without a marker is ignored and is overwritten by the next load.
    """

    lake: Lake
    triggers: DataFrame
    runs: DataFrame

    def update(self, stream: DataFrame) -> None:
        """Process new rows from the stream, and re-evaluate held rows even if no data arrived."""
        previous_loads = self._loads()
        input_columns = [
            "country_code",
            "source",
            "indicator",
            "date",
            "daily_count",
            "landed_at",
        ]
        run_available_now(
            stream.select(*input_columns),
            self.lake.folder("checkpoints", "gated_cases"),
            self.load,
        )
        if previous_loads and self._loads() == previous_loads:
            self._gate(self.held(), _NO_DELIVERY)

    def load(self, raw: DataFrame, batch_id: str | int) -> None:
        """Load a new batch and re-evaluate the currently held rows.

        A batch whose ID was already committed is skipped, so a rerun creates no duplicates. It only
        releases held rows whose window has since succeeded.
        """
        batch_id = validate_path_segment(batch_id)
        pending_dfs = [self.held()]
        if batch_id not in self._loads().values():
            pending_dfs.append(case_counts(filter_not_null(raw, "country_code")))
        self._gate(union_all(*pending_dfs), batch_id)

    def released(self) -> DataFrame:
        """Return the released rows from all committed loads."""
        return self._read(list(self._loads()), released=True)

    def held(self) -> DataFrame:
        """Return the rows held by the latest committed load."""
        return self._read(list(self._loads())[-1:], released=False)

    def summary(self) -> DataFrame:
        """Count released and held rows, and sum released cases and deaths, per country and date."""
        is_released = col("released")
        sums = {
            name: sum_where(is_released & (col("indicator") == name), "amount")
            for name in (CASES, DEATHS)
        }
        counts = alias_columns(
            released_rows=count_if(is_released), held_rows=count_if(~is_released)
        )
        df = union_all(self.released(), self.held())
        return df.groupBy("country_code", "reported_date").agg(
            *counts, *alias_columns(**sums)
        )

    def _gate(self, df: DataFrame, batch_id: str) -> None:
        load_id = f"{len(self._loads()):08d}"
        flagged = flag_released_rows(
            df.select(*_ROW_SCHEMA.names), self.triggers, self.runs
        )
        writer = flagged.write.option("partitionOverwriteMode", "static")
        writer.parquet(self._folder(load_id), mode="overwrite", partitionBy="released")
        Storage(self.lake.spark).touch(self._folder("_loads", f"{load_id}-{batch_id}"))

    def _folder(self, *segments: str) -> str:
        return self.lake.folder("processed", "gated_cases", *segments)

    def _loads(self) -> dict[str, str]:
        """Map each committed load ID to its batch ID, in load order."""
        markers = Storage(self.lake.spark).names(self._folder("_loads"))
        return dict(marker.split("-", 1) for marker in markers)

    def _read(self, load_ids: list[str], released: bool) -> DataFrame:
        storage = Storage(self.lake.spark)
        partition = f"released={str(released).lower()}"
        folders = filter(
            storage.exists, (self._folder(load_id, partition) for load_id in load_ids)
        )
        df = self.lake.spark.read.schema(_ROW_SCHEMA).parquet(*folders)
        return df.withColumn("released", lit(released))
