"""Append-only history for incremental jobs, partitioned by date so that reads can be pruned."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.types import StructType

from epilake.session import limit_listing_parallelism
from epilake.sources.scratch import materialize_and_measure
from epilake.sources.storage import Storage

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only Parquet table partitioned by the date column ``day``.

    Appends are not idempotent, so readers must tolerate duplicates from replays.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    day: str

    def with_days(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Materialize a batch and return it with its distinct partition dates."""
        partition_value = coalesce(col(self.day).cast("string"), lit(_NULL_PARTITION))
        return materialize_and_measure(df, "batch", collect_set(partition_value))

    def stored(self, dates: Iterable[str]) -> list[str]:
        """Return the subset of ``dates`` that already have a partition."""
        partition_dirs = set(Storage(self.spark).names(self.folder))
        return sorted(
            {date for date in dates if f"{self.day}={date}" in partition_dirs}
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, rebalancing by date to avoid small files."""
        rebalanced = df.select(*self.schema.names).hint("rebalance", self.day)
        rebalanced.write.parquet(self.folder, mode="append", partitionBy=self.day)

    def read(self, dates: Iterable[str]) -> DataFrame:
        """Read the partitions for ``dates`` without listing files in any other partition."""
        existing_dates = self.stored(dates)
        reader = self.spark.read.schema(self.schema)
        if existing_dates:
            reader = reader.option("basePath", self.folder)
        with limit_listing_parallelism(self.spark):
            df = reader.parquet(
                *(f"{self.folder}/{self.day}={date}" for date in existing_dates)
            )
        return df.select(*self.schema.names)
