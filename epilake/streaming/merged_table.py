"""A partitioned Parquet table that merges each batch of changes exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from epilake.session import limit_listing_parallelism, get_task_slots
from epilake.sources.storage import Storage, validate_path_segment


@dataclass(frozen=True)
class MergedTable:
    """A copy-on-write table in ``folder``, where a merge rewrites only the affected partitions.

    ``combine`` reduces rows of the table's schema to the rows to keep, for example by summing per
    key. It is applied first to the changes and then to their union with the existing rows. The
    ``partition`` column must be non-null and of bounded cardinality, such as days or months.

    Partition overwrites are not atomic, and the merge reads the same partitions it overwrites. The
    new data is therefore fully written to a pending directory first and marked as staged. If the
    overwrite fails, the next merge retries it from there. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    partition: str
    combine: Callable[[DataFrame], DataFrame]
    small_partitions: bool = False

    @property
    def checkpoint(self) -> str:
        """Checkpoint location for the stream writing to this table, which determines batch IDs."""
        return f"{self.folder}/checkpoint"

    def read(self) -> DataFrame:
        """Read the table, which is empty before the first merge."""
        return self._read("data") if self._has_rows() else self._read()

    def merge(self, changes: DataFrame, batch_id: str | int) -> None:
        """Merge a batch of changes, unless ``batch_id`` has already been committed."""
        storage = Storage(self.spark)
        batch_id = validate_path_segment(batch_id)
        self._apply_staged()
        if storage.exists(f"{self.folder}/applied/{batch_id}"):
            return
        reduced = self.combine(changes.select(*self.schema.names))
        if self._has_rows():
            self._stage(reduced, batch_id)
            self._apply_staged()
        else:
            self._write(self._clustered(reduced), "data", "static")
            storage.touch(f"{self.folder}/applied/{batch_id}")

    def _has_rows(self) -> bool:
        return Storage(self.spark).exists(f"{self.folder}/applied")

    def _stage(self, changes: DataFrame, batch_id: str) -> None:
        changes.persist()
        try:
            affected_partitions = [
                value
                for (value,) in changes.select(self.partition).distinct().collect()
            ]
            existing = self._read("data").filter(
                col(self.partition).isin(affected_partitions)
            )
            merged = self.combine(existing.unionByName(changes))
            self._write(self._clustered(merged), "pending", "static")
        finally:
            changes.unpersist()
        Storage(self.spark).touch(f"{self.folder}/staged/{batch_id}")

    def _apply_staged(self) -> None:
        storage = Storage(self.spark)
        for batch_id in storage.names(f"{self.folder}/staged"):
            self._write(self._read("pending"), "data", "dynamic")
            storage.rename(
                f"{self.folder}/staged/{batch_id}", f"{self.folder}/applied/{batch_id}"
            )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows into few files, splitting large partitions and spreading small ones over tasks."""
        if self.small_partitions:
            return df.repartition(get_task_slots(self.spark), self.partition)
        return df.hint("rebalance", self.partition)

    def _read(self, *subdirs: str) -> DataFrame:
        paths = [f"{self.folder}/{subdir}" for subdir in subdirs]
        with limit_listing_parallelism(self.spark):
            return (
                self.spark.read.schema(self.schema)
                .parquet(*paths)
                .select(*self.schema.names)
            )

    def _write(self, df: DataFrame, subdir: str, overwrite_mode: str) -> None:
        df.write.option("partitionOverwriteMode", overwrite_mode).parquet(
            f"{self.folder}/{subdir}", mode="overwrite", partitionBy=self.partition
        )
