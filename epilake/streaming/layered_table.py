"""A merge-on-read table that adds each batch of changes as a layer without reading existing data."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epilake.sources.storage import Storage, validate_path_segment

LAYERS_PER_LEVEL = 8


@dataclass(frozen=True)
class LayeredTable:
    """An LSM-style table in ``folder``, for batches that update keys across the whole key range.

    ``combine`` reduces rows of the table's schema to one per key and is applied to the layers on
    read. Every eighth batch is compacted with the previous seven into one layer at the next level,
    every 64th compacts two levels, and so on. The active layers therefore correspond to the octal
    digits of the batch count, and a row is rewritten only once per level.

    A layer is always written to an inactive directory and then committed with a marker file, so an
    interrupted merge leaves the table unchanged. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]

    @property
    def checkpoint(self) -> str:
        """Checkpoint location for the stream writing to this table, which determines batch IDs."""
        return f"{self.folder}/checkpoint"

    def read(self) -> DataFrame:
        """Read the table, which is empty before the first merge."""
        layers = self._read(_get_active_layers(len(self._batches())))
        return self.combine(layers).select(*self.schema.names)

    def merge(
        self, changes: DataFrame, batch_id: str | int, combined: bool = False
    ) -> None:
        """Merge a batch of changes, unless ``batch_id`` has already been committed.

        Changes that are already ``combined`` are shuffled only during compaction.
        """
        batch_id = validate_path_segment(batch_id)
        committed = self._batches()
        if batch_id in committed:
            return
        layers_before = _get_active_layers(len(committed))
        layers_after = _get_active_layers(len(committed) + 1)
        (new_layer,) = layers_after - layers_before
        df = self._read(layers_before - layers_after).unionByName(
            changes.select(*self.schema.names)
        )
        if layers_before - layers_after or not combined:
            df = self.combine(df)
        df.write.parquet(f"{self.folder}/layers/{new_layer}", mode="overwrite")
        Storage(self.spark).touch(f"{self.folder}/merged/{batch_id}")

    def _batches(self) -> list[str]:
        return Storage(self.spark).names(f"{self.folder}/merged")

    def _read(self, layers: set[str]) -> DataFrame:
        paths = [f"{self.folder}/layers/{layer}" for layer in sorted(layers)]
        return self.spark.read.schema(self.schema).parquet(*paths)


def _get_active_layers(batch_count: int) -> set[str]:
    layers, level = set(), 0
    while batch_count:
        batch_count, layer_count = divmod(batch_count, LAYERS_PER_LEVEL)
        layers |= {f"{level}-{slot}" for slot in range(layer_count)}
        level += 1
    return layers
