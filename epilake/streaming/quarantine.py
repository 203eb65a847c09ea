"""Quarantine storage for rows rejected by incremental jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epilake.sources.storage import Storage, validate_path_segment


@dataclass(frozen=True)
class Quarantine:
    """A table of rejected rows, partitioned by delivery so that replays are idempotent."""

    spark: SparkSession
    folder: str
    schema: StructType

    def keep(self, rejected_df: DataFrame, delivery_id: str | int) -> None:
        """Write a delivery's rejected rows, overwriting its partition."""
        rejected_df.write.parquet(
            f"{self.folder}/delivery={validate_path_segment(delivery_id)}",
            mode="overwrite",
        )

    def read(self) -> DataFrame:
        """Return all quarantined rows, including the ``delivery`` partition column."""
        Storage(self.spark).make_folder(self.folder)
        schema_ddl = f"{self.schema.toDDL()}, delivery string"
        return self.spark.read.schema(schema_ddl).parquet(self.folder)
