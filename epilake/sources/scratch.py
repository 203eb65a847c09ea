"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from epilake.sources.storage import Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the checkpoint directory, deleted when the application exits.

    If no checkpoint directory is set, fall back to the system temp directory in local mode only.
    On a cluster, that would scatter files across the executors' local disks.
    """
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = f"file://{tempfile.gettempdir()}"
    return Storage(spark).make_temporary_folder(root, f"epilake-{label}")


def resolve_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the given job output folder, or a new scratch folder if none is given."""
    return folder or create_scratch_folder(spark, "job")


def store(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite a Parquet folder with ``rows`` and return a DataFrame that reads from it."""
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing Parquet to a scratch folder."""
    return store(rows, create_scratch_folder(rows.sparkSession, label))


def materialize_and_measure(
    rows: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric.alias("measure")), label
    )
    return materialized_df, observation.get["measure"]
