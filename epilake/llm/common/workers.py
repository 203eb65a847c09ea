"""Session setup for running the operators' Python code on executors."""

from pyspark.sql import SparkSession

from epilake.llm.common.arrays import SLICE_BYTES
from epilake.session import set_conf_if_unset, ship_package

# Spark closes a batch only after a row exceeds this limit, so leave headroom to fit in one slice.
_BATCH_BYTES = SLICE_BYTES * 7 // 8


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and lower the Arrow batch size unless it is already set.

    Spark's default batch size is intended for short rows. With long texts, each task would hold
    several 64 MB copies off-heap, and both the JVM and the Python worker would retain that memory.
    """
    ship_package(spark)
    set_conf_if_unset(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    )
