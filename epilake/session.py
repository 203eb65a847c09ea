"""SparkSession creation and configuration, and package distribution to Python workers."""

import threading
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_PACKAGE_DIR = Path(__file__).parent
_contexts_with_package = WeakSet()
_ship_lock = threading.Lock()

_FEED_SPLIT_BYTES = 16 << 20
_FEED_PARTITION_BYTES = 8 << 20


def build_session(app_name: str = "epilake") -> SparkSession:
    """Get or create the CLI session. Master, memory and storage come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block.

    Overrides are visible to other threads, so use this only for settings that cannot affect results.
    """
    current_values = {key: spark.conf.get(key, None) for key in settings}
    values_to_restore = {
        key: value for key, value in current_values.items() if value != settings[key]
    }
    for key in values_to_restore:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in values_to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def set_conf_if_unset(spark: SparkSession, key: str, value: str) -> None:
    """Override a Spark default for the rest of the session, unless the user has set the key."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def force_skew_join_optimization(spark: SparkSession) -> None:
    """Let AQE split skewed partitions even if that adds a shuffle, which it avoids by default."""
    set_conf_if_unset(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Use it to explicitly repartition small but compute-heavy inputs that must not be coalesced.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def split_bytes(spark: SparkSession) -> int:
    """Return the maximum file split size per task, in bytes."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def full_feed_job_config(spark: SparkSession) -> AbstractContextManager:
    """Temporarily use small partitions and zstd for a job that sorts, groups or writes a full feed.

    Feed text is highly repetitive, so files and shuffle data decompress to 20x their size, and
    default-sized partitions would spill. Smaller sizes and a codec set by the user are preserved.
    """
    limits = {
        "spark.sql.files.maxPartitionBytes": _FEED_SPLIT_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _FEED_PARTITION_BYTES,
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    sizes = {
        key: str(min(limit, parse_bytes(spark.conf.get(key))))
        for key, limit in limits.items()
    }
    codec_key = "spark.sql.parquet.compression.codec"
    return session_settings(
        spark, sizes | {codec_key: spark.conf.get(codec_key, "zstd")}
    )


def with_small_tasks(spark: SparkSession, max_split_bytes: int) -> SparkSession:
    """Clone the session with file splits capped at ``max_split_bytes`` and small shuffle partitions.

    The clone inherits all other settings and any smaller sizes. The original session is unchanged.
    """
    limits = {
        "spark.sql.files.maxPartitionBytes": max_split_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _FEED_PARTITION_BYTES,
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, limit in limits.items():
        session.conf.set(key, str(min(limit, parse_bytes(spark.conf.get(key)))))
    return session


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap partition discovery parallelism at the number of task slots.

    By default, Spark launches one listing task per partition directory.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_task_slots(spark)
        )
    }
    return session_settings(spark, settings)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they don't need it installed."""
    context = spark.sparkContext
    with _ship_lock:
        if context in _contexts_with_package:
            return
        archive = (
            Path(SparkFiles.getRootDirectory())
            / "outgoing"
            / f"{_PACKAGE_DIR.name}-tasks.zip"
        )
        archive.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                zip_file.write(module, module.relative_to(_PACKAGE_DIR.parent))
        context.addPyFile(str(archive))
        _contexts_with_package.add(context)
