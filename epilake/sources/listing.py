"""Recursive file listing that supports arbitrary file names.

Spark's own listing skips names starting with ``_`` or ``.``, and its readers fail on colons and
infer the codec from the extension. Publishers choose their own file names, so these restrictions
must not apply.
"""

import re
import threading
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from epilake.functions.dates import from_micros
from epilake.session import session_settings, ship_package
from epilake.sources.storage import Storage
from epilake.sources.task_files import TaskFolder

# Auxiliary files left by Spark's writers: markers, checksums and uncommitted task output.
_WRITER_FILES = re.compile(
    r"(^|/)(\.(_SUCCESS|part-\d{5,}-[0-9a-f-]{36}[^/]*)\.crc$|_temporary/\d+/(_temporary/|task_))"
)
_LOCAL_RELATION_THRESHOLD_SETTING = "spark.sql.execution.arrow.localRelationThreshold"
_create_dataframe_lock = threading.Lock()


class Listing(NamedTuple):
    """File metadata (``file``, ``size``, ``landed_at``) and a handle for opening files in tasks.

    ``file`` is the path relative to the folder, and ``landed_at`` is the modification time.
    """

    folder: TaskFolder
    files: DataFrame
    total_bytes: int


def list_files(spark: SparkSession, folder: str) -> Listing:
    """List files recursively. As with Spark's file sources, the driver holds only metadata."""
    ship_package(spark)
    task_folder = TaskFolder(Storage(spark).uri(folder))
    file_system, root = task_folder.location
    file_infos = {
        info.path.removeprefix(f"{root}/"): info
        for info in file_system.get_file_info(fs.FileSelector(root, recursive=True))
        if info.is_file and not _WRITER_FILES.search(info.path)
    }
    columns = {
        "file": pa.array(list(file_infos), pa.string()),
        "size": pa.array([info.size for info in file_infos.values()], pa.int64()),
        "landed_at": pa.array(
            [info.mtime_ns // 1000 for info in file_infos.values()], pa.int64()
        ),
    }
    # Avoid a local relation: Spark would use the listing's size as its estimate for the rows read
    # from the files, and broadcast them.
    with _create_dataframe_lock, session_settings(
        spark, {_LOCAL_RELATION_THRESHOLD_SETTING: "0"}
    ):
        files_df = spark.createDataFrame(pa.table(columns))
    timestamped_df = files_df.withColumn("landed_at", from_micros("landed_at"))
    return Listing(
        task_folder, timestamped_df, sum(info.size for info in file_infos.values())
    )
