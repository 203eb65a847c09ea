"""Folder and marker file operations on any file system accessible to the Spark session."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def validate_path_segment(name: str | int) -> str:
    """Validate that a run or delivery name is a safe path segment and return it as a string."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", str(name)):
        raise ValueError(
            f"{name!r} may hold only letters, digits, points, dashes and underscores"
        )
    return str(name)


class Storage:
    """Metadata-only file system operations using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._path_type(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified path.

        Spark SQL would resolve a relative path against the warehouse directory.
        """
        file_system, hadoop_path = self._resolve(path)
        return file_system.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Return the path as an absolute URI that resolves the same way on every node."""
        file_system, hadoop_path = self._resolve(path)
        return file_system.makeQualified(hadoop_path).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        file_system, hadoop_path = self._resolve(path)
        return file_system.exists(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        file_system, hadoop_path = self._resolve(folder)
        if not file_system.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents if they do not exist."""
        file_system, hadoop_path = self._resolve(folder)
        file_system.mkdirs(hadoop_path)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        file_system, hadoop_path = self._resolve(folder)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        return folder

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        file_system, hadoop_path = self._resolve(path)
        file_system.create(hadoop_path).close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file, creating the target's parent folder if needed."""
        file_system, hadoop_path = self._resolve(target)
        file_system.mkdirs(hadoop_path.getParent())
        if not file_system.rename(self._path_type(source), hadoop_path):
            raise OSError(f"could not rename {source} to {target}")
