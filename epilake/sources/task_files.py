"""File I/O inside Spark tasks, for payloads that must be written byte for byte.

Spark's writers generate their own file names, so named files are written with Arrow filesystems.
"""

import errno
import hashlib
import posixpath
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from epilake.session import ship_package
from epilake.sources.storage import Storage

CHUNK_BYTES = 1 << 20

# Errors caused by the file name. Unlike other errors, these are not retryable.
_NAME_ERRORS = {errno.ENAMETOOLONG, errno.EISDIR, errno.ENOTDIR, errno.EEXIST}


class InvalidFileNameError(Exception):
    """Raised when the filesystem cannot store a file under the given name."""


def iter_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Iterate over the remaining bytes of a stream in chunks of at most ``CHUNK_BYTES``."""
    return iter(partial(stream.read, CHUNK_BYTES), b"")


class TaskFolder:
    """A directory on shared storage with atomic file writes.

    Files are staged in ``work_uri``, which must be on the same filesystem, and then renamed.
    A lost executor or a task retry therefore leaves no partial file behind. Read-only access
    does not require ``work_uri``.
    """

    def __init__(self, uri: str, work_uri: str | None = None):
        self.uri = uri
        self.work_uri = work_uri

    @cached_property
    def location(self) -> tuple[fs.FileSystem, str]:
        """The filesystem and the directory's path within it."""
        return _resolve_filesystem(self.uri)

    @cached_property
    def _work_folder(self) -> str:
        file_system, folder = _resolve_filesystem(self.work_uri)
        file_system.create_dir(folder)
        return folder

    def read(self, name: str) -> Iterator[bytes]:
        """Yield the contents of a file in chunks."""
        file_system, root = self.location
        with file_system.open_input_stream(
            f"{root}/{name}", compression=None
        ) as stream:
            yield from iter_chunks(stream)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        file_system, root = self.location
        return file_system.open_input_file(f"{root}/{name}")

    def holds(self, name: str, sha256: str) -> bool:
        """Return whether a file with this name and SHA-256 digest exists."""
        file_system, root = self.location
        if not file_system.get_file_info(f"{root}/{name}").is_file:
            return False
        digest = hashlib.sha256()
        for chunk in self.read(name):
            digest.update(chunk)
        return digest.hexdigest() == sha256

    def write(
        self, name: str, chunks: Iterable[bytes], sha256: str | None = None
    ) -> None:
        """Create or overwrite a file, skipping the write if it already matches ``sha256``."""
        file_system, root = self.location
        if "\0" in name:
            raise InvalidFileNameError(name)
        try:
            if sha256 and self.holds(name, sha256):
                return
            file_system.create_dir(posixpath.dirname(f"{root}/{name}"))
            temp_path = f"{self._work_folder}/{uuid4().hex}"
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                for chunk in chunks:
                    stream.write(chunk)
            file_system.move(temp_path, f"{root}/{name}")
        except OSError as error:
            if error.errno in _NAME_ERRORS:
                raise InvalidFileNameError(name) from error
            raise


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def make_task_folder(spark, folder: str, staging_folder: str) -> TaskFolder:
    """Create ``folder`` and return a serializable handle for use in tasks."""
    ship_package(spark)
    storage = Storage(spark)
    storage.make_folder(folder)
    return TaskFolder(storage.uri(folder), storage.uri(staging_folder))


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows from Arrow batches individually, so only one payload is copied at a time."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def write_files(files: DataFrame, folder: TaskFolder, decompress=None) -> None:
    """Write each row's ``content`` to the file ``name``, applying ``decompress`` if provided."""

    def write_partition(batches):
        for file in iter_records(batches):
            folder.write(
                file["name"],
                decompress(file["content"]) if decompress else [file["content"]],
            )
        return iter(())

    written = files.select("name", "content").mapInArrow(write_partition, "name string")
    written.write.format("noop").mode("overwrite").save()
