"""Read gzipped population uploads, which Spark has no built-in function to decompress.

Python handles only the decompression, streaming it inside tasks so that memory use is independent
of an upload's uncompressed size. Spark splits the text into lines and fields.
"""

import gzip
import hashlib
import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    posexplode,
    split,
    substring_index,
    transform,
    trim,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epilake import schemas
from epilake.functions.columns import alias_columns
from epilake.session import ship_package, get_task_slots
from epilake.sources.listing import list_files
from epilake.sources.task_files import (
    CHUNK_BYTES,
    TaskFolder,
    iter_chunks,
    iter_records,
)

_DECOMPRESSION_ERRORS = (OSError, EOFError, zlib.error)
_METADATA_ROWS_PER_BATCH = 10_000
_BLOCKS_PER_BATCH = 32

_METADATA_SCHEMA = schemas.schema(
    readable=schemas.BOOLEAN,
    size_bytes=schemas.LONG,
    sha256=schemas.TEXT,
    header=schemas.TEXT,
    data_lines=schemas.LONG,
)
_BLOCK_SCHEMA = schemas.schema(
    header=schemas.TEXT, first_line=schemas.LONG, text=schemas.TEXT
)


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a landing folder as uploads, each named by its basename."""
    listing = list_files(spark, folder)
    return as_uploads(listing.folder, listing.files).select(*schemas.UPLOADS.names)


def as_uploads(folder: TaskFolder, files: DataFrame) -> DataFrame:
    """Add ``upload_id``, ``file_name`` and ``content`` columns to a file listing."""

    def read_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, name in enumerate(batch["file"].to_pylist()):
                content = pa.array([b"".join(folder.read(name))], pa.binary())
                yield batch.slice(index, 1).append_column("content", content)

    id_columns = alias_columns(
        upload_id=xxhash64("file", "landed_at"),
        file_name=substring_index("file", "/", -1),
    )
    uploads = files.select("*", *id_columns).repartition(
        get_task_slots(files.sparkSession)
    )
    return uploads.mapInArrow(
        read_contents, f"{uploads.schema.toDDL()}, content binary"
    )


def unpack(content: bytes) -> Iterator[bytes]:
    """Decompress gzip content in chunks."""
    return iter_chunks(gzip.GzipFile(fileobj=io.BytesIO(content)))


def inspect_uploads(uploads: DataFrame) -> DataFrame:
    """Replace each upload's content with metadata, marking complete gzip streams as ``readable``.

    Readable uploads also get the ``size_bytes``, ``sha256``, ``header`` line and count of
    non-empty ``data_lines`` of their decompressed content.
    """
    return _flat_map_content(
        uploads, _extract_metadata, _METADATA_SCHEMA, _METADATA_ROWS_PER_BATCH
    )


def cells(valid_uploads: DataFrame, year: int) -> DataFrame:
    """Explode each upload's content into one row per data line.

    ``cell_key`` is the line's first field and ``value`` is its field for ``year``. The year column
    is looked up in each upload's own header, ignoring padding.
    """
    column_names = transform(split("header", "\t"), lambda name: trim(name))
    lines = (
        _flat_map_content(
            valid_uploads, _iter_line_blocks, _BLOCK_SCHEMA, _BLOCKS_PER_BATCH
        )
        .withColumn("position", array_position(column_names, str(year)).cast("int") - 1)
        .select("*", posexplode(split("text", "\n")).alias("offset", "line"))
        .where(col("line") != "")
        .withColumn("fields", split("line", "\t"))
    )
    cell_columns = alias_columns(
        line_number=col("first_line") + col("offset"),
        cell_key=get("fields", 0),
        value=get("fields", "position"),
    )
    return lines.select(*valid_uploads.drop("content").columns, *cell_columns)


def _flat_map_content(
    uploads: DataFrame,
    parse: Callable[[bytes | None], Iterable[dict]],
    parsed_schema: StructType,
    rows_per_batch: int,
) -> DataFrame:
    """Flat-map ``parse`` over each upload's content, passing its other columns through."""
    ship_package(uploads.sparkSession)
    schema = StructType([*uploads.drop("content").schema, *parsed_schema])
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            upload | row
            for upload in iter_records(batches)
            for row in parse(upload.pop("content"))
        )
        while batch := list(islice(rows, rows_per_batch)):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    return uploads.mapInArrow(parse_partition, schema)


def _extract_metadata(content: bytes | None) -> list[dict]:
    try:
        return [
            (
                {"readable": True, **_compute_file_stats(content)}
                if content
                else {"readable": False}
            )
        ]
    except _DECOMPRESSION_ERRORS:
        return [{"readable": False}]


def _compute_file_stats(content: bytes) -> dict:
    reader = _open_gzip(content)
    header = reader.readline()
    digest = hashlib.sha256(header)
    size = len(header)
    data_lines = 0
    while block := reader.readlines(CHUNK_BYTES):
        chunk = b"".join(block)
        digest.update(chunk)
        size += len(chunk)
        data_lines += len(block) - block.count(b"\n")
    return {
        "size_bytes": size,
        "sha256": digest.hexdigest(),
        "header": _decode_line(header),
        "data_lines": data_lines,
    }


def _iter_line_blocks(content: bytes) -> Iterator[dict]:
    """Yield the text after the header in blocks of complete lines."""
    reader = _open_gzip(content)
    header = _decode_line(reader.readline())
    first_line = 2
    while block := reader.readlines(CHUNK_BYTES):
        yield {
            "header": header,
            "first_line": first_line,
            "text": _decode_line(b"".join(block)),
        }
        first_line += len(block)


def _open_gzip(content: bytes) -> io.BufferedReader:
    return io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))


def _decode_line(data: bytes) -> str:
    return data.removesuffix(b"\n").decode(errors="replace")
