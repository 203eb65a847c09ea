"""Read delimited files from publishers, with arbitrary file names and varying headers.

Spark's CSV reader maps columns by position for every file in a folder, which silently swaps values
when a publisher reorders columns. Here each task reads the file's header along with its input
split. Spark then parses the bytes into lines and fields, so the data is read once with no shuffle.

Lines end with LF or CRLF. A byte-order mark and empty lines are ignored, and the first remaining
line is the header. Fields may be quoted with ``"``, with ``\\`` as the escape character inside
quotes. Empty fields are null. Compression is detected from magic bytes, not the file extension.
"""

import codecs
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    col,
    explode,
    from_csv,
    get,
    lit,
    make_valid_utf8,
    nullif,
    replace,
    sequence,
    size,
    substr,
    transform,
    translate,
    trim,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StructType,
)

from epilake import schemas
from epilake.functions.columns import ColumnOrName, as_column
from epilake.functions.parsing import to_date, to_integer, to_number
from epilake.operators.reshape import with_columns_evaluated_once
from epilake.session import split_bytes, get_task_slots
from epilake.sources.listing import Listing, list_files
from epilake.sources.task_files import CHUNK_BYTES, TaskFolder, iter_records

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_CODEC_SIGNATURES = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<bz2>BZh[1-9]1AY&SY)|(?P<zstd>\x28\xb5\x2f\xfd)"
)
_MAX_FIELDS = 1 << 20
_BLOCK_SCHEMA = schemas.schema(
    file=schemas.TEXT,
    landed_at=schemas.UTC_TIME,
    header=schemas.BYTES,
    text=schemas.BYTES,
)


def split_nonempty_lines(body: ColumnOrName) -> Column:
    """Split a file's text into non-empty lines, starting with the header."""
    body = as_column(body)
    without_bom = when(body.startswith(_BYTE_ORDER_MARK), substr(body, lit(2)))
    return array_remove(_split_lines(without_bom.otherwise(body)), "")


def drop_header(lines: ColumnOrName) -> Column:
    """Return all lines except the first."""
    return F.slice(lines, 2, size(lines))


def with_fields(
    df: DataFrame, line: str, num_fields: int, delimiter: str = ","
) -> DataFrame:
    """Add a ``fields`` array with at least the first ``num_fields`` fields of each line.

    Empty fields may be null. Only lines containing a quote go through Spark's CSV parser, since a
    plain split gives the same result for the rest.
    """
    schema = schemas.text_schema(*(f"field{index}" for index in range(num_fields)))
    parsed = from_csv(
        line, schema.toDDL(), {"sep": delimiter, "maxColumns": str(_MAX_FIELDS)}
    )
    parsed_df = df.withColumn("quoted", when(col(line).contains('"'), parsed))
    fields = when(col("quoted").isNull(), F.split(line, re.escape(delimiter)))
    return parsed_df.withColumn("fields", fields.otherwise(array("quoted.*"))).drop(
        "quoted"
    )


def max_quoted_field_count(
    df: DataFrame, line: ColumnOrName, delimiter: str = ","
) -> int:
    """Return a field count large enough that :func:`with_fields` truncates none of the lines."""
    line = as_column(line)
    field_count = size(F.split(line, re.escape(delimiter)))
    return df.where(line.contains('"')).agg(F.max(field_count)).first()[0] or 1


def read_by_header(
    spark: SparkSession,
    folder: str,
    headers: Mapping[str, str],
    *,
    delimiter: str = ",",
    padded_headers: bool = False,
    origins: DataFrame | None = None,
) -> DataFrame:
    """Read string columns by name from all files under a folder, adding ``file`` and ``landed_at``.

    ``headers`` maps output column names to source header names. If a header name is duplicated,
    the first occurrence is used. Columns missing from a file are null. With ``padded_headers``,
    spaces around header names are ignored. ``origins`` maps each ``file`` to an ``origin``, such as
    its URL. If it is given, only rows from those files are returned, and the origin replaces the
    file name.
    """
    listing = list_files(spark, folder)
    num_fields = _infer_field_count(listing, headers.values(), delimiter)
    header_names = (
        transform("fields", lambda name: trim(name)) if padded_headers else "fields"
    )
    layout = array(
        *[array_position(header_names, name) - 1 for name in headers.values()]
    )
    blocks_df = with_fields(
        _read_blocks(listing, origins), "header", num_fields, delimiter
    )
    blocks_df = blocks_df.withColumn("layout", layout.cast("array<int>"))
    positions = {name: col("layout")[index] for index, name in enumerate(headers)}
    return _parse_columns(blocks_df, positions, num_fields, delimiter)


def read_by_position(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    *,
    delimiter: str = ",",
    origins: DataFrame | None = None,
) -> DataFrame:
    """Read typed columns in ``schema`` order, adding ``file`` and ``landed_at``.

    Headers are skipped. Missing or malformed fields become null without affecting the rest of the
    row. See :func:`read_by_header` for ``origins``.
    """
    blocks_df = _read_blocks(list_files(spark, folder), origins)
    positions = {name: index for index, name in enumerate(schema.names)}
    casts = {
        field.name: _parse_value(col(field.name), field.dataType) for field in schema
    }
    return _parse_columns(blocks_df, positions, len(schema), delimiter).withColumns(
        casts
    )


def _infer_field_count(listing: Listing, names: Iterable[str], delimiter: str) -> int:
    """Infer from the headers how many fields are needed to cover the named columns in every file.

    Spark's parser needs a fixed field count. Quoted delimiters are counted too, which can only
    overestimate it.
    """
    suffixes = [re.sub(r'["\\ ]', "", name.rpartition(delimiter)[2]) for name in names]
    tokens = F.split(translate("header", '"\\ ', ""), re.escape(delimiter))
    positions = transform(
        tokens, lambda token, index: when(token.isin(suffixes), index + 1)
    )
    return (
        _read_blocks(listing, headers_only=True)
        .agg(F.max(array_max(positions)))
        .first()[0]
        or 1
    )


def _split_lines(text: Column) -> Column:
    return F.split(replace(text, lit("\r\n"), lit("\n")), "\n")


def _parse_columns(
    df: DataFrame,
    positions: Mapping[str, Column | int],
    num_fields: int,
    delimiter: str,
) -> DataFrame:
    lines_df = df.withColumn("line", explode(_split_lines(col("text")))).where(
        "line != ''"
    )
    values = {
        name: nullif(get("fields", pos), lit("")) for name, pos in positions.items()
    }
    parsed_df = with_columns_evaluated_once(
        with_fields(lines_df, "line", num_fields, delimiter), **values
    )
    return parsed_df.select("file", *values, "landed_at")


def _parse_value(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return to_integer(text).try_cast(data_type)
    if isinstance(data_type, FractionalType):
        return to_number(text, data_type.simpleString())
    if isinstance(data_type, DateType):
        return to_date(text)
    return text.try_cast(data_type)


def _read_blocks(
    listing: Listing, origins: DataFrame | None = None, headers_only: bool = False
) -> DataFrame:
    """Read each file's ``header`` and the ``text`` that follows it, in blocks of complete lines.

    Files are divided into splits of at most ``spark.sql.files.maxPartitionBytes``. Origins are
    joined before the read, so that the join shuffles one row per file rather than one per line.
    """
    spark = listing.files.sparkSession
    if origins is None:
        files_df = listing.files.withColumn("origin", col("file"))
    else:
        # Use a sort-merge join: both sides grow with the file count, so neither can be broadcast.
        files_df = listing.files.join(origins.hint("merge"), "file")
    length = 0
    offsets = lit(0)
    num_partitions = get_task_slots(spark)
    if not headers_only:
        length = min(
            split_bytes(spark), listing.total_bytes // num_partitions + CHUNK_BYTES
        )
        offsets = explode(sequence(lit(0), "size", lit(length)))
        num_partitions = max(num_partitions, listing.total_bytes // length)
    splits_df = files_df.withColumn("start", offsets).repartition(num_partitions)
    blocks_df = splits_df.mapInArrow(
        partial(_read_spans, listing.folder, length), _BLOCK_SCHEMA
    )
    decoded = {
        name: make_valid_utf8(col(name).cast("string")) for name in ("header", "text")
    }
    return blocks_df.withColumns(decoded)


def _read_spans(
    folder: TaskFolder, length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_BLOCK_SCHEMA)
    blocks = []
    buffered_bytes = 0
    for split in iter_records(batches):
        with folder.open(split["file"]) as file:
            for header, text in _read_span(file, split["start"], length):
                blocks.append(
                    split | {"file": split["origin"], "header": header, "text": text}
                )
                buffered_bytes += len(header) + len(text)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(blocks, schema)
                    blocks, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(blocks, schema)


def _read_span(
    file: pa.NativeFile, start: int, length: int
) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(header, text)`` blocks for the data lines that start within a split.

    Compressed files are not splittable, so the first split reads the whole file.
    """
    codec_match = _CODEC_SIGNATURES.match(file.read(10))
    end = start + length
    file.seek(0)
    if codec_match and start:
        return
    if codec_match:
        file = pa.CompressedInputStream(file, codec_match.lastgroup)
        end = float("inf") if length else end
    stream = io.BufferedReader(file)
    header, offset = _skip_header(stream)
    if start > offset:
        stream.seek(start - 1)
        offset = start - 1 + len(stream.readline())
    yield header, b""
    while offset < end and (text := stream.read(min(CHUNK_BYTES, end - offset))):
        text += b"" if text.endswith(b"\n") else stream.readline()
        offset += len(text)
        yield header, text


def _skip_header(stream: io.BufferedReader) -> tuple[bytes, int]:
    """Consume the first non-empty line and return it with the byte offset just past it."""
    offset = 0
    for line in stream:
        text = line if offset else line.removeprefix(codecs.BOM_UTF8)
        offset += len(line)
        if header := re.sub(rb"\r?\n\Z", b"", text):
            return header, offset
    return b"", offset
