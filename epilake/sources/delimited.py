"""Read and write folders of delimited files that share the same header and layout.

Uses Spark's default quote (``"``) and escape (``\\``) characters. Data round-trips exactly through
:func:`write_folder` and :func:`read_folder`, preserving whitespace, line breaks, and the
distinction between empty strings and nulls. For external files with varying headers, see
:mod:`epilake.sources.delivered`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epilake.operators.partitioning import has_full_scan_parallelism

# Multiline files are not splittable, so cap their size. Small tables use a lower cap so that they
# can still be read in parallel.
_ROWS_PER_FILE = 1_000_000
_ROWS_PER_SMALL_FILE = 65_000

# The default nullValue also reads "" as null, so use a sentinel that is never written.
_NULL_MARKER = "\0null\0"


def write_folder(
    df: DataFrame,
    folder: str,
    *,
    delimiter: str = ",",
    format_name: str = "csv",
    trim: bool = False,
    mode: str = "overwrite",
    partition_by: str | None = None,
    compression: str = "none",
) -> None:
    """Write ``df`` as delimited files with headers, overwriting the folder by default.

    With ``trim``, strip leading and trailing whitespace and write empty strings as null.
    """
    options = {"emptyValue": ""} if trim else {}
    df.write.save(
        folder,
        format=format_name,
        mode=mode,
        partitionBy=partition_by,
        header=True,
        sep=delimiter,
        ignoreLeadingWhiteSpace=trim,
        ignoreTrailingWhiteSpace=trim,
        compression=compression,
        maxRecordsPerFile=(
            _ROWS_PER_FILE if has_full_scan_parallelism(df) else _ROWS_PER_SMALL_FILE
        ),
        **options,
    )


def read_folder(
    spark: SparkSession,
    folder: str | list[str],
    schema: StructType | None = None,
    *,
    delimiter: str = ",",
    format_name: str = "csv",
) -> DataFrame:
    """Recursively read all files in a folder, including compressed files.

    ``schema`` is applied by position and may cover only the leading columns. Values that cannot be
    parsed as their type become null. Without a schema, column names come from the header, all
    columns are strings, and a header mismatch between files fails the read.
    """
    return spark.read.load(
        folder,
        format=format_name,
        schema=schema,
        header=True,
        sep=delimiter,
        multiLine=True,
        preferDate=False,
        nullValue=_NULL_MARKER,
        enforceSchema=schema is not None,
        recursiveFileLookup=True,
    )
