"""Read and write the manifest, a JSON list of the files to ingest."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_substr,
    struct,
)

from epilake import schemas
from epilake.functions.columns import alias_columns
from epilake.sources.scratch import materialize

# Maps column names to JSON field names.
_JSON_NAMES = {
    "source_base_url": "sourceBaseURL",
    "source_relative_url": "sourceRelativeURL",
    "sink_file_name": "sinkFileName",
}
_JSON_SCHEMA = schemas.schema(
    **{
        _JSON_NAMES.get(field.name, field.name): field.dataType
        for field in schemas.MANIFEST
    }
)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read manifest entries stored as a JSON array or as JSON Lines.

    A missing ``entry_id`` defaults to the entry's 1-based position. Malformed JSON fails the read,
    since skipping it would silently omit files.
    """
    brackets_df = spark.read.text(path).select(regexp_substr("value", lit(r"[\[{]")))
    first_bracket = brackets_df.dropna().first()
    is_array = first_bracket is not None and first_bracket[0] == "["
    entries_df = spark.read.json(
        path, _JSON_SCHEMA, multiLine=is_array, mode="FAILFAST"
    )
    if not entries_df.filter(col("entry_id").isNull()).isEmpty():
        entries_df = _number_by_position(entries_df)
    return entries_df.select("entry_id", *alias_columns(**_JSON_NAMES))


def write_manifest(entries_df: DataFrame, path: str) -> None:
    """Write manifest entries as a folder of JSON Lines files."""
    entries_df.select("entry_id", *_JSON_NAMES).withColumnsRenamed(
        _JSON_NAMES
    ).write.json(path, mode="overwrite")


def _number_by_position(entries_df: DataFrame) -> DataFrame:
    """Fill null ``entry_id`` values with the row's position in the file scan.

    Positions are derived from per-split row counts to avoid moving all rows to a single partition.
    """
    split = struct("_metadata.file_path", "_metadata.file_block_start")
    index_columns = {"split": split, "row": monotonically_increasing_id()}
    indexed_df = materialize(entries_df.withColumns(index_columns), "manifest")
    cumulative_count = F.sum("rows").over(Window.orderBy("split"))
    offsets_df = (
        indexed_df.groupBy("split")
        .agg(count("*").alias("rows"), F.max("row").alias("last_row"))
        .select("split", (cumulative_count - col("last_row")).alias("shift"))
    )
    position = col("row") + col("shift")
    return indexed_df.join(offsets_df, "split").withColumn(
        "entry_id", coalesce("entry_id", position)
    )
