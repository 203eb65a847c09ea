"""Ingest population uploads: gzipped snapshots that each overwrite the file of the same name."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    regexp_replace,
    struct,
    trim,
    when,
)

from epilake.functions.columns import alias_columns
from epilake.functions.text import is_safe_relative_path
from epilake.operators.age_bands import DEFAULT_YEAR
from epilake.operators.joins import join_payloads, materialize_for_join
from epilake.operators.partitioning import repartition_if_small
from epilake.operators.reshape import max_per_key, filter_not_null
from epilake.operators.sequences import with_adjacent_rows
from epilake.sources import uploads as packed
from epilake.sources.lake import RAW_POPULATION, Lake
from epilake.sources.scratch import materialize, store
from epilake.sources.task_files import (
    TaskFolder,
    InvalidFileNameError,
    iter_records,
    make_task_folder,
)

# Sort key for uploads with the same file name.
UPLOAD_ORDER = ("landed_at", "upload_id")


def ingest_uploads(lake: Lake, uploads_df: DataFrame) -> DataFrame:
    """Decompress the latest readable upload per file name into the raw population folder.

    Content is written byte for byte, preserving padding in headers and values. Returns each
    upload's ``status``: ``landed``, ``superseded`` or ``damaged``. A corrupt upload never
    overwrites a file, and reruns are idempotent. The report is also written to the ``logs`` zone.
    """
    uploads_df = repartition_if_small(uploads_df, "upload_id")
    raw_name = regexp_replace("file_name", r"\.gz\z", "")
    inspected_df = materialize(
        packed.inspect_uploads(uploads_df).withColumn("raw_name", raw_name), "uploads"
    )
    latest_df = max_per_key(
        inspected_df.filter("readable"), ["raw_name"], [*UPLOAD_ORDER, "sha256"]
    )

    snapshots_df = join_payloads(
        uploads_df.select("upload_id", "content"), latest_df, "upload_id"
    )
    landed_df = unpack_into_raw(lake, snapshots_df).withColumn("landed", lit(True))
    status = when(col("landed"), "landed").when(col("readable"), "superseded")
    report_df = inspected_df.join(landed_df, "upload_id", "left").select(
        "upload_id",
        "raw_name",
        status.otherwise("damaged").alias("status"),
        "size_bytes",
        "header",
        "data_lines",
    )
    return store(report_df, lake.folder("logs", "population_uploads"))


def unpack_into_raw(lake: Lake, snapshots_df: DataFrame) -> DataFrame:
    """Decompress each snapshot to its ``raw_name`` and return its ``upload_id``.

    The writes are lazy: they run only when the returned DataFrame is evaluated.
    """
    folder = make_task_folder(lake.spark, lake.path(RAW_POPULATION), lake.incoming)
    validated_df = snapshots_df.withColumn("is_safe", is_safe_relative_path("raw_name"))
    return validated_df.mapInArrow(partial(_write_uploads, folder), "upload_id bigint")


def diff_uploads(uploads_df: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Diff each upload against its predecessor, returning a year's added, removed or changed cells.

    An upload is the new side of one comparison and the old side of the next. Its cells are
    exploded into both, so it is parsed once and a single aggregation replaces a self-join.
    """
    uploads_df = repartition_if_small(uploads_df, "upload_id")
    readable_df = (
        packed.inspect_uploads(uploads_df)
        .filter("readable")
        .select("file_name", *UPLOAD_ORDER)
    )
    history_df = with_adjacent_rows(
        materialize(readable_df, "uploads"), ["file_name"], UPLOAD_ORDER
    ).select(
        "upload_id",
        *alias_columns(previous_id="previous.upload_id", next_id="next.upload_id"),
    )
    # Join before decompressing, or Spark may broadcast the cells based on their gzipped size.
    adjacent_ids_df = materialize_for_join(history_df, "history")
    cells_df = packed.cells(
        uploads_df.drop("landed_at").join(adjacent_ids_df, "upload_id"), year
    )
    comparison_pairs = array(
        struct(*alias_columns(old_id="previous_id", new_id="upload_id")),
        struct(*alias_columns(old_id="upload_id", new_id="next_id")),
    )

    # Deduplicate by cell key, keeping the last line.
    line = struct("line_number", trim(coalesce("value", lit(""))).alias("value"))
    value_aggs = {
        f"{side}_value": F.max(when(col("upload_id") == col(f"{side}_id"), line))[
            "value"
        ]
        for side in ("old", "new")
    }
    change_type = (
        when(col("old_value").isNull(), "added")
        .when(col("new_value").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        filter_not_null(
            cells_df.select("*", inline(comparison_pairs)), "old_id", "new_id"
        )
        .groupBy("new_id", "cell_key", "old_id", "file_name")
        .agg(*alias_columns(**value_aggs))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            col("new_id").alias("upload_id"),
            "cell_key",
            col("old_id").alias("previous_upload_id"),
            "file_name",
            change_type.alias("change_type"),
            "old_value",
            "new_value",
        )
    )


def _write_uploads(
    folder: TaskFolder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for upload in iter_records([batch]):
            _write_upload(folder, upload)
        yield batch.select(["upload_id"])


def _write_upload(folder: TaskFolder, upload: dict) -> None:
    """Write an upload, falling back to a hashed name if its path is unsafe or storage rejects it."""
    fallback_name = hashlib.sha256(upload["raw_name"].encode()).hexdigest() + ".tsv"
    file_name = upload["raw_name"] if upload["is_safe"] else fallback_name
    try:
        folder.write(file_name, packed.unpack(upload["content"]), upload.get("sha256"))
    except InvalidFileNameError:
        folder.write(
            fallback_name, packed.unpack(upload["content"]), upload.get("sha256")
        )
