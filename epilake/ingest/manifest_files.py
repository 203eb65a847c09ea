"""Ingest the files listed in a manifest into the raw zone."""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    lit,
    ltrim,
    rtrim,
    split,
    transform,
    when,
)

from epilake.functions.columns import alias_columns
from epilake.functions.text import is_safe_relative_path
from epilake.operators.joins import skew_join
from epilake.sources.hosts import Hosts, HttpHosts, get_download_name
from epilake.sources.lake import Lake
from epilake.sources.manifest import read_manifest
from epilake.sources.scratch import materialize, create_scratch_folder, store
from epilake.sources.task_files import (
    TaskFolder,
    InvalidFileNameError,
    iter_records,
    make_task_folder,
)

DEFAULT_BASE_URL = "https://feeds.health.example"

_ENTRY_COLUMNS = ("entry_id", "url", "sink_file_name")


def ingest_manifest(
    lake: Lake,
    manifest_path: str,
    default_base_url: str = DEFAULT_BASE_URL,
    hosts: Hosts = HttpHosts(),
) -> DataFrame:
    """Download each listed file, unparsed, to its sink path and report every entry's ``status``.

    ``bad_sink``     the path escapes the raw zone, is too long, or is a parent of another sink
    ``unavailable``  the file could not be downloaded
    ``html``         the host returned an HTML page instead of data
    ``replaced``     a later entry provides a file with the same sink path
    ``landed``       the file is in the raw zone, with the reported size and checksum

    Writes are atomic and skip files that are already up to date, so the job is safe to rerun
    after an interruption. The report is also written to the lake's ``logs`` zone, with an
    additional ``error`` column for host errors.
    """
    spark = lake.spark
    scratch_dir = create_scratch_folder(spark, "downloads")
    downloads = make_task_folder(
        spark, f"{scratch_dir}/complete", f"{scratch_dir}/unfinished"
    )
    raw_zone = make_task_folder(spark, lake.folder("raw"), lake.incoming)

    entries_df = read_manifest(spark, manifest_path).withColumn(
        "url", build_source_url(default_base_url)
    )
    validated_df = materialize(
        _validate_entries(entries_df, hosts, downloads), "entries"
    )
    status_df = materialize(assign_entry_status(validated_df), "decisions")
    files_df = status_df.filter(col("status") == "landed").select(
        *_ENTRY_COLUMNS, "sha256"
    )
    rejected_df = hosts.with_content(files_df).mapInArrow(
        partial(_write_files, raw_zone, downloads), "entry_id bigint"
    )
    return store(
        _build_status_report(status_df, rejected_df), lake.folder("logs", "manifest")
    ).drop("error")


def assign_entry_status(validated_df: DataFrame) -> DataFrame:
    """Derive each entry's ``status`` from its rejection reason (``refusal``, null if valid).

    The last valid entry for each sink lands, unless its path is a parent of another valid sink.
    """
    is_valid = col("refusal").isNull()
    sink_col = "sink_file_name"
    segments = split(sink_col, "/")
    prefixes = transform(
        segments, lambda _, depth: array_join(F.slice(segments, 1, depth + 1), "/")
    )
    prefixes_df = validated_df.filter(is_valid).select(
        "entry_id", sink_col, explode(prefixes).alias("path")
    )
    agg_exprs = alias_columns(
        is_folder=bool_or(col("path") != col(sink_col)), last_id=F.max("entry_id")
    )
    path_stats_df = (
        prefixes_df.groupBy("path").agg(*agg_exprs).withColumnRenamed("path", sink_col)
    )
    status = (
        when(~is_valid, col("refusal"))
        .when(col("is_folder"), "bad_sink")
        .when(col("entry_id") < col("last_id"), "replaced")
        .otherwise("landed")
    )
    joined_df = skew_join(validated_df, path_stats_df, [sink_col], "left")
    return joined_df.select(
        *validated_df.drop("refusal").columns, status.alias("status")
    )


def build_source_url(default_base_url: str) -> Column:
    """Join an entry's base URL and relative URL with exactly one slash."""
    base_url = coalesce("source_base_url", lit(default_base_url))
    slash = lit("/")
    return concat(rtrim(base_url, slash), slash, ltrim("source_relative_url", slash))


def _validate_entries(
    entries_df: DataFrame, hosts: Hosts, downloads: TaskFolder
) -> DataFrame:
    """Validate each entry's sink path and response, adding any rejection reason as ``refusal``."""
    is_safe_path = is_safe_relative_path("sink_file_name")
    responses_df = hosts.answer(entries_df.filter(is_safe_path), downloads)
    rejection_reason = (
        when(~is_safe_path, "bad_sink")
        .when(~col("available").eqNullSafe(True), "unavailable")
        .when(col("is_web_page"), "html")
    )
    validated_df = entries_df.join(responses_df, "url", "left").withColumn(
        "refusal", rejection_reason
    )
    return validated_df.select(
        *_ENTRY_COLUMNS, "size_bytes", "sha256", "refusal", "error"
    )


def _write_files(
    raw_zone: TaskFolder, downloads: TaskFolder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write the files and yield the ids of entries whose file name was rejected by storage."""
    for batch in batches:
        rejected_mask = [
            not _write_file(raw_zone, downloads, entry)
            for entry in iter_records([batch])
        ]
        yield batch.select(["entry_id"]).filter(pa.array(rejected_mask, pa.bool_()))


def _write_file(raw_zone: TaskFolder, downloads: TaskFolder, entry: dict) -> bool:
    content = entry["content"]
    chunks = (
        downloads.read(get_download_name(entry["url"]))
        if content is None
        else [content]
    )
    try:
        raw_zone.write(entry["sink_file_name"], chunks, entry["sha256"])
    except InvalidFileNameError:
        return False
    return True


def _build_status_report(status_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    joined_df = status_df.join(
        rejected_df.withColumn("refusal", lit("bad_sink")), "entry_id", "left"
    )
    status = coalesce("refusal", "status")
    metadata_cols = {
        name: when(status == "landed", col(name)) for name in ("size_bytes", "sha256")
    }
    return joined_df.select(
        *_ENTRY_COLUMNS, *alias_columns(status=status, **metadata_cols), "error"
    )
