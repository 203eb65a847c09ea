"""Audit a manifest against the hosted files to find data that would be missed or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, sha2, size, when

from epilake.functions.columns import alias_columns
from epilake.functions.measures import or_zero
from epilake.functions.text import is_safe_relative_path
from epilake.ingest.manifest_files import (
    DEFAULT_BASE_URL,
    assign_entry_status,
    build_source_url,
)
from epilake.operators.joins import skew_join
from epilake.sources.delivered import drop_header, split_nonempty_lines
from epilake.sources.scratch import materialize


def audit_manifest(
    manifest: DataFrame, files: DataFrame, default_base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Assign the first applicable ``finding`` to each manifest URL and available data file.

    ``no_path``       entries without a path, grouped into a single row with a null URL
    ``dead_link``     the URL is in the manifest, but has no data file
    ``unlisted``      the file is available, but not in the manifest
    ``replaced``      not ingested, because a later entry for another URL uses the same sink name
    ``bad_sink``      not ingested, because none of its sink names is valid
    ``no_data``       the file has no lines after its header
    ``copy``          same content as ``copy_of``, an ingested file whose URL sorts earlier
    ``listed_twice``  ingested under multiple sink names
    ``ok``            ingested exactly once

    ``sink_names`` counts the names a file is ingested under, and ``lost_entries`` its skipped
    entries. Daily counts are summed across files, so a copy or second name double-counts them.
    """
    line_count = size(drop_header(split_nonempty_lines("body"))).cast("bigint")
    file_metadata = files.select(
        "url", *alias_columns(data_lines=line_count, digest=sha2("body", 256))
    )
    available_files = materialize(file_metadata, "offered")
    entries = manifest.withColumn("url", build_source_url(default_base_url))
    rejection_reason = when(~is_safe_relative_path("sink_file_name"), "bad_sink")
    validated_entries = skew_join(entries, available_files, ["url"], "left").withColumn(
        "refusal", rejection_reason.when(col("digest").isNull(), "unavailable")
    )
    status = col("status")
    status_aggs = alias_columns(
        sink_names=count_if(status == "landed"),
        lost_entries=count_if(status != "landed"),
        is_replaced=bool_or(status == "replaced"),
    )
    manifest_urls = (
        assign_entry_status(materialize(validated_entries, "entries"))
        .groupBy("url")
        .agg(*status_aggs)
    )
    joined_df = materialize(manifest_urls.join(available_files, "url", "full"), "files")

    is_ingested = col("sink_names") > 0
    would_load = is_ingested & (col("data_lines") > 0)
    canonical_urls = (
        joined_df.filter(would_load)
        .groupBy("digest")
        .agg(F.min("url").alias("copy_of"))
    )
    is_duplicate = would_load & (col("copy_of") < col("url"))
    finding = (
        when(col("url").isNull(), "no_path")
        .when(col("digest").isNull(), "dead_link")
        .when(is_ingested.isNull(), "unlisted")
        .when(~is_ingested, when(col("is_replaced"), "replaced").otherwise("bad_sink"))
        .when(col("data_lines") == 0, "no_data")
        .when(col("copy_of").isNotNull(), "copy")
        .when(col("sink_names") > 1, "listed_twice")
        .otherwise("ok")
    )
    counts = {name: or_zero(name) for name in ("sink_names", "lost_entries")}
    return skew_join(
        joined_df, canonical_urls, ["digest"], "left", is_duplicate
    ).select("url", *alias_columns(finding=finding, **counts), "data_lines", "copy_of")
