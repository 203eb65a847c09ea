"""Ingest recorded HTTP responses as the source files of a dataset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, sha2

from epilake.functions.text import is_web_page
from epilake.operators.partitioning import repartition_if_small
from epilake.sources.hosts import HTTP_OK
from epilake.sources.lake import Dataset, Lake
from epilake.sources.task_files import make_task_folder, write_files


def filter_data_files(responses_df: DataFrame) -> DataFrame:
    """Return the ``url`` and ``body`` of successful, non-HTML responses."""
    is_data_file = (col("http_status") == HTTP_OK) & ~is_web_page("body")
    return responses_df.filter(is_data_file).select("url", "body")


def url_matches_dataset(dataset: Dataset) -> Column:
    """Check whether ``url`` contains the dataset name as a directory segment."""
    return col("url").contains(f"/{dataset.name}/")


def land_and_scan(lake: Lake, responses_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Write a dataset's files to its raw folder and read them back with a ``file_url`` column."""
    # Name files by URL hash, since a URL may be too long or otherwise invalid as a file name.
    file_name = concat(sha2("url", 256), lit(".csv")).alias("name")
    matched_df = responses_df.filter(url_matches_dataset(dataset))
    content = col("body").cast("binary").alias("content")
    files_df = repartition_if_small(filter_data_files(matched_df), "url").select(
        file_name, content
    )
    write_files(
        files_df, make_task_folder(lake.spark, lake.path(dataset), lake.incoming)
    )

    raw_df = lake.read_delivered(
        dataset, matched_df.select(file_name, "url").toDF("file", "origin")
    )
    return raw_df.select(col("file").alias("file_url"), *dataset.schema.names)
