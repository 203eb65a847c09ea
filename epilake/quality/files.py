"""Validate source files against their declared schemas before transformation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    transform,
    when,
)

from epilake.functions.columns import alias_columns
from epilake.ingest.responses import url_matches_dataset
from epilake.operators.reshape import filter_not_null
from epilake.sources.delivered import (
    drop_header,
    split_nonempty_lines,
    max_quoted_field_count,
    with_fields,
)
from epilake.sources.lake import RAW_CASES, RAW_HOSPITAL, RAW_TESTING
from epilake.sources.scratch import store

_DECLARED_DATASETS = (RAW_CASES, RAW_HOSPITAL, RAW_TESTING)
_QUOTED_FIELD = r'(?s)(?<![^,])"(?:[^"\\]++|\\.)*+"'


def check_structure(files: DataFrame, quarantine_folder: str) -> DataFrame:
    """Report the header state and malformed line counts for each file (``url`` and ``body``).

    ``header_state`` is ``empty``, ``undeclared`` (unknown dataset), ``match``, ``reordered`` or
    ``different``. Lines whose field count differs from their file's header are quarantined.
    """
    parsed_df = _split_header_and_lines(files)
    malformed_df = (
        parsed_df.select("url", size("header").alias("expected_fields"), "lines")
        .select("url", "expected_fields", explode("lines").alias("line"))
        .withColumn("fields", _count_fields(col("line")))
        .filter(col("fields") != col("expected_fields"))
    )
    malformed_counts = (
        store(malformed_df, quarantine_folder)
        .groupBy("url")
        .agg(
            count_if(col("fields") < col("expected_fields")).alias("short_lines"),
            count_if(col("fields") > col("expected_fields")).alias("long_lines"),
        )
    )
    file_summary = parsed_df.select(
        "url",
        _classify_header(col("header")).alias("header_state"),
        size("lines").cast("bigint").alias("data_lines"),
    )
    return file_summary.join(malformed_counts, "url", "left").fillna(0)


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Return the distinct headers of each dataset, with their file and line counts.

    ``missing_columns`` will be read as null and ``unknown_columns`` dropped; an entry in both
    suggests a renamed column. If ``fits_by_position`` is false, a typed read misaligns the values.
    """
    header = col("names")
    declared = col("declared")

    def format_column_diff(left: Column, right: Column) -> Column:
        left_only = F.filter(left, lambda name: ~array_contains(right, name))
        return nullif(array_join(left_only, ","), lit(""))

    dataset = coalesce(
        *[when(url_matches_dataset(d), d.name) for d in _DECLARED_DATASETS]
    ).alias("dataset")
    header_variants = (
        _split_header_and_lines(files)
        .withColumn("lines", size("lines"))
        .groupBy(
            dataset, _declared_header().alias("declared"), col("header").alias("names")
        )
        .agg(
            *alias_columns(
                files=count("*"), data_lines=F.sum("lines"), url=F.min("url")
            )
        )
    )
    return filter_not_null(header_variants, "dataset", "names").select(
        "dataset",
        array_join(header, ",").alias("header"),
        "files",
        "data_lines",
        col("url").alias("example_url"),
        format_column_diff(declared, header).alias("missing_columns"),
        format_column_diff(header, declared).alias("unknown_columns"),
        (F.slice(header, 1, size(declared)) == declared).alias("fits_by_position"),
    )


def _split_header_and_lines(files: DataFrame) -> DataFrame:
    df = files.select("url", split_nonempty_lines("body").alias("lines"))
    df = df.withColumn("header", get("lines", 0))
    df = with_fields(df, "header", max_quoted_field_count(df, "header"))
    fields = F.slice("fields", 1, _count_fields(col("header")))
    column_names = transform(fields, lambda name: coalesce(name, lit("")))
    return df.select(
        "url", *alias_columns(header=column_names, lines=drop_header("lines"))
    )


def _count_fields(line: Column) -> Column:
    """Count a CSV line's fields. Spark's parser cannot, as it pads or truncates to the schema."""
    unquoted = when(
        line.contains('"'), regexp_replace(line, _QUOTED_FIELD, "")
    ).otherwise(line)
    return octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1


def _declared_header() -> Column:
    return coalesce(
        *[when(url_matches_dataset(d), lit(d.schema.names)) for d in _DECLARED_DATASETS]
    )


def _classify_header(header: Column) -> Column:
    declared = _declared_header()
    return (
        when(header.isNull(), "empty")
        .when(declared.isNull(), "undeclared")
        .when(header == declared, "match")
        .when(sort_array(header) == sort_array(declared), "reordered")
        .otherwise("different")
    )
