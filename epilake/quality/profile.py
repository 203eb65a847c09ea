"""Data profiling for string columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, lit, struct, trim, when

from epilake.functions.columns import quoted
from epilake.functions.measures import or_zero, sum_where
from epilake.operators.reshape import union_all


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each string column: null, blank, padded and distinct counts, max length and mode.

    Each table is scanned once for its value counts, from which all metrics are computed exactly.
    """
    value, frequency = col("value"), col("count")
    trimmed = trim(value)
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("negated"), value))
    )
    return (
        union_all(*[_count_values(name, df) for name, df in tables.items()])
        .groupBy("dataset", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            or_zero(sum_where(value.isNull(), frequency)).alias("null_count"),
            or_zero(sum_where(trimmed == "", frequency)).alias("blank_count"),
            or_zero(sum_where((trimmed != "") & (trimmed != value), frequency)).alias(
                "padded_count"
            ),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["negated"]).alias("top_count"),
        )
    )


def _count_values(dataset: str, df: DataFrame) -> DataFrame:
    """Compute value counts per string column. Zero-count rows keep empty tables in the output."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    unpivoted_df = df.unpivot(
        [], [quoted(name) for name in string_cols], "column_name", "value"
    )
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(string_cols)).alias("column_name"),
        lit(0).cast("bigint").alias("count"),
    )
    value_counts = union_all(
        unpivoted_df.groupBy("column_name", "value").count(), placeholder_df
    )
    return value_counts.withColumn("dataset", lit(dataset))
