"""Parse, pivot and aggregate long-format tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    grouping,
    inline,
    struct,
    try_divide,
    when,
    xxhash64,
)

from epilake.functions.columns import ColumnOrName, alias_columns, quoted
from epilake.functions.measures import sum_where


def with_columns_evaluated_once(rows: DataFrame, **expressions: Column) -> DataFrame:
    """Add or replace columns with expensive expressions, evaluating each once per row.

    After ``withColumns``, Catalyst inlines an expression into every downstream filter on its
    column, so the same string is parsed repeatedly. A one-row generator prevents that while still
    allowing predicate pushdown on other columns.
    """
    passthrough_cols = [name for name in rows.columns if name not in expressions]
    return rows.select(
        *passthrough_cols, inline(array(struct(*alias_columns(**expressions))))
    )


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, allows predicate pushdown."""
    return rows.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def pivot_sums(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    on: str,
    value: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Sum ``value`` by key, pivoting the labels in ``on`` to the names mapped in ``columns``.

    A cell without values is null. Conditional sums need one shuffle, whereas ``pivot`` needs two.
    """
    sums = [
        sum_where(col(on) == label, value).alias(name)
        for label, name in columns.items()
    ]
    return rows.groupBy(*keys).agg(*sums)


def summarize(rows: DataFrame, keys: Sequence[ColumnOrName], value: str) -> DataFrame:
    """Compute the row count, non-null count, sum, min, max and mean of a column by key."""
    return (
        rows.groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            count(value).alias("value_count"),
            F.sum(value).alias("total"),
            F.min(value).alias("smallest"),
            F.max(value).alias("largest"),
        )
        .withColumn("mean", try_divide("total", "value_count"))
    )


def aggregate_by_country_and_world(
    rows: DataFrame, country: str, keys: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Aggregate by key at both country and world level; ``scope`` identifies the level."""
    scope = when(grouping(country) == 1, "world").otherwise("country")
    return (
        rows.groupingSets([[country, *keys], list(keys)], country, *keys)
        .agg(*alias_columns(scope=scope, **aggregations))
        .select("scope", country, *keys, *aggregations)
    )


def max_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Return the maximum tuple of ``order`` columns for each key, with nulls sorting lowest.

    ``aggregations`` are additional aggregates over all rows of the key. Using an aggregate rather
    than a ranking window lets partial aggregation reduce hot keys before the shuffle.
    """
    # Spark uses a sort-based aggregate here; a leading hash avoids most string comparisons.
    return (
        rows.groupBy(xxhash64(*keys), *keys)
        .agg(F.max(struct(*order)).alias("greatest"), *alias_columns(**aggregations))
        .select(*keys, "greatest.*", *aggregations)
    )


def full_outer_join_all(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Full outer join DataFrames in a single shuffle. Each must be unique by ``keys``."""
    unioned_df = union_all(*dfs)
    measures = [
        F.max(name).alias(name) for name in unioned_df.columns if name not in keys
    ]
    return unioned_df.groupBy(*keys).agg(*measures)


def union_all(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df
