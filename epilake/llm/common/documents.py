"""Helpers for normalizing and deduplicating document tables.

An operator either selects the columns it needs or packs the whole row into one struct, so extra
input columns never collide with its internal column names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from epilake.functions.columns import quoted


def normalize_id(id_column: str) -> Column:
    """Cast an integer id column to long."""
    return col(quoted(id_column)).cast("long")


def sanitize_text(text_column: str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(quoted(text_column)).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text``. The text is never null."""
    return docs.select(
        normalize_id(id_column).alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )


def row_as_struct() -> Column:
    """Pack all columns into a ``row`` struct. Select ``row.*`` to unpack them."""
    return struct("*").alias("row")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[Column | str], *priority: Column
) -> DataFrame:
    """Keep the ``row`` with the highest ``priority`` for each key, breaking ties by row hash.

    Map-side aggregation means each task shuffles at most one row per key.
    """
    rank = struct(*priority, xxhash64(to_json("row")))
    return df.groupBy(*keys).agg(max_by("row", rank).alias("row")).select("row")
