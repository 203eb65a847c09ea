"""Join helpers that handle skewed keys and choose when to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from epilake.functions.measures import or_zero
from epilake.operators.partitioning import estimate_size_bytes
from epilake.session import get_shuffle_partitions
from epilake.sources.scratch import materialize_and_measure

BROADCAST_LIMIT_BYTES = 32 << 20
ROWS_PER_SALT_BUCKET = 256

# Assumed ratio of in-memory size to on-disk size.
_DECOMPRESSION_FACTOR = 16
_FIELD_BYTES = 8
_BIT_SET_WORDS = 1 << 21


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's source files are small; otherwise allow a shuffle."""
    return _broadcast_within_limit(
        table, estimate_size_bytes(table) * _DECOMPRESSION_FACTOR
    )


def join_payloads(payloads: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Join ``requests`` to ``payloads`` on ``key``, minimizing the shuffle of unmatched payloads.

    If ``requests`` is too large to broadcast, a fixed-size Bloom filter of its keys is broadcast
    instead, which removes most unmatched payloads before the shuffle.
    """
    materialized_df, size_bytes = materialize_with_size(requests, "wanted")
    if size_bytes > BROADCAST_LIMIT_BYTES:
        word_index = pmod(xxhash64(key), lit(_BIT_SET_WORDS))
        bit_mask = call_function("shiftleft", lit(1).cast("long"), F.hash(key))
        bit_set = materialized_df.groupBy(word_index.alias("word")).agg(
            bit_or(bit_mask).alias("bits")
        )
        is_set = (col("word") == word_index) & (col("bits").bitwiseAND(bit_mask) != 0)
        payloads = payloads.join(broadcast(bit_set), is_set, "left_semi")
    return payloads.join(_broadcast_within_limit(materialized_df, size_bytes), key)


def join_shared_payloads(
    payloads: DataFrame, requests: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Join like :func:`join_payloads`, salting hot keys where many requests share one payload.

    Without salting, one task would process every request for a key. Keys with more than
    ``ROWS_PER_SALT_BUCKET`` requests are split into salt buckets by hashing ``salt_by``, and the
    payload is replicated to each bucket.
    """
    bucket_counts = requests.groupBy(key).agg(
        ceil(count("*") / ROWS_PER_SALT_BUCKET).alias("lots")
    )
    hot_keys = materialize_for_join(bucket_counts.filter("lots > 1"), "popular")
    salted_requests = requests.join(hot_keys, key).withColumn(
        "lot", pmod(xxhash64(salt_by), "lots")
    )
    all_salts = explode(sequence(lit(0), col("lots") - 1))
    replicated_payloads = (
        payloads.join(hot_keys, key).withColumn("lot", all_salts).hint("shuffle_hash")
    )
    partitioned_df = salted_requests.repartition(
        get_shuffle_partitions(requests.sparkSession), key, "lot"
    )
    hot_key_matches = partitioned_df.join(replicated_payloads, [key, "lot"]).drop(
        "lots", "lot"
    )
    return join_payloads(
        payloads, requests.join(hot_keys, key, "left_anti"), key
    ).unionByName(hot_key_matches)


def materialize_for_join(rows: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result and add a broadcast hint if its measured size is small.

    Spark learns the size of an aggregate too late to avoid shuffling the other side of the join.
    """
    return _broadcast_within_limit(*materialize_with_size(rows, label))


def skew_join(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join on ``keys`` and an optional ``condition``, allowing AQE to split hot keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides read directly from a
    shuffle, which is not the case for a side just aggregated by the same keys. Adding a hash of
    the keys to the join condition forces a separate shuffle for that side.
    """
    right_keys = [f"other_{key}" for key in keys]
    join_conditions = [xxhash64(*keys) == xxhash64(*right_keys)]
    join_conditions += [
        col(key) == col(right_key) for key, right_key in zip(keys, right_keys)
    ]
    if condition is not None:
        join_conditions.append(condition)
    right_df = right_df.withColumnsRenamed(dict(zip(keys, right_keys)))
    return rows.join(right_df, join_conditions, how).drop(*right_keys)


def materialize_with_size(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its estimated in-memory size in bytes."""
    row_bytes = _estimate_value_bytes(struct("*"), rows.schema)
    return materialize_and_measure(rows, label, or_zero(F.sum(row_bytes)))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    base_bytes = lit(_FIELD_BYTES).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            base_bytes,
        )
    if isinstance(kind, ArrayType):
        array_bytes = aggregate(
            value,
            base_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return base_bytes + or_zero(array_bytes)
    if isinstance(kind, (StringType, BinaryType)):
        return base_bytes + or_zero(octet_length(value))
    return base_bytes


def _broadcast_within_limit(rows: DataFrame, size_bytes: int) -> DataFrame:
    return broadcast(rows) if size_bytes <= BROADCAST_LIMIT_BYTES else rows
