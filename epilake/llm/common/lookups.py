"""Join per-key aggregates back to rows under heavy skew, such as one key holding a third of them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from epilake.operators.joins import materialize_with_size
from epilake.session import get_shuffle_partitions

BROADCAST_BYTES = 16 << 20

# Salts are hash-partitioned, so several per partition are needed for an even distribution.
_SALTS_PER_PARTITION = 8


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: str | None = None
) -> DataFrame:
    """Left-join ``lookup``, which must have at most one row per key.

    The lookup is materialized, and broadcast only if its measured size is small. Otherwise the join
    is salted with a hash of ``salt_by``, and each lookup row is replicated only for the salts in
    use. Omit ``salt_by`` if there can be no hot keys.
    """
    materialized_df, size_bytes = materialize_with_size(lookup, "lookup")
    if size_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(materialized_df), list(keys), "left")
    if salt_by is None:
        return rows.join(materialized_df, list(keys), "left")
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    salted_df = rows.withColumn("salt", pmod(xxhash64(salt_by), lit(num_salts)))
    salted_lookup_df = (
        salted_df.select(*keys, "salt").distinct().join(materialized_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "salt"], "left").drop("salt")
