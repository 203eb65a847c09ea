"""Two-pass exact deduplication with a Bloom filter, using only DataFrame functions.

The first pass adds a hash of every text to a counting Bloom filter. Counters that reach two are
converted to a bounded-size bit filter, which is broadcast. The second pass probes that filter.
Rows that miss are guaranteed to be unique and skip the shuffle. Only the remaining duplicate
candidates are shuffled and compared by SHA-256.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
)

from epilake.functions.columns import alias_columns, quoted
from epilake.llm.common.bloom import BloomFilter
from epilake.llm.common.documents import normalize_id, deduplicate_by_key, row_as_struct
from epilake.llm.common.lookups import join_lookup
from epilake.sources.scratch import materialize


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    bloom: BloomFilter | None = None,
) -> DataFrame:
    """Group documents with identical text and flag the row to keep in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts of any length match if their bytes are identical; null is treated as empty. Each group
    keeps the row with the largest id, with null ids sorting lowest. Rows with the same id and text
    all count toward the group size, but only one can be ``kept``. Other columns are ignored, and
    empty input produces empty output.
    """
    digest = sha2(_text(text_column), 256)
    digests_df = docs.select(
        *alias_columns(doc_id=normalize_id(id_column), text_sha256=digest)
    )
    digests_df = materialize(
        digests_df.withColumn("number", monotonically_increasing_id()), "digests"
    )
    unique_df, candidates_df = split_duplicate_candidates(
        digests_df, col("text_sha256"), bloom
    )
    agg_exprs = alias_columns(
        keeper=F.max(struct("doc_id", "number")), group_size=count("*")
    )
    groups_df = candidates_df.groupBy("text_sha256").agg(*agg_exprs)
    keep_columns = alias_columns(
        keep_id="keeper.doc_id", kept=col("number") == col("keeper.number")
    )
    flagged_df = join_lookup(
        candidates_df, groups_df, ["text_sha256"], "number"
    ).select("doc_id", *keep_columns, "group_size", "text_sha256")
    singleton_columns = alias_columns(
        keep_id="doc_id", group_size=lit(1).cast("long"), kept=lit(True)
    )
    return unique_df.select("doc_id", *singleton_columns, "text_sha256").unionByName(
        flagged_df
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    bloom: BloomFilter | None = None,
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns unchanged.

    Ties between rows with the same id and text are broken by a hash of the other columns.
    """
    text = _text(text_column, "row.")
    unique_df, candidates_df = split_duplicate_candidates(
        docs.select(row_as_struct()), text, bloom
    )
    deduplicated_df = deduplicate_by_key(
        candidates_df, [sha2(text, 256)], col(f"row.{quoted(id_column)}")
    )
    return unique_df.union(deduplicated_df).select("row.*")


def split_duplicate_candidates(
    df: DataFrame, key: Column, bloom: BloomFilter | None = None
) -> tuple[DataFrame, ...]:
    """Split ``df`` into rows whose ``key`` is guaranteed unique and possible duplicates."""
    bloom = bloom or BloomFilter.fitting(df.sparkSession)
    return bloom.split(df, key, bloom.of_repeats(df, key))


def _text(text_column: str, prefix: str = "") -> Column:
    return coalesce(col(prefix + quoted(text_column)).cast("string"), lit(""))
