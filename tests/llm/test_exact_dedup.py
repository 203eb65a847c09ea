"""Tests for exact deduplication against SQL and pure-Python reference implementations."""

import hashlib
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql.functions import col, spark_partition_id

from epilake.definitions import load_sql_definition
from epilake.llm import queries
from epilake.llm.common.bloom import BloomFilter
from epilake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    split_duplicate_candidates,
)
from tests.llm.support import get_physical_plan, collect_texts
from tests.support import assert_rows_equal


def reference_duplicate_flags(docs) -> list[tuple]:
    ids_by_digest = defaultdict(list)
    for doc_id, text in collect_texts(docs):
        ids_by_digest[hashlib.sha256(text.encode()).hexdigest()].append(doc_id)
    flagged_rows = []
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda value: (value is not None, value or 0), reverse=True)
        flagged_rows += [
            (value, ids[0], len(ids), n == 0, digest) for n, value in enumerate(ids)
        ]
    return flagged_rows


def test_query_matches_sql_definition(spark, larger_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{larger_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(load_sql_definition("exact_copies"))
    result = queries.exact_copies(spark, larger_dir)
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())


def test_duplicate_flags_match_reference(docs):
    assert_rows_equal(find_exact_duplicates(docs), reference_duplicate_flags(docs))


def test_drop_duplicates_returns_kept_rows_unchanged(docs):
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and set(deduped_df.collect()) <= set(
        docs.collect()
    )
    assert_rows_equal(
        deduped_df.select("doc_id"),
        [row[:1] for row in reference_duplicate_flags(docs) if row[3]],
    )


@pytest.mark.parametrize("blocks", [1, 5])
def test_saturated_bloom_filter_and_shuffle_joins_do_not_change_results(
    odd_docs, nothing_is_small, blocks
):
    result = find_exact_duplicates(odd_docs, bloom=BloomFilter(1, blocks))
    assert_rows_equal(result, reference_duplicate_flags(odd_docs))


def test_bloom_filter_has_few_false_positives_and_no_false_negatives(spark):
    value_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id < 9000 THEN id DIV 3 ELSE id END AS value"
    )
    df = spark.range(60_000).selectExpr("id", value_expr)
    unique_df, candidates_df = split_duplicate_candidates(
        df, col("value"), BloomFilter(words=500)
    )
    is_duplicate = "id % 3 = 0 OR id < 9000"
    assert (
        unique_df.where(is_duplicate).isEmpty()
        and candidates_df.where(is_duplicate).count() == 26_000
    )
    assert (
        unique_df.count() + candidates_df.count() == 60_000
        and unique_df.count() > 0.96 * 34_000
    )


def test_heavily_duplicated_row_is_spread_across_partitions(spark, nothing_is_small):
    docs = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS doc_id")
    flagged_df = find_exact_duplicates(
        docs.withColumn("text", col("doc_id").cast("string"))
    )
    rows = flagged_df.withColumn("task", spark_partition_id()).collect()
    duplicates = [row for row in rows if row.doc_id == 0]
    assert sum(row.kept for row in duplicates) == 1 and {
        row.group_size for row in duplicates
    } == {10_000}
    assert max(Counter(row.task for row in duplicates).values()) < 7_000


def test_plans_avoid_python_execution_and_do_not_shuffle_unique_rows(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    unique_df, _ = split_duplicate_candidates(docs, col("text"))
    assert "partitioning" not in get_physical_plan(unique_df)
    for plan in (
        get_physical_plan(find_exact_duplicates(docs)),
        get_physical_plan(drop_exact_duplicates(docs)),
    ):
        assert not any(
            keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD")
        )
