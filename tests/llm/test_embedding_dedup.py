"""Tests for the embedding similarity join against a brute-force pairwise comparison."""

import math

import duckdb
import numpy as np
import pytest

from epilake.definitions import load_sql_definition
from epilake.llm import embedding_dedup, queries
from epilake.llm.embedding_dedup import find_similar_vectors
from tests.llm.support import connected_components, min_non_null_id, table
from tests.support import assert_rows_equal

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_dedup(rows: list[tuple], min_cosine: float = 0.98) -> list[tuple]:
    def normalize(vector):
        if (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        ):
            return np.array(vector) / math.hypot(*vector)

    unit_vectors = {
        n: normalize(vector)
        for n, (_, vector, label) in enumerate(rows)
        if label is not None
    }
    unit_vectors = {
        n: vector for n, vector in unit_vectors.items() if vector is not None
    }
    edges = [
        (a, b)
        for a in unit_vectors
        for b in unit_vectors
        if a != b
        and rows[a][2] == rows[b][2]
        and len(unit_vectors[a]) == len(unit_vectors[b])
        if unit_vectors[a] @ unit_vectors[b] >= min_cosine
    ]
    degrees = (
        np.bincount([a for a, _ in edges], minlength=len(rows)).tolist() if rows else []
    )
    keep_ids = [
        min_non_null_id(rows[n][0] for n in component)
        for component in connected_components(len(rows), edges)
    ]
    return [
        (row[0], degree, keep_id, row[0] == keep_id)
        for row, degree, keep_id in zip(rows, degrees, keep_ids)
    ]


def make_skewed_embeddings(dimensions: int) -> list[tuple]:
    """Generate near-threshold pairs, a dense cluster, and one vector repeated in a third of the rows."""
    rng = np.random.default_rng(dimensions)
    base_vectors = rng.normal(size=(150, dimensions))
    near_duplicates = base_vectors * 3 + rng.normal(size=base_vectors.shape) * 0.6
    dense_cluster = base_vectors[0] + rng.normal(size=(100, dimensions)) * 0.14
    vectors = np.concatenate(
        [base_vectors, near_duplicates, dense_cluster, [base_vectors[1]] * 200]
    )
    ids = rng.permutation(len(vectors)).tolist()
    return [
        (ids[n], vector, int(n % 5 == 0)) for n, vector in enumerate(vectors.tolist())
    ]


def test_query_matches_sql_definition(spark, tmp_path):
    table(spark, make_skewed_embeddings(8), EMBEDDINGS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    conn = duckdb.connect()
    conn.read_parquet(f"{tmp_path}/embeddings.parquet/*.parquet").create_view(
        "embeddings"
    )
    expected = conn.sql(load_sql_definition("similar_vectors"))
    result = queries.similar_vectors(spark, str(tmp_path))
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())


@pytest.mark.parametrize("dimensions", [3, 32])
@pytest.mark.parametrize(
    "layout", [{"cell_rows": 8}, {"cell_rows": 2, "max_pivots": 14}], ids=str
)
def test_finds_all_similar_pairs_with_many_pivots_and_tiles(
    spark, monkeypatch, nothing_is_small, dimensions, layout
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 16)
    monkeypatch.setattr(embedding_dedup, "BLOCK_VALUES", 0)
    rows = make_skewed_embeddings(dimensions)
    assert_rows_equal(
        find_similar_vectors(table(spark, rows, EMBEDDINGS_SCHEMA), **layout),
        reference_dedup(rows),
    )


def test_counts_each_similar_pair_once_in_skewed_cell(spark):
    rng = np.random.default_rng(0)
    vectors = np.concatenate([1 + rng.normal(size=(2600, 16)) * 0.14, np.eye(16)])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(n, vector, 1) for n, vector in enumerate(vectors.tolist())]
    result = find_similar_vectors(table(spark, rows, EMBEDDINGS_SCHEMA), max_pivots=2)
    degrees = (unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1
    assert_rows_equal(
        result.select("vec_id", "n_links"), list(enumerate(degrees.tolist()))
    )


def test_near_threshold_cosines_use_double_precision(spark):
    rows = []
    for label, rotation in enumerate(np.linspace(0, 6, 40)):
        for angle in (0, math.acos(0.98 + 1e-12), -math.acos(0.98 - 1e-12)):
            rows.append(
                (
                    len(rows),
                    [math.cos(rotation + angle), math.sin(rotation + angle)],
                    label,
                )
            )
    result = find_similar_vectors(table(spark, rows, EMBEDDINGS_SCHEMA)).select(
        "vec_id", "n_links"
    )
    assert_rows_equal(result, [(n, int(n % 3 < 2)) for n in range(len(rows))])


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], 1), (20, [1.0, 0.0], 1), (None, [1e300, 1e290], 1)]
    rows += [(21, [1e-300, -0.0], 1), (22, [1.0, 0.0, 0.0], 1), (23, [-1.0, 0.0], 1)]
    rows += [
        (24, [1.0, 0.0], None),
        (25, [1.0, 0.0], None),
        (26, [1.0, 0.0], 2),
        (None, None, 3),
    ]
    assert_rows_equal(
        find_similar_vectors(table(spark, rows, EMBEDDINGS_SCHEMA), cell_rows=1),
        reference_dedup(rows),
    )


def test_threshold_is_inclusive_and_label_column_is_optional(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [3.0, 4.0], 2), (3, [3.0, -4.0001], None)]
    result = find_similar_vectors(
        table(spark, rows, EMBEDDINGS_SCHEMA), 0.6, label_column=None
    )
    assert_rows_equal(result, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).isEmpty()
