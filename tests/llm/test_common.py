"""Tests for the shared utilities, using brute-force references and skewed keys."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from epilake.llm.common import components as graph
from epilake.llm.common import word_memo
from epilake.llm.common.arrays import iter_bounded_slices
from epilake.llm.common.lookups import join_lookup
from epilake.llm.common.numbering import with_global_position
from epilake.llm.common.tiles import partition_into_tiles, read_tiles
from epilake.session import session_settings
from tests.llm.support import connected_components, get_physical_plan
from tests.support import assert_rows_equal


def test_slices_respect_size_limit_and_cover_all_items():
    result = list(iter_bounded_slices(np.array([3, 0, 2, 9, 0, 5, 1]), 5))
    assert result == [slice(0, 3), slice(3, 4), slice(4, 6), slice(6, 7)]


def test_hot_key_is_spread_across_partitions_without_broadcast(spark, nothing_is_small):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, nullif(id, 1)) AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = join_lookup(df, df.dropna().groupBy("key").count(), ["key"], "id")
        rows = joined_df.select("count", spark_partition_id().alias("task")).collect()
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert Counter(row["count"] for row in rows) == {10_000: 10_000, 1: 19_999, None: 1}
    assert max(Counter(row.task for row in rows).values()) < 2 * 30_000 / 16


def test_positions_are_global_across_range_partitions(spark, nothing_is_small):
    df = spark.range(999).selectExpr("id * 7 % 999 AS value")
    assert_rows_equal(with_global_position(df, ["value"]), [(n, n) for n in range(999)])


def test_each_pair_in_skewed_cell_appears_in_exactly_one_bounded_tile(spark):
    rng = Random(1)
    cells = [0] * 300 + [rng.randrange(1, 40) for _ in range(200)]
    members = [(cell, node, rng.random() < 0.4) for node, cell in enumerate(cells)]
    df = spark.createDataFrame(members, "cell int, node long, home boolean")
    batches = partition_into_tiles(df, ["cell"], "node", 20).toArrow().to_batches(7)
    tile_pairs = []
    for tiles in read_tiles(batches, ["cell"]):
        nodes = tiles.rows["node"].to_pylist()
        for start, middle, end, is_inner in zip(
            tiles.starts, tiles.middles, tiles.ends, tiles.inner
        ):
            assert end - start <= 80
            for i in range(start, middle):
                candidates = nodes[i + 1 if is_inner else middle : end]
                tile_pairs += [tuple(sorted((nodes[i], other))) for other in candidates]
    all_pairs = combinations(members, 2)
    assert sorted(tile_pairs) == [
        (a[1], b[1]) for a, b in all_pairs if a[0] == b[0] and (a[2] or b[2])
    ]


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_handles_long_chain_star_and_self_loops(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(graph, "EDGES_PER_TASK", edges_per_task)
    rng = Random(2)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *[(399, n) for n in range(200, 399)], (400, 400)]
    edges += [(rng.randrange(401, 500), rng.randrange(401, 500)) for _ in range(60)] * 2
    rng.shuffle(edges)
    expected = [
        (n, min(component))
        for n, component in enumerate(connected_components(500, edges))
        if n > min(component)
    ]
    assert_rows_equal(
        graph.connected_components(spark.createDataFrame(edges, graph.EDGE_SCHEMA)),
        expected,
    )


def word_lengths(texts: pa.Array) -> pa.Array:
    lengths = [[len(word) for word in text.split()] for text in texts.to_pylist()]
    return pa.array(lengths, pa.list_(pa.int32()))


def test_word_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(word_memo, "MEMO_BYTES", 200)
    cache = word_memo.WordEncodingCache(word_lengths)
    rng = Random(3)
    for _ in range(20):
        words = [
            ["é" * rng.randrange(9) for _ in range(rng.randrange(5))] for _ in range(4)
        ]
        texts = pa.array(map(" ".join, words))
        assert cache.encode(texts) == word_lengths(texts)


def test_word_cache_is_bypassed_when_tokenizer_crosses_word_boundaries():
    def encode_text_lengths(texts: pa.Array) -> pa.Array:
        return pa.array(
            [[len(text)] for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    assert word_memo.WordEncodingCache(encode_text_lengths).encode(
        pa.array(["a b c"])
    ).to_pylist() == [[5]]
