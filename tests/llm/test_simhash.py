"""Tests for SimHash near-deduplication against a brute-force pairwise reference."""

import re
import string
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from epilake.llm import simhash
from tests.llm.support import (
    LONG_TEXT,
    connected_components,
    documents,
    min_non_null_id,
    collect_texts,
)
from tests.support import assert_rows_equal

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text: str, shingle_words: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(ASCII_LOWERCASE_TABLE))
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    shingles = [" ".join(words[n : n + shingle_words]) for n in starts]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints: list[int], max_distance: int = 3) -> list[set[int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return connected_components(len(fingerprints), edges)


def assert_operators_match_reference(docs):
    rows = collect_texts(docs)
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_groups(fingerprints)
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min_non_null_id(rows[n][0] for n in group),
            len(group),
        )
        for (doc_id, _), value, group in zip(rows, fingerprints, groups)
    ]
    assert_rows_equal(simhash.find_near_duplicates(docs), expected)
    deduplicated = simhash.drop_near_duplicates(docs)
    actual = deduplicated.collect()
    assert deduplicated.dtypes == docs.dtypes and set(actual) <= set(docs.collect())
    canonical_ids = [row[2:3] for n, row in enumerate(expected) if n == min(groups[n])]
    assert_rows_equal([row[:1] for row in actual], canonical_ids)


def test_fingerprints_groups_and_deduplicated_rows_match_reference(docs):
    assert_operators_match_reference(docs)


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_shingles_span_chunk_boundaries_in_long_texts(spark, shingle_words):
    gap, word = " " * 70_000, "X" * 70_000
    texts = [
        gap,
        f"a{gap}b",
        f"a{gap}b{gap}c{gap}",
        f"{word}\t{word}\n{word} a b c",
        LONG_TEXT,
    ]
    actual = documents(spark, enumerate(texts)).select(
        "doc_id", simhash.compute_simhash(col("text"), shingle_words)
    )
    expected = {
        n: reference_fingerprint(text, shingle_words) for n, text in enumerate(texts)
    }
    assert {doc_id: value % 2**64 for doc_id, value in actual.collect()} == expected


def test_large_input_query_plans_match_reference(odd_docs, nothing_is_small):
    assert_operators_match_reference(odd_docs)


@pytest.mark.parametrize(
    ("distance", "block_rows"), [(0, 2048), (1, 8), (3, 8), (3, 2048), (6, 8)]
)
def test_grid_join_components_match_reference(spark, monkeypatch, distance, block_rows):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block_rows)
    rng = Random(distance)

    def flip_random_bits(value: int, num_bits: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    seeds = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    neighbors = [
        flip_random_bits(seed, rng.choice([distance, distance + 1])) for seed in seeds
    ]
    dense_cluster = [flip_random_bits(seeds[2], 4, bit_width=14) for _ in range(150)]
    fingerprints = sorted({*seeds, *neighbors, *dense_cluster})
    signed = [value - (value >> 63 << 64) for value in fingerprints]
    df = spark.createDataFrame([(value,) for value in signed * 2], "fingerprint long")
    edges = simhash.link_fingerprints(df, distance).collect()
    actual = connected_components(
        len(fingerprints), [map(signed.index, edge) for edge in edges]
    )
    assert actual == reference_groups(fingerprints, distance)


def test_rejects_invalid_parameters(odd_docs):
    with pytest.raises(ValueError, match="shingle_words"):
        simhash.find_near_duplicates(odd_docs, shingle_words=0)
    with pytest.raises(ValueError, match="max_distance"):
        simhash.link_fingerprints(odd_docs, 64)
