"""Round-trip tests for token shards and their Elias-Fano indexes."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from epilake.llm import elias_fano, queries
from epilake.llm.token_files import TokenShard, read_token_files, write_token_files
from epilake.llm.tokens import DocumentEncoder
from epilake.session import session_settings
from tests.llm.support import documents, collect_texts
from tests.support import assert_rows_equal, read_files


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir) -> str:
    return str(tokenizer_dir / "byte_bpe_50k.json")


def reference_token_ids(docs, tokenizer_path: str, end_id: int = 2) -> list[tuple]:
    encode = Tokenizer.from_file(tokenizer_path).encode
    return [
        (
            doc_id,
            np.array(
                encode(text, add_special_tokens=False).ids + [end_id], "<u4"
            ).tobytes(),
        )
        for doc_id, text in collect_texts(docs)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 5)).map(sorted))
def test_elias_fano_round_trips_sorted_integers(values):
    index = elias_fano.EliasFano(elias_fano.encode(values))
    assert index.select(np.arange(len(index))[::-1]).tolist() == values[::-1]


def test_elias_fano_encodes_offsets_in_near_optimal_space():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 2000, 50_000)
    lengths[777] = 5_000_000
    offsets = np.cumsum(lengths)
    ranks = rng.integers(50_000, size=9000)
    encoded = elias_fano.encode(offsets)
    assert 8 * len(encoded) / len(offsets) < np.log2(lengths.mean()) + 2.2
    assert np.array_equal(elias_fano.EliasFano(encoded).select(ranks), offsets[ranks])


def test_elias_fano_rejects_unsorted_input_and_out_of_range_ranks():
    with pytest.raises(ValueError):
        elias_fano.encode([2, 1])
    with pytest.raises(IndexError):
        elias_fano.EliasFano(elias_fano.encode([1, 2])).select([2])


def test_documents_round_trip_in_order_across_shards(
    spark, docs, vocabulary, tmp_path, nothing_is_small
):
    encoder = DocumentEncoder.from_file(vocabulary, end_id=2)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        write_token_files(docs, encoder, str(tmp_path), shard_ids=9000)
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert_rows_equal(
        [(row.doc_id, row.ids) for row in actual], reference_token_ids(docs, vocabulary)
    )
    lengths = [row.n_tokens for row in actual]
    assert [row.start for row in actual] == np.cumsum([0, *lengths])[:-1].tolist()
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in actual]
    assert sort_keys == sorted(sort_keys)


def test_stored_tokens_query_returns_offsets_lengths_and_checksums(
    spark, sample_dir, vocabulary
):
    docs = queries.read_table(spark, sample_dir, "documents")
    expected = []
    start = 0
    for doc_id, ids in sorted(reference_token_ids(docs, vocabulary)):
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert_rows_equal(queries.stored_tokens(spark, sample_dir), expected)


@pytest.mark.parametrize(("end_id", "width"), [(2, 2), (70_000, 4)])
def test_shard_is_readable_without_spark(spark, vocabulary, tmp_path, end_id, width):
    docs = documents(spark, [(5, "second text"), (3, "first")])
    encoder = DocumentEncoder.from_file(vocabulary, end_id)
    write_token_files(docs, encoder, str(tmp_path))
    (content,) = read_files(tmp_path / "shards").values()
    shard = TokenShard(pa.BufferReader(content))
    expected_ids = reference_token_ids(docs, vocabulary, end_id)[0][1]
    assert (
        shard[1].itemsize == width and shard[1].astype("<u4").tobytes() == expected_ids
    )
    assert content.startswith(shard[0].tobytes()) and shard.doc_ids(
        0, 2
    ).to_pylist() == [3, 5]
    with pytest.raises(ValueError, match="cut off"):
        TokenShard(pa.BufferReader(content[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(docs, encoder, str(tmp_path))
