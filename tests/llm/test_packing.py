"""Tests that sequence packing preserves every token and fills each context window optimally."""

import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from epilake.llm import packing, queries
from epilake.llm.tokens import DocumentEncoder
from tests.llm.support import table, collect_texts
from tests.support import assert_rows_equal

EDGE_CASE_FRAGMENTS = [*" \n\t  　\u0085́aZé你😀1.,!'", "'s", "  ", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("specials_as_text", [False, True])
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer_dir, name, specials_as_text
):
    rng = np.random.default_rng(1)
    path = str(tokenizer_dir / name)
    texts = [
        "".join(rng.choice(EDGE_CASE_FRAGMENTS, rng.integers(12))) for _ in range(5000)
    ]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = specials_as_text
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    encoded = DocumentEncoder.from_file(path, 7, specials_as_text).encode(
        [batch[:99], batch[99:]]
    )
    actual = [
        part.tolist()
        for _, ids, offsets in encoded
        for part in np.split(ids, offsets[1:-1])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(0, 9)))
def test_each_pattern_includes_longest_piece_and_maximizes_fill(length_counts):
    remaining = +Counter(length_counts)
    for pattern, repeats in packing.plan_packing_patterns(length_counts, 30):
        for _ in range(repeats):
            longest, *other_lengths = sorted(remaining.elements(), reverse=True)
            subset_sums = {longest}
            for length in other_lengths:
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 30
                }
            assert (
                longest in pattern
                and pattern <= remaining
                and sum(pattern.elements()) == max(subset_sums)
            )
            remaining -= pattern
    assert not remaining


def test_plan_for_billions_of_pieces_is_compact_with_minimal_padding():
    length_counts = {
        length: int(3e7 * np.exp(-length / 700)) + length for length in range(1, 2049)
    }
    plan = list(packing.plan_packing_patterns(length_counts, 2048))
    total_tokens = sum(length * count for length, count in length_counts.items())
    assert (
        len(plan) < 10_000
        and sum(repeats for _, repeats in plan) * 2048 < 1.0001 * total_tokens
    )


def assert_contiguous(pieces: list, capacity: int) -> None:
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for expected_id, (sequence_id, sequence) in enumerate(
        groupby(pieces, lambda p: p.sequence_id)
    ):
        next_offset = 0
        for piece in sequence:
            assert (sequence_id, piece.offset) == (expected_id, next_offset)
            next_offset += piece.length
        assert next_offset <= capacity


def test_every_token_belongs_to_exactly_one_piece(
    docs, tokenizer_dir, nothing_is_small
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    expected = []
    for doc_id, text in collect_texts(docs):
        ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4"
        )
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append(
                (doc_id, start, len(piece), zlib.crc32(piece), len(ids), bytes(piece))
            )
    pieces = packing.assign_pieces_to_sequences(
        queries.build_training_pieces(docs)
    ).collect()
    assert_rows_equal([piece[:6] for piece in pieces], expected)
    assert_contiguous(pieces, 2048)


def test_packs_sample_with_minimal_padding(spark, larger_dir):
    pieces = queries.packed_pieces(spark, larger_dir).collect()
    num_sequences = len({piece.sequence_id for piece in pieces})
    assert num_sequences <= sum(piece.length for piece in pieces) / 2048 + 2


def test_assembled_sequences_contain_pieces_and_padding(spark, odd_docs, tokenizer_dir):
    encoder = DocumentEncoder.from_file(
        str(tokenizer_dir / "byte_bpe_50k.json"), end_id=2
    )
    short_docs = odd_docs.filter("length(text) < 100")
    assigned = packing.assign_pieces_to_sequences(
        packing.split_into_pieces(short_docs, encoder, 11), 11
    )
    assembled = packing.assemble_sequences(assigned, 11, pad_id=9)
    sequences = {row.sequence_id: row for row in assembled.collect()}
    for piece in assigned.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
    for row in sequences.values():
        padding = [] if row.length.bit_count() == 1 else [9] * (11 - row.length)
        assert np.frombuffer(row.ids, "<u4")[row.length :].tolist() == padding


def test_assignment_preserves_columns_and_is_independent_of_partitioning(spark):
    rows = [(n, 0, 5 if n % 3 == 0 else n % 16 + 1) for n in range(300)]
    pieces = table(spark, rows, "doc_id long, start long, length long")
    assigned = packing.assign_pieces_to_sequences(pieces, 16)
    assert assigned.columns == [*pieces.columns, "sequence_id", "offset"]
    assert_contiguous(assigned.collect(), 16)
    assert_rows_equal(
        packing.assign_pieces_to_sequences(pieces.repartition(5), 16),
        assigned.collect(),
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.assign_pieces_to_sequences(pieces, 8)
