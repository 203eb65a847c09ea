"""Tests that suffix-array encoding matches SentencePiece and decodes to the original text."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from epilake.llm import piece_lattice, queries
from epilake.llm.sentence_pieces import PieceCodec, decode_documents, encode_documents
from tests.llm.support import table, collect_texts
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def model_path(tokenizer_dir) -> str:
    return str(tokenizer_dir / "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


def test_token_ids_match_sentencepiece_and_round_trip(docs, model_path, library):
    encoded = encode_documents(docs, model_path)
    expected = [(doc_id, library.encode(text)) for doc_id, text in collect_texts(docs)]
    assert_rows_equal(
        encoded, [(doc_id, ids, len(ids), True) for doc_id, ids in expected]
    )
    assert_rows_equal(decode_documents(encoded, model_path), collect_texts(docs))


def test_all_sample_documents_round_trip(spark, larger_dir):
    assert_rows_equal(
        queries.piece_ids(spark, larger_dir).groupBy("round_trip").count(),
        [(True, 1000)],
    )


def test_encoding_of_random_piece_strings_matches_sentencepiece(library):
    rng = Random(1)
    pieces = [
        library.id_to_piece(n).replace("▁", " ") for n in range(259, len(library))
    ]
    edge_cases = [
        " ",
        "  ",
        " " * 17,
        "▁",
        "-",
        "=" * 9,
        "a",
        "aa",
        "\n",
        "\U0010ffff",
        "ᚠ",
    ]
    texts = [
        "".join(rng.choices(pieces + edge_cases * 1500, k=6)) for _ in range(6000)
    ] + pieces
    actual = PieceCodec(library.serialized_model_proto()).encode(pa.array(texts))
    assert actual.to_pylist() == library.encode(texts, num_threads=1)


def test_decodes_null_special_and_invalid_token_ids(spark, model_path, library):
    word_id, lead_byte_id = library.piece_to_id(["▁word", "<0xC3>"])
    rows = [
        (1, None),
        (2, []),
        (3, [1, word_id, word_id, 2]),
        (4, [None, 10**12]),
        (None, [lead_byte_id]),
    ]
    actual = decode_documents(
        table(spark, rows, "doc_id long, ids array<long>"), model_path
    )
    assert_rows_equal(
        actual, [(1, ""), (2, ""), (3, "word word"), (4, " ⁇  ⁇ "), (None, "�")]
    )


def merged(text: str, scores: dict[str, float]) -> list[str]:
    parts = list(text)
    while merge_positions := [
        n for n, (a, b) in enumerate(pairwise(parts)) if a + b in scores
    ]:
        n = max(merge_positions, key=lambda pos: scores[parts[pos] + parts[pos + 1]])
        parts[n : n + 2] = [parts[n] + parts[n + 1]]
    return parts


def brute_force_best_score(text: str, scores: dict[str, float]) -> float:
    prefixes = [piece for piece in scores if text.startswith(piece)]
    return max(
        (scores[p] + brute_force_best_score(text[len(p) :], scores) for p in prefixes),
        default=0,
    )


@pytest.mark.parametrize("by_merges", [True, False], ids=["bpe", "unigram"])
@pytest.mark.parametrize("seed", range(5))
def test_segmentation_matches_reference_with_tied_scores(monkeypatch, seed, by_merges):
    monkeypatch.setattr(piece_lattice, "_CHARACTERS_AT_ONCE", 500)
    rng = Random(seed)
    ngrams = [
        "".join(letters) for n in (2, 3, 4) for letters in product("ab", repeat=n)
    ]
    scores = {
        piece: -1.0 - rng.randrange(5) for piece in [*"ab", *rng.sample(ngrams, 18)]
    }
    ids = dict(zip(scores, range(99)))
    texts = list(map("".join, product("ab", repeat=8)))
    lattice = piece_lattice.Lattice(ids, np.array(list(scores.values())), by_merges)
    segmentation = lattice.segment(
        np.array(list("".join(texts).encode())), np.arange(len(texts)) * 8
    )
    for text, row in zip(texts, segmentation.reshape(-1, 8)):
        pieces = [list(ids)[piece_id] for piece_id in row[row >= 0]]
        assert "".join(pieces) == text
        if by_merges:
            assert pieces == merged(text, scores)
        else:
            assert sum(map(scores.get, pieces)) == brute_force_best_score(text, scores)
