"""Per-word encoding cache for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epilake.llm.common.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
)

MEMO_BYTES = 64 << 20

_MAX_CHUNKS = 1000
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})

# Candidate sets of characters to split before. More delimiters produce fewer distinct words.
_DELIMITER_SETS = (b" \n.,;:!?", b" \n", b" ")

# Synthetic text used to check whether a tokenizer encodes words independently.
PROBE_TEXT = "It's one of the  things, e.g.\nthis!\n\n  \tThey'll pay\n1 234,50 € à Noël; 你好 世界 😀 "


class WordEncodingCache:
    """Produces the same ids as ``encode`` on whole texts, but calls it only on uncached words.

    The cache is bounded and resets when full. Texts are split on the largest delimiter set that
    preserves the token ids of the probe text and every ``vocabulary`` entry. If no set qualifies,
    texts are not split.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], vocabulary: Iterable[str] = ()
    ):
        self._encode = encode
        self._known = _CACHE_SCHEMA.empty_table()
        probes = pa.array([PROBE_TEXT, *vocabulary])
        self._marks = next(
            (
                delimiters
                for delimiters in _DELIMITER_SETS
                if self._is_harmless(delimiters, probes)
            ),
            b"",
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._marks:
            return self._encode(texts)
        words, text_offsets = _split_words(texts, self._marks)
        dict_encoded = words.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[text_offsets])

    def _is_harmless(self, delimiters: bytes, probes: pa.Array) -> bool:
        multiword_probes = probes.filter(
            np.diff(_split_words(probes, delimiters)[1]) > 1
        )
        return (
            self._encode(multiword_probes).flatten()
            == self._encode(_split_words(multiword_probes, delimiters)[0]).flatten()
        )

    def _recall(self, distinct_words: pa.Array) -> pa.ListArray:
        match_indices = pc.index_in(self._known["word"], distinct_words)
        cached_ids = self._known["ids"].filter(match_indices.is_valid())
        take_indices = np.full(len(distinct_words), -1)
        take_indices[match_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        new_words = distinct_words.filter(take_indices < 0)
        take_indices[take_indices < 0] = len(cached_ids) + np.arange(len(new_words))
        new_ids = self._encode(new_words)
        ids = pa.concat_arrays([*cached_ids.chunks, new_ids]).take(take_indices)

        # Append new entries as chunks, since copying the cache would double the worker's memory.
        new_entries = pa.table([new_words, new_ids], schema=_CACHE_SCHEMA)
        self._known = pa.concat_tables([self._known, new_entries])
        if (
            self._known.nbytes > MEMO_BYTES
            or self._known["word"].num_chunks > _MAX_CHUNKS
        ):
            self._known = pa.table([distinct_words, ids], schema=_CACHE_SCHEMA)
        pa.default_memory_pool().release_unused()
        return ids


def _split_words(texts: pa.Array, delimiters: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return the words, including their leading spaces, and each text's offset into that array.

    Splits before whitespace if the previous character's UTF-8 lead byte rules out whitespace, and
    before punctuation that follows an ASCII letter. An isolated newline is split on both sides.
    """
    data, offsets = to_bytes_and_offsets(texts)
    positions = np.flatnonzero(np.isin(np.arange(256), list(delimiters))[data])
    delimiter, prev1, prev2, prev3 = (
        data[np.maximum(positions - lag, 0)] for lag in range(4)
    )
    after_multibyte = (
        (prev2 >= 0xC3) & (prev2 < 0xE0)
        | (prev3 == 0xE0)
        | (prev3 >= 0xE4) & (prev3 < 0xF0)
    )
    after_non_space = (prev1 > 0x20) & (prev1 < 0x7F) | after_multibyte
    positions = positions[
        np.where(delimiter <= 0x20, after_non_space, _is_ascii_letter(prev1))
    ]
    line_starts = np.minimum(positions[data[positions] == ord("\n")] + 1, len(data) - 1)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = is_boundary[offsets] = True
    is_boundary[line_starts[_is_ascii_letter(data[line_starts])]] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
