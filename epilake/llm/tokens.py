"""Encode documents as token ids using a vocabulary file from the ``tokenizers`` library."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from epilake.llm.common.arrays import (
    to_list_array,
    lengths_to_offsets,
    split_batches,
    iter_text_slices,
)
from epilake.llm.common.word_memo import WordEncodingCache

# DataFrames store token ids in a binary column of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_BYTES_PER_CALL = 16 << 10


@dataclass(frozen=True)
class DocumentEncoder:
    """A tokenizer definition and end-of-document id, serialized to the executors with the job.

    The tokenizer adds no special tokens, and its truncation and padding settings are ignored.
    With ``specials_as_text``, special token strings in the input are encoded as ordinary text.
    """

    definition: str = field(repr=False)
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def from_file(
        cls, path: str, end_id: int, specials_as_text: bool = False
    ) -> "DocumentEncoder":
        """Load a tokenizer's JSON file, which is only needed on the driver."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, specials_as_text)

    def largest_id(self) -> int:
        """Return the largest token id that an encoded document can contain."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield ``doc_id`` values, flattened token ids and document offsets in small batches."""
        cache = _memo(self.definition, self.specials_as_text)
        for batch in split_batches(batches):
            ids = cache.encode(batch["text"])
            offsets = ids.offsets.to_numpy()
            terminated_ids = np.insert(
                ids.values.to_numpy().astype(TOKEN_ID_DTYPE), offsets[1:], self.end_id
            )
            yield batch["doc_id"], terminated_ids, offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def _memo(definition: str, specials_as_text: bool) -> WordEncodingCache:
    """Return the word encoding cache, created per Python worker and reused across its tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text
    vocabulary = (
        tokenizer.decode([token_id], False)
        for token_id in tokenizer.get_vocab().values()
    )
    return WordEncodingCache(partial(_encode_texts, tokenizer), vocabulary)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Encode many texts as one pretokenized input to avoid per-text objects and extra threads."""
    ids = [np.empty(0, np.int32)]
    lengths = np.zeros(len(texts), np.int64)
    for row_slice in iter_text_slices(texts, _BYTES_PER_CALL):
        words = texts[row_slice].to_numpy(zero_copy_only=False).tolist()
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.int32))
        lengths[row_slice] = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
    return to_list_array(np.concatenate(ids), lengths_to_offsets(lengths))
