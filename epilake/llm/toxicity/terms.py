"""Tokenization and term matching. Terms are lowercase and take one of three forms.

``word``   exact match: the text contains this word
``stem*``  prefix match: the text contains a word with this prefix
``stem+``  pooled match: several distinct words with this prefix make up a minimum share of the text

Only pooled matching is reliable for words that also have harmless uses.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from epilake.llm.common.arrays import to_list_array, split_batches

STEM_LENGTHS = (3, 4, 5, 6, 7)
# Tokenization needs about twenty times the input size in memory.
SLICE_BYTES = 1 << 20

_MIN_POOLED_WORDS = 2
_MIN_POOLED_SHARE = 0.005
_TERM_COUNTS_SCHEMA = "term string, texts long, toxic double, uses long"


class TokenizedBatch:
    """A batch of tokenized texts. String operations run once per distinct token."""

    def __init__(self, texts: pa.Array):
        self.count = len(texts)
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(encoded.dictionary), r"[^\pL\pM]+", " "
        )
        subtokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalized))
        words = subtokens.flatten().dictionary_encode()
        word_ids = pa.ListArray.from_arrays(subtokens.offsets, words.indices).take(
            encoded.indices
        )
        text_ids = (
            tokens.value_parent_indices()
            .take(word_ids.value_parent_indices())
            .to_numpy()
        )
        self._spellings = words.dictionary.cast(pa.string())
        self._lengths = np.bincount(text_ids, minlength=self.count)
        pairs = text_ids << 32 | word_ids.flatten().to_numpy()
        pairs, self._uses = np.unique(pairs, return_counts=True)
        self._text = pairs >> 32
        self._word = pairs & 0xFFFFFFFF

    def find(self, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of text indexes and term indexes for all matches of ``terms``."""
        matched_texts, matched_terms = [], []
        for form, suffixes in self._forms():
            for suffix in suffixes:
                targets = [
                    t.removesuffix(suffix) if t.endswith(suffix) else None
                    for t in terms
                ]
                indexes = pc.index_in(
                    form, pa.array(targets, pa.string()), skip_nulls=True
                )
                text_ids, term_ids, _, is_pooled_match = self._grouped(indexes)
                mask = is_pooled_match if suffix == "+" else slice(None)
                matched_texts.append(text_ids[mask])
                matched_terms.append(term_ids[mask])
        return np.concatenate(matched_texts), np.concatenate(matched_terms)

    def dwell_on(self, words: Sequence[str]) -> np.ndarray:
        """Return the indexes of texts where ``words`` together meet the pooled match thresholds."""
        is_target = pc.is_in(self._spellings, pa.array(words, pa.string()))
        text_ids, _, _, is_pooled_match = self._grouped(pc.if_else(is_target, 0, None))
        return text_ids[is_pooled_match]

    def tally(self, toxic_probs: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield each term's document frequency, summed toxic probability and occurrence count."""
        for form, suffixes in self._forms():
            encoded = form.dictionary_encode()
            text_ids, term_ids, counts, is_pooled_match = self._grouped(encoded.indices)
            for suffix in suffixes:
                mask = is_pooled_match if suffix == "+" else slice(None)
                num_terms = len(encoded.dictionary)
                term_stats = {
                    "term": pc.binary_join_element_wise(encoded.dictionary, suffix, ""),
                    "texts": np.bincount(term_ids[mask], minlength=num_terms),
                    "toxic": np.bincount(
                        term_ids[mask], toxic_probs[text_ids[mask]], num_terms
                    ).astype(float),
                    "uses": np.bincount(term_ids[mask], counts[mask], num_terms).astype(
                        np.int64
                    ),
                }
                yield pa.record_batch(term_stats).filter(term_stats["texts"] > 0)

    def _forms(self) -> Iterator[tuple[pa.Array, Sequence[str]]]:
        """Yield the vocabulary as whole words, then as stems of each length, with valid suffixes."""
        lengths = pc.utf8_length(self._spellings)
        yield pc.if_else(pc.greater(lengths, 0), self._spellings, None), [""]
        for length in STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(self._spellings, 0, length)
            yield pc.if_else(pc.greater_equal(lengths, length), stems, None), "*+"

    def _grouped(self, word_to_group: pa.Array) -> tuple[np.ndarray, ...]:
        """Aggregate by text and word group; return both indexes, counts and pooled match flags."""
        group_ids = word_to_group.fill_null(-1).to_numpy()[self._word]
        pairs = self._text[group_ids >= 0] << 32 | group_ids[group_ids >= 0]
        pairs, inverse, num_distinct = np.unique(
            pairs, return_inverse=True, return_counts=True
        )
        text_ids = pairs >> 32
        counts = np.bincount(inverse, self._uses[group_ids >= 0], len(pairs))
        is_pooled_match = (num_distinct >= _MIN_POOLED_WORDS) & (
            counts >= _MIN_POOLED_SHARE * self._lengths[text_ids]
        )
        return text_ids, pairs & 0xFFFFFFFF, counts, is_pooled_match


def select_toxic_terms(
    examples: DataFrame, min_texts: int, min_precision: float, max_terms: int
) -> list[Row]:
    """Return statistics for up to ``max_terms`` toxic terms, highest toxic count first.

    ``examples`` has a ``text`` column and a ``toxic`` probability. A term must match at least
    ``min_texts`` examples with a mean probability of at least ``min_precision``. A stem is dropped
    if it only occurs as the prefix of a longer term: "pathetic" is no evidence that "path" is toxic.
    """
    partial_stats = examples.select("text", "toxic").mapInArrow(
        _count_terms, _TERM_COUNTS_SCHEMA
    )
    sums = [F.sum(name).alias(name) for name in ("texts", "toxic", "uses")]
    text_count = col("texts")
    toxic_count = F.round("toxic", 6)
    term_stats = partial_stats.groupBy("term").agg(*sums)
    candidates = term_stats.filter(
        (text_count >= min_texts) & (toxic_count >= min_precision * text_count)
    )
    top_terms = candidates.orderBy(
        toxic_count.desc(), "texts", desc("uses"), desc("term")
    ).head(max_terms)
    redundant_stems = {
        (stem, row.uses) for row in top_terms for stem in _get_shorter_stems(row.term)
    }
    return [row for row in top_terms if (row.term, row.uses) not in redundant_stems]


def _get_shorter_stems(term: str) -> set[str]:
    base = term.rstrip("*+")
    suffix = "+" if term.endswith("+") else "*"
    return {base[:length] + suffix for length in STEM_LENGTHS} - {term}


def group_indexes_by_text(
    num_texts: int, texts: np.ndarray, indexes: np.ndarray
) -> pa.ListArray:
    """Group (text, index) pairs into one sorted list of indexes for each of ``num_texts`` texts."""
    order = np.lexsort([indexes, texts])
    offsets = np.searchsorted(texts[order], np.arange(num_texts + 1))
    return to_list_array(indexes[order].astype(np.int32), offsets)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, SLICE_BYTES):
        yield from TokenizedBatch(batch["text"]).tally(batch["toxic"].to_numpy())
