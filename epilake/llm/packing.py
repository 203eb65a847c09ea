"""Pack documents into training sequences using the minimum bin slack heuristic.

Each document is split into full-length pieces and one remainder. Packing depends only on the
histogram of piece lengths, which has at most ``capacity`` rows regardless of corpus size. The plan
is built from this histogram (following Gupta and Ho, 1999): take the longest remaining piece, solve
a subset sum to fill the rest of the sequence as tightly as possible, and repeat that pattern while
enough pieces remain. Spark then ranks the pieces by length and maps each rank to a slot in the plan.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from epilake.functions.columns import alias_columns
from epilake.llm.common.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from epilake.llm.common.documents import select_id_and_text, row_as_struct
from epilake.llm.common.numbering import with_global_position
from epilake.llm.common.workers import prepare_workers
from epilake.llm.tokens import TOKEN_ID_DTYPE, DocumentEncoder
from epilake.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first",
    "end",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = MAX_SEQUENCE_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start`` (the token offset in the document), ``length``, ``doc_tokens`` and
    ``ids`` for each piece.

    Only documents longer than ``capacity`` are split, and each token belongs to exactly one piece.
    Null or empty text encodes to just the end-of-document token. Rows with null or duplicate ids
    are processed normally. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    prepare_workers(docs.sparkSession)
    texts_df = select_id_and_text(docs, id_column, text_column)
    return texts_df.mapInArrow(
        partial(_encode_and_split, encoder, capacity), _PIECE_SCHEMA
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    Requires ``doc_id``, ``start`` and a ``length`` between 1 and ``capacity``; any other length
    raises ``ValueError``. Existing ``sequence_id`` and ``offset`` columns are replaced, and all
    others are preserved. Pieces of equal length are ordered by ``doc_id`` and ``start``, so the
    result does not depend on partitioning.
    """
    payload_df = pieces.drop("sequence_id", "offset").select(row_as_struct(), "length")
    sort_key = struct(
        "length", "row.doc_id", "row.start", xxhash64("row").alias("hash")
    )
    key_columns = {"order": sort_key, "piece": monotonically_increasing_id()}
    keyed_df = materialize(payload_df.withColumns(key_columns), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(keyed_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    slots_df = pieces.sparkSession.createDataFrame(
        _build_slot_table(length_counts, capacity)
    )
    ranked_df = with_global_position(
        keyed_df.select("piece", "order.*"), ["length", "doc_id", "start", "hash"]
    )
    position = col("position")
    in_slot = (position >= col("first")) & (position < col("end"))
    index_in_slot = position - col("first")
    per_sequence = col("per_sequence")
    assignment_columns = alias_columns(
        sequence_id=col("first_sequence")
        + call_function("div", index_in_slot, per_sequence),
        offset=col("first_offset") + index_in_slot % per_sequence * col("length"),
    )
    layout_df = (
        ranked_df.join(broadcast(slots_df), "length")
        .filter(in_slot)
        .select("piece", *assignment_columns)
    )
    # Use a shuffle hash join to avoid sorting the wide payload rows.
    assigned_df = keyed_df.select("piece", "row").join(
        layout_df.hint("shuffle_hash"), "piece"
    )
    return assigned_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(
    assigned_df: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate assigned pieces into one row per ``sequence_id``.

    Each row has ``ids``, the unpadded ``length``, and the ``doc_ids`` and ``offsets`` of its pieces.
    Token ids are padded to ``capacity`` unless the length is already a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        *alias_columns(pieces=pieces, length=F.sum("length"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = (
        when(bit_count("length") == 1, col("length")).otherwise(capacity).cast("int")
    )
    padded_ids = rpad(
        token_ids,
        padded_length * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    columns = alias_columns(
        ids=padded_ids,
        length="length",
        doc_ids="pieces.doc_id",
        offsets="pieces.offset",
    )
    return sequences_df.select("sequence_id", *columns)


def plan_packing_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield ``(pattern, repeats)`` pairs that together pack every piece.

    A pattern maps each piece length to its count per sequence. Every pattern at least halves the
    remaining count of one length, so the number of patterns grows logarithmically with corpus size.
    """
    remaining = {
        length: length_counts[length]
        for length in sorted(length_counts, reverse=True)
        if length_counts[length]
    }
    while remaining:
        pattern = _find_best_fit_pattern(remaining, capacity)
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def _find_best_fit_pattern(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the pattern that includes the longest piece and minimizes unused capacity.

    Solves a bounded subset sum with a bitset: bit ``n`` of ``reachable`` is set if some subset of
    pieces sums to ``n``. Lengths are added in descending order, in groups of 1, 2, 4 and so on,
    until an exact fit is found. Stopping early saves short pieces for gaps that nothing else fits.
    """
    max_length = next(iter(length_counts))
    free_space = capacity - max_length
    reachable = 1
    capacity_mask = (2 << free_space) - 1
    history = []
    for length, count in length_counts.items():
        if length > free_space:
            continue
        available = min(count - (length == max_length), free_space // length)
        group_size = 1
        while available:
            history.append((length, group_size, reachable))
            reachable |= reachable << length * group_size & capacity_mask
            available -= group_size
            group_size = min(2 * group_size, available)
        if reachable >> free_space:
            break
    pattern = Counter({max_length: 1})
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            pattern[length] += group_size
            total -= length * group_size
    return pattern


def _build_slot_table(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table of the range of piece positions assigned to each pattern and length."""
    lengths = sorted(length_counts)
    next_position = dict(
        zip(
            lengths,
            accumulate((length_counts[length] for length in lengths), initial=0),
        )
    )
    slots, sequence_id = [], 0
    for pattern, repeats in plan_packing_patterns(length_counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_position = next_position[length]
            next_position[length] += count * repeats
            slots.append(
                (
                    length,
                    first_position,
                    next_position[length],
                    count,
                    sequence_id,
                    offset,
                )
            )
            offset += length * count
        sequence_id += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def _encode_and_split(
    encoder: DocumentEncoder, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, token_ids, offsets in encoder.encode(batches):
        token_counts = np.diff(offsets)
        piece_counts = -(-token_counts // capacity)
        doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
        lengths = np.minimum(token_counts[doc_idx] - starts, capacity)
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_idx),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_idx],
                "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
            }
        )
