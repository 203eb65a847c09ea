"""Near-duplicate detection with SimHash, implemented as a grid range join on segment bit counts.

Each fingerprint is split into 32 segments and mapped to a point whose coordinates are the segments'
popcounts. Flipping a bit moves the point by one step, so the Manhattan distance between two points
is a lower bound on the Hamming distance between their fingerprints. Segments are two bits wide
because the popcounts of wider segments cluster around their mean, which skews the cell sizes.

A 32-dimensional grid would have too many neighboring cells to probe. The axes are therefore
partitioned across ``max_distance // 2 + 1`` grids, so that two matching points are at most one step
apart in at least one grid. In each grid, a point also probes the cells one step below its own.
Candidate pairs are filtered by the Manhattan bound over all axes, then by exact Hamming distance.

A point is packed into one long with each coordinate in unary (00, 01, 11). The Manhattan distance
is then the number of bits in which two such longs differ.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    lpad,
    min_by,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from epilake.functions.columns import alias_columns
from epilake.llm.common.arrays import iter_bounded_slices, concat_ranges
from epilake.llm.common.bloom import BloomFilter
from epilake.llm.common.components import (
    EDGE_SCHEMA,
    connected_components,
    stars,
    with_component_id,
)
from epilake.llm.common.documents import (
    normalize_id,
    deduplicate_by_key,
    sanitize_text,
    row_as_struct,
)
from epilake.llm.common.lookups import join_lookup
from epilake.llm.common.tiles import TileBatch, partition_into_tiles, read_tiles
from epilake.llm.common.workers import prepare_workers
from epilake.sources.scratch import materialize, materialize_and_measure

HASH_SEED = 42
BLOCK_ROWS = 2048

_NUM_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555_5555_5555_5555
_PAIRS_PER_CHUNK = 1 << 19
_BYTES_PER_CHUNK = 1 << 16
_WHITESPACE_PATTERN = re.compile(rb"\s")


def compute_simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle, including
    duplicates, is hashed with XXH64, and a bit is set if it is set in more than half of the hashes.
    A text with fewer than ``shingle_words`` words is one shingle; a text with no words hashes to 0.
    """

    def hash_text(text_bytes: bytes) -> bytes:
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        for shingles in _iter_shingles(text_bytes, shingle_words):
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
            )
            bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint32)
            n_shingles += len(hashes)
        return np.packbits(bit_counts > n_shingles // 2).tobytes()

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(hash_text(text.as_py()) for text in texts), np.int64)
        )

    return simhash(text.cast("binary"))


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield all shingles in chunks to limit the memory overhead of long texts."""
    words, start, n_words = [], 0, 0
    while start < len(text):
        boundary = _WHITESPACE_PATTERN.search(text, start + _BYTES_PER_CHUNK)
        end = boundary.start() if boundary else len(text)
        chunk_words = text[start:end].lower().split()
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk_words
        start, n_words = end, n_words + len(chunk_words)
        yield map(b" ".join, zip(*(words[n:] for n in range(shingle_words))))
    if 0 < n_words < shingle_words:
        yield [b" ".join(words)]


def link_fingerprints(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Return edges connecting all ``fingerprint`` values within Hamming distance ``max_distance``.

    Dense groups are connected as star graphs rather than by an edge for every pair.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    prepare_workers(fingerprints.sparkSession)
    distinct_df = materialize(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    cells_df = _assign_grid_cells(distinct_df, grids=max_distance // 2 + 1)
    tiled_df = partition_into_tiles(cells_df, ["cell"], "fingerprint", BLOCK_ROWS)
    return tiled_df.mapInArrow(partial(_join_tiles, max_distance), EDGE_SCHEMA)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    The component id is the smallest id in the connected component, or null if all its ids are null.
    Texts are not truncated. Null and empty texts have fingerprint 0, which matches like any other.
    Duplicate rows are preserved. Other columns are ignored, and empty input produces empty output.
    """
    rooted_df = _assign_component_roots(
        docs, shingle_words, max_distance, id_column, text_column
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    components_df = with_component_id(
        rooted_df.select("key.doc_id", "fingerprint", "root"), "doc_id"
    )
    return components_df.select(
        "doc_id", fingerprint_hex, "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of :func:`find_near_duplicates`.

    The row with the smallest id is kept. Null ids sort last, and row hashes break ties.
    A Bloom filter of the rows to drop avoids shuffling the texts of nearly all other rows.
    """
    rooted_df = _assign_component_roots(
        docs, shingle_words, max_distance, id_column, text_column
    )
    canonical_key = min_by("key", struct(col("key.doc_id").isNull(), "key"))
    groups_df = (
        rooted_df.groupBy("root")
        .agg(*alias_columns(keeper=canonical_key, size=count("*")))
        .filter("size > 1")
    )
    members_df = join_lookup(rooted_df, groups_df, ["root"], "key").filter(
        col("size").isNotNull()
    )
    agg_exprs = alias_columns(
        stays=bool_or(col("key") == col("keeper")), copies=count("*")
    )
    duplicates_df = (
        members_df.groupBy("key")
        .agg(*agg_exprs)
        .filter("NOT stays OR copies > 1")
        .drop("copies")
    )
    duplicates_df, n_keys_to_dedup = materialize_and_measure(
        duplicates_df, "surplus", count_if("stays")
    )

    bloom = BloomFilter.fitting(docs.sparkSession)
    key = col("key")
    keyed_df = docs.select(row_as_struct(), _row_key(id_column, text_column))
    unmatched_df, candidates_df = bloom.split(
        keyed_df, key, bloom.of_values(duplicates_df, key)
    )
    joined_df = join_lookup(candidates_df, duplicates_df, ["key"])
    deduped_df = unmatched_df.select("row").union(
        joined_df.filter(col("stays").isNull()).select("row")
    )
    if n_keys_to_dedup:
        deduped_df = deduped_df.union(
            deduplicate_by_key(joined_df.filter("stays"), ["key"])
        )
    return deduped_df.select("row.*")


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key of id and text hash to distinguish rows with null or duplicate ids."""
    fields = alias_columns(
        doc_id=normalize_id(id_column), text_hash=xxhash64(sanitize_text(text_column))
    )
    return struct(*fields).alias("key")


def _assign_component_roots(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``root`` (its component's min fingerprint)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    prepare_workers(docs.sparkSession)
    fingerprint = compute_simhash(sanitize_text(text_column), shingle_words).alias(
        "fingerprint"
    )
    fingerprints = materialize(
        docs.select(_row_key(id_column, text_column), fingerprint), "fingerprints"
    )
    roots = connected_components(link_fingerprints(fingerprints, max_distance))
    rooted_df = join_lookup(
        fingerprints,
        roots.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "key",
    )
    return rooted_df.withColumn("root", coalesce("root", "fingerprint"))


def _assign_grid_cells(fingerprints: DataFrame, grids: int) -> DataFrame:
    """Assign each fingerprint to its own cell and the cells one step below it, in every grid.

    A cell's key is its packed point, with the invalid code 10 on axes that its grid does not use.
    """
    probes = []
    for grid in range(grids):
        axis_masks = [
            0b11 << 2 * segment for segment in range(grid, _NUM_SEGMENTS, grids)
        ]
        grid_fields = alias_columns(
            axes=_signed_long_literal(sum(axis_masks)),
            filler=_signed_long_literal(_LOW_BITS_MASK << 1 & ~sum(axis_masks)),
        )
        probes += [
            struct(*grid_fields, _signed_long_literal(mask).alias("axis"))
            for mask in (0, *axis_masks)
        ]
    low = col("fingerprint").bitwiseAND(_LOW_BITS_MASK)
    high = shiftrightunsigned("fingerprint", 1).bitwiseAND(_LOW_BITS_MASK)
    both_set = shiftleft(low.bitwiseAND(high), 1)
    point = both_set.bitwiseOR(low.bitwiseOR(high))
    top_bits = both_set.bitwiseOR(low.bitwiseXOR(high))
    step_bit = top_bits.bitwiseAND(col("axis"))
    cell = point.bitwiseXOR(step_bit).bitwiseAND(col("axes")).bitwiseOR(col("filler"))
    is_home_cell = col("axis") == 0
    probes_df = fingerprints.select("fingerprint", inline(array(*probes)))
    return probes_df.filter(is_home_cell | (step_bit != 0)).select(
        "fingerprint", *alias_columns(cell=cell, home=is_home_cell)
    )


def _signed_long_literal(bits: int) -> Column:
    return lit(bits - (bits >> 63 << 64)).cast("long")


def _to_grid_points(fingerprints: np.ndarray) -> np.ndarray:
    low = fingerprints & _LOW_BITS_MASK
    high = fingerprints >> 1 & _LOW_BITS_MASK
    return (low & high) << 1 | low | high


def _join_tiles(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in read_tiles(batches, ["cell"]):
        fingerprints = tiles.rows["fingerprint"].to_numpy()
        bits = fingerprints.view(np.uint64)
        points = _to_grid_points(bits)
        for left, right in _iter_candidate_pairs(tiles):
            for codes in (points, bits):
                within_distance = (
                    np.bitwise_count(codes[left] ^ codes[right]) <= max_distance
                )
                left = left[within_distance]
                right = right[within_distance]
            node, root = stars(fingerprints[left], fingerprints[right])
            yield pa.record_batch({"node": node, "root": root})


def _iter_candidate_pairs(tiles: TileBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indexes of candidate pairs across many small tiles, in bounded chunks."""
    left_counts = tiles.middles - tiles.starts
    left_idx = concat_ranges(tiles.starts, left_counts)
    tile_idx = np.repeat(np.arange(len(left_counts)), left_counts)
    right_starts = np.where(
        tiles.inner[tile_idx], left_idx + 1, tiles.middles[tile_idx]
    )
    pair_counts = tiles.ends[tile_idx] - right_starts
    for row_slice in iter_bounded_slices(pair_counts, _PAIRS_PER_CHUNK):
        yield np.repeat(left_idx[row_slice], pair_counts[row_slice]), concat_ranges(
            right_starts[row_slice], pair_counts[row_slice]
        )
