"""Near-duplicate vector detection using an exact metric range join over pivot-based cells.

For unit vectors, cosine similarity >= ``t`` is equivalent to Euclidean distance <= ``sqrt(2 - 2t)``
(the search radius). Each vector's home cell is the cell of its nearest pivot. By the triangle
inequality, another cell can contain a match only if its pivot is at most twice the radius farther
away than the home pivot. The vector is replicated to those neighbor cells, provided the boundary
between the two pivots is also within the radius. Vectors are replicated only to lower-indexed
cells, so each pair is compared once and cells can be joined independently.

Small cells prune well, but shuffling by cell would replicate each vector many times. Cells are
therefore shuffled in groups (following Lu et al., 2012): a vector is sent to a group once, with a
bitmask of the cells it belongs to in that group.

The result is exact. Pruning efficiency depends on the data: the more uniformly vectors are spread
over a high-dimensional space, the closer the cost gets to an all-pairs comparison per label.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from epilake.functions.columns import alias_columns, quoted
from epilake.functions.measures import or_zero
from epilake.llm.common.arrays import (
    iter_bounded_slices,
    to_list_array,
    lengths_to_offsets,
)
from epilake.llm.common.components import connected_components, stars, with_component_id
from epilake.llm.common.documents import normalize_id
from epilake.llm.common.lookups import join_lookup
from epilake.llm.common.tiles import partition_into_tiles, read_tiles
from epilake.llm.common.workers import prepare_workers
from epilake.sources.scratch import materialize, materialize_and_measure

# Each side of a tile is sized for BLOCK_VALUES elements (16 MB), but at least BLOCK_ROWS vectors.
BLOCK_VALUES = 1 << 21
BLOCK_ROWS = 1024

_VECTOR_SPACE_KEYS = ["label", "dimensions"]
_GROUP_KEYS = [*_VECTOR_SPACE_KEYS, "group"]
_MAX_CELLS_PER_GROUP = 63
# Tolerance so that rounding errors can only add a neighbor cell, never drop one.
_MARGIN = 1e-6
_ROWS_PER_CHUNK = 1 << 10
_DISTANCES_PER_CHUNK = _ROWS_PER_CHUNK**2

RowPairs = tuple[np.ndarray, np.ndarray]


def find_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    cell_rows: int = 512,
    max_pivots: int = 2048,
) -> DataFrame:
    """Cluster near-duplicate vectors by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected component)
    and ``kept`` for each input row.

    Two rows are linked if they have the same label and dimensions and their double-precision cosine
    similarity is at least ``min_cosine``. Without a ``label_column``, all rows are compared. A row
    has no links if its label is null, or if its vector is null, empty, all zeros or contains a null
    or non-finite value. Duplicate rows link to each other and are all returned. A null id never
    counts as the smallest. Other columns are ignored, and empty input produces empty output.

    Each label uses one pivot per ``cell_rows`` distinct vectors. ``max_pivots`` limits the
    broadcast size; groups that remain too large are split into tiles. Neither affects the result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    prepare_workers(vectors.sparkSession)
    label = col(quoted(label_column)).cast("string") if label_column else lit("")
    hashed_df = vectors.select(
        *alias_columns(
            vec_id=normalize_id(id_column),
            label=label,
            vector=col(quoted(vector_column)),
        )
    ).withColumn("digest", _digest_if_valid())

    # Collapse identical vectors into a single node so that they are joined only once.
    agg_exprs = alias_columns(
        label=F.first("label"), vector=F.first("vector"), copies=count("*")
    )
    distinct_df = hashed_df.dropna(subset="digest").groupBy("digest").agg(*agg_exprs)
    node_columns = {"dimensions": size("vector"), "node": monotonically_increasing_id()}
    metrics = struct(*alias_columns(nodes=count("*"), longest=F.max("dimensions")))
    nodes, (num_nodes, max_dims) = materialize_and_measure(
        distinct_df.withColumns(node_columns), "nodes", metrics
    )

    block_rows = max(BLOCK_VALUES // (max_dims or 1), BLOCK_ROWS)
    cells_per_group = min(max(block_rows // (2 * cell_rows), 1), _MAX_CELLS_PER_GROUP)
    pivots = _sample_pivots(
        nodes, num_nodes, min(max_pivots, num_nodes // cell_rows + 1)
    )
    assignments_df = _assign_pivot_cells(
        nodes, pivots, np.sqrt(2 - 2 * min_cosine), cell_rows, cells_per_group
    )
    tile_links_df = partition_into_tiles(
        assignments_df, _GROUP_KEYS, "node", block_rows
    ).mapInArrow(partial(_join_tiles, min_cosine), "node long, root long, links long")
    linked_nodes_df = _aggregate_linked_nodes(
        nodes, materialize(tile_links_df, "vector-links")
    )
    roots_df = join_lookup(
        hashed_df.select("vec_id", "digest"), linked_nodes_df, ["digest"], "vec_id"
    )
    return with_component_id(materialize(roots_df, "vector-roots"), "vec_id").select(
        "vec_id",
        or_zero("n_links").alias("n_links"),
        "component_id",
        col("vec_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def _digest_if_valid() -> Column:
    """Return a 128-bit hash of the label and vector, or null if either is invalid."""
    is_finite = forall(
        "vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    is_valid = col("label").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    hashes = (
        xxhash64(lit(field), "label", "vector").alias(field)
        for field in ("high", "low")
    )
    return when(is_valid, struct(*hashes))


def _sample_pivots(nodes: DataFrame, num_nodes: int, num_pivots: int) -> np.ndarray:
    """Sample up to ``num_pivots`` vectors by hash, normalized and zero-padded to equal length."""
    sample_df = nodes.filter(
        pmod("digest.low", lit(num_nodes // (num_pivots * 2 + 64) + 1)) == 0
    )
    pivots = (
        sample_df.orderBy("digest")
        .limit(num_pivots)
        .select("vector")
        .toArrow()["vector"]
    )
    return (
        _to_normalized_matrix(pivots.combine_chunks())
        if len(pivots)
        else np.ones((1, 1))
    )


def _assign_pivot_cells(
    nodes: DataFrame,
    pivots: np.ndarray,
    radius: float,
    cell_rows: int,
    cells_per_group: int,
) -> DataFrame:
    """Return one row per node and ``group``, with a bitmask of its home and neighbor ``cells``.

    ``resident`` marks the group that contains the home cell, which is the highest set bit there.
    """
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(pivots)

    @arrow_udf("array<long>")
    def assign_cells(vectors: pa.Array, pivot_counts: pa.Array) -> pa.Array:
        counts = pivot_counts.to_numpy()
        active_pivots = broadcast_pivots.value[: counts.max()]
        pivot_gaps = _pivot_distances(active_pivots, active_pivots)
        row_costs = vectors.value_lengths().to_numpy() + len(active_pivots)
        assignments = (
            _find_home_and_neighbor_cells(
                _to_normalized_matrix(vectors[chunk]),
                counts[chunk],
                active_pivots,
                pivot_gaps,
                radius,
            )
            for chunk in iter_bounded_slices(row_costs, _DISTANCES_PER_CHUNK)
        )
        return pa.concat_arrays(
            [_build_cell_bitmasks(*chunk, cells_per_group) for chunk in assignments]
        )

    num_pivots = least(ceil(count("*") / cell_rows), lit(len(pivots))).alias("pivots")
    with_counts_df = join_lookup(
        nodes,
        nodes.groupBy(*_VECTOR_SPACE_KEYS).agg(num_pivots).filter("pivots > 1"),
        _VECTOR_SPACE_KEYS,
        "node",
    )
    columns = [*_VECTOR_SPACE_KEYS, "node", "copies", "vector"]
    assigned_df = with_counts_df.select(
        *columns, assign_cells("vector", coalesce("pivots", lit(1))).alias("bits")
    )
    exploded_df = materialize(assigned_df, "cells").select(
        "*", posexplode("bits").alias("group", "cells")
    )
    is_home_group = col("group") == size("bits") - 1
    flag_columns = alias_columns(home=is_home_group, resident=is_home_group)
    return exploded_df.filter("cells != 0").select(
        *columns, "group", "cells", *flag_columns
    )


def _find_home_and_neighbor_cells(
    unit_vectors: np.ndarray,
    pivot_counts: np.ndarray,
    pivots: np.ndarray,
    pivot_gaps: np.ndarray,
    radius: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home cell and a mask of the neighbor cells to replicate it to."""
    cell_ids = np.arange(len(pivots))
    distances = np.where(
        cell_ids < pivot_counts[:, None], _pivot_distances(unit_vectors, pivots), np.inf
    )
    home = distances.argmin(axis=1)
    home_distance = distances.min(axis=1, keepdims=True)
    within_triangle_bound = distances - home_distance <= 2 * radius + _MARGIN
    near_boundary = (
        distances**2 - home_distance**2 <= 2 * radius * pivot_gaps[home] + _MARGIN
    )
    return home, within_triangle_bound & near_boundary & (cell_ids < home[:, None])


def _build_cell_bitmasks(
    home: np.ndarray, neighbor_mask: np.ndarray, cells_per_group: int
) -> pa.ListArray:
    """Encode each vector's cells as one bitmask per group, up to and including its home group."""
    offsets = lengths_to_offsets(home // cells_per_group + 1)
    vector_idx, cell_idx = np.nonzero(
        neighbor_mask | (np.arange(neighbor_mask.shape[1]) == home[:, None])
    )
    bitmasks = np.zeros(offsets[-1], np.int64)
    np.add.at(
        bitmasks,
        offsets[vector_idx] + cell_idx // cells_per_group,
        1 << cell_idx % cells_per_group,
    )
    return to_list_array(bitmasks, offsets)


def _pivot_distances(unit_vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances between unit vectors, treating shorter ones as zero-padded."""
    dims = min(unit_vectors.shape[1], pivots.shape[1])
    return np.sqrt(np.maximum(2 - 2 * (unit_vectors[:, :dims] @ pivots[:, :dims].T), 0))


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to a matrix. Scaling each by a power of two is exact and prevents overflow."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(
        vectors.flatten()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_normalized_matrix(vectors: pa.ListArray) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _join_tiles(
    min_cosine: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the link count and tile-local component root of every linked node in each tile."""
    for tiles in read_tiles(batches, _GROUP_KEYS):
        for start, middle, end, is_self_join in zip(
            tiles.starts, tiles.middles, tiles.ends, tiles.inner
        ):
            if middle > start and end - start > 1:
                tile = tiles.rows[start:end]
                candidate_blocks = _iter_candidate_blocks(
                    tile, middle - start, is_self_join
                )
                yield _summarize_links(
                    tile,
                    _find_similar_pairs(tile["vector"], candidate_blocks, min_cosine),
                )


def _iter_candidate_blocks(
    tile: pa.RecordBatch, num_left_rows: int, is_self_join: bool
) -> Iterator[RowPairs]:
    """For each cell, yield bounded blocks of home rows and the rows to compare them with."""
    bitmasks = tile["cells"].to_numpy()
    in_home_group = np.asarray(tile["resident"])
    is_left = np.arange(len(tile)) < num_left_rows
    for cell in range(int(bitmasks[in_home_group].max()).bit_length()):
        in_cell = bitmasks >> cell & 1 == 1
        is_home = in_home_group & (bitmasks >> cell == 1)
        is_replica = in_cell & ~is_home
        is_right = ~is_left | is_self_join
        yield from _split_candidate_block(is_home & is_left, is_home & is_right)
        yield from _split_candidate_block(is_home & is_left, is_replica & is_right)
        yield from _split_candidate_block(is_home & ~is_left, is_replica & is_left)


def _split_candidate_block(first: np.ndarray, second: np.ndarray) -> Iterator[RowPairs]:
    """Split two identical or disjoint row masks into chunk pairs that cover each row pair once."""
    first_chunks, second_chunks = (
        [
            rows[start : start + _ROWS_PER_CHUNK]
            for start in range(0, len(rows), _ROWS_PER_CHUNK)
        ]
        for rows in map(np.flatnonzero, (first, second))
    )
    if np.array_equal(first, second):
        return combinations_with_replacement(first_chunks, 2)
    return product(first_chunks, second_chunks)


def _find_similar_pairs(
    vectors: pa.ListArray, candidate_blocks: Iterable[RowPairs], min_cosine: float
) -> Iterator[RowPairs]:
    """Yield each block's matching pairs. Single precision is only a conservative prefilter."""
    matrix = _to_scaled_matrix(vectors)
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)
    normalized_f32 = (matrix / np.sqrt(squared_norms)[:, None]).astype(np.float32)
    tolerance = (matrix.shape[1] + 4) * float(np.finfo(np.float32).eps)
    for left_rows, right_rows in candidate_blocks:
        is_self_join = left_rows[0] == right_rows[0]
        is_candidate = (
            normalized_f32[left_rows] @ normalized_f32[right_rows].T
            >= min_cosine - tolerance
        )
        if is_self_join:
            is_candidate = np.triu(is_candidate, 1)
        left_rows = left_rows[is_candidate.any(axis=1)]
        right_rows = right_rows[is_candidate.any(axis=0)]
        norm_products = np.sqrt(
            np.outer(squared_norms[left_rows], squared_norms[right_rows])
        )
        is_match = (
            matrix[left_rows] @ matrix[right_rows].T / norm_products >= min_cosine
        )
        if is_self_join:
            is_match &= left_rows[:, None] < right_rows
        left_idx, right_idx = np.nonzero(is_match)
        yield left_rows[left_idx], right_rows[right_idx]


def _summarize_links(tile: pa.RecordBatch, pairs: Iterable[RowPairs]) -> pa.RecordBatch:
    """Count links and merge components incrementally to avoid holding all pairs in memory."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in pairs:
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        if (needs_merge := roots[left] != roots[right]).any():
            old_roots, new_roots = stars(
                roots[left[needs_merge]], roots[right[needs_merge]]
            )
            roots[old_roots] = new_roots
            roots = roots[roots]
    return pa.record_batch(
        {"node": nodes, "root": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _aggregate_linked_nodes(nodes: DataFrame, tile_links_df: DataFrame) -> DataFrame:
    """Return ``digest``, ``n_links`` and ``root`` for nodes with exact or near duplicates."""
    link_counts_df = tile_links_df.groupBy("node").agg(F.sum("links").alias("links"))
    roots_df = connected_components(tile_links_df.filter("node != root"))
    node_links_df = nodes.select("node", "digest", "copies").join(
        link_counts_df, "node", "left"
    )
    n_links = col("copies") - 1 + or_zero("links")
    output_columns = alias_columns(n_links=n_links, root=coalesce("root", "node"))
    return (
        node_links_df.join(roots_df, "node", "left")
        .select("digest", *output_columns)
        .filter("n_links > 0")
    )
