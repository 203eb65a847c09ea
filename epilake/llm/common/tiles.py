"""Partitioning for range joins: rows are grouped by cell, and skewed cells are split into tiles.

Within a cell, a row is either a primary (``home`` is true) or a replica. Primaries are compared
with each other and with replicas, but replicas are never compared with each other. A skewed cell's
primaries and replicas are hashed into blocks, and each tile joins two blocks. Every candidate pair
in a cell is then compared in exactly one tile, and each tile fits in a task regardless of cell size.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from epilake.llm.common.lookups import join_lookup
from epilake.session import get_shuffle_partitions

# An inner row is compared with all later rows of its tile, a left row only with the right rows.
_INNER, _LEFT, _RIGHT = 0, 1, 2

# Rows sampled per block to estimate cell sizes. The estimates affect partitioning, not results.
_SAMPLES_PER_BLOCK = 128


@dataclass(frozen=True)
class TileBatch:
    """A batch of rows containing only complete tiles.

    The left side of tile ``t`` spans ``starts[t]`` to ``middles[t]``, and the right side continues
    to ``ends[t]``. Each left row is compared with every right row and, if ``inner[t]`` is true,
    with every later left row.
    """

    rows: pa.RecordBatch
    starts: np.ndarray
    middles: np.ndarray
    ends: np.ndarray
    inner: np.ndarray


def partition_into_tiles(
    members_df: DataFrame,
    cell_columns: Sequence[str],
    id_column: str,
    rows_per_block: int,
) -> DataFrame:
    """Shuffle and sort ``members_df`` so each tile's rows are contiguous for :func:`read_tiles`.

    ``cell_columns`` identify a cell, and ``id_column`` must be unique within a cell.
    """
    is_primary = col("home")
    sized_df = join_lookup(
        members_df,
        _find_skewed_cells(members_df, cell_columns, rows_per_block),
        cell_columns,
        id_column,
    )
    height, width = (coalesce(dimension, lit(1)) for dimension in ("height", "width"))
    block = pmod(xxhash64(id_column), when(is_primary, height).otherwise(width))
    blocked_df = sized_df.withColumns(
        {"height": height, "width": width, "block": block}
    )

    # Copy each primary to the left side of every tile in its grid row, then to the right side of
    # the tiles above the diagonal in its grid column.
    height, width, block, copy_index = map(col, ("height", "width", "block", "step"))
    num_copies = when(is_primary, width + block).otherwise(height)
    is_left = is_primary & (copy_index < width)
    tile_row = (
        when(is_left, block).when(is_primary, copy_index - width).otherwise(copy_index)
    )
    tile_column = when(is_left, copy_index).otherwise(block)
    side = when(~is_left, _RIGHT).when(copy_index == block, _INNER).otherwise(_LEFT)
    tiled_df = blocked_df.withColumn(
        "step", explode(sequence(lit(0), num_copies - 1))
    ).select(
        *members_df.drop("home").columns,
        (tile_row * width + tile_column).alias("tile"),
        side.alias("side")
    )
    # Use an explicit partition count because tiles are compute-heavy relative to their byte size.
    num_partitions = get_shuffle_partitions(members_df.sparkSession)
    return tiled_df.repartition(
        num_partitions, *cell_columns, "tile"
    ).sortWithinPartitions(*cell_columns, "tile", "side")


def _find_skewed_cells(
    members_df: DataFrame, cell_columns: Sequence[str], rows_per_block: int
) -> DataFrame:
    samples_per_block = min(rows_per_block, _SAMPLES_PER_BLOCK)
    primary_blocks = greatest(ceil(count_if("home") / samples_per_block), lit(1))
    replica_blocks = ceil(count_if(~col("home")) / samples_per_block)
    grid_dimensions = [
        primary_blocks.alias("height"),
        greatest(primary_blocks, replica_blocks).alias("width"),
    ]
    sampled_df = members_df.select(*cell_columns, "home").sample(
        samples_per_block / rows_per_block, seed=0
    )
    return (
        sampled_df.groupBy(*cell_columns).agg(*grid_dimensions).filter(col("width") > 1)
    )


def read_tiles(
    batches: Iterable[pa.RecordBatch], cell_columns: Sequence[str]
) -> Iterator[TileBatch]:
    """Regroup a task's batches so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        key_changes = [
            pc.not_equal(rows[key][1:], rows[key][:-1])
            for key in (*cell_columns, "tile")
        ]
        ends = (
            np.flatnonzero(
                np.any([np.asarray(change) for change in key_changes], axis=0)
            )
            + 1
        )
        if len(ends):
            yield _build_tile_batch(rows[: ends[-1]], ends)
        pending = [rows[ends[-1] if len(ends) else 0 :]]
    for rows in pending:
        yield _build_tile_batch(rows, np.array([len(rows)]))


def _build_tile_batch(rows: pa.RecordBatch, ends: np.ndarray) -> TileBatch:
    sides = rows["side"].to_numpy()
    starts = np.concatenate([[0], ends[:-1]])
    right_starts = starts + np.add.reduceat(sides != _RIGHT, starts, dtype=np.int64)
    return TileBatch(rows, starts, right_starts, ends, sides[starts] == _INNER)
