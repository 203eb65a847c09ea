"""Distributed connected components, computed without collecting the graph to the driver.

Each iteration alternates the two steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The small-star step is extended to a union-find over all edges in a task, which
reduces the number of iterations. An edge points from a ``node`` to a smaller ``root``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, lit, posexplode

from epilake.llm.common.lookups import join_lookup
from epilake.llm.common.workers import prepare_workers
from epilake.sources.scratch import materialize_and_measure

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def stars(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a star forest: one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([first, second]), return_inverse=True)
    first, second = endpoints[: len(first)], endpoints[len(first) :]
    parent = np.arange(len(nodes))
    while len(first):
        np.minimum.at(parent, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[first] != parent[second]
        first = parent[first[roots_differ]]
        second = parent[second[roots_differ]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its component as ``root``.

    Edges are undirected and may contain duplicates. Every iteration is materialized to shared
    storage, so losing an executor only requires recomputing its share of one iteration.
    """
    prepare_workers(edges.sparkSession)
    edges, edge_count = materialize_and_measure(
        edges.select("node", "root"), "edges", count("*")
    )
    partitioned_df = edges.coalesce(edge_count // EDGES_PER_TASK + 1)
    while edge_count:
        contracted_df = partitioned_df.mapInArrow(_contract_edges, EDGE_SCHEMA)
        edges, edge_count = materialize_and_measure(contracted_df, "stars", count("*"))
        if _are_disjoint_stars(edges):
            break
        partitioned_df = _shortcut_to_grandparents(edges).repartition(
            edge_count // EDGES_PER_TASK + 1, "node"
        )
    return edges


def with_component_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id`` (minimum id) and ``component_size`` per ``root``. Null roots are singletons."""
    agg_exprs = [
        F.min(id_column).alias("component_id"),
        count("*").alias("component_size"),
    ]
    components_df = (
        rows.dropna(subset="root")
        .groupBy("root")
        .agg(*agg_exprs)
        .filter("component_size > 1")
    )
    return join_lookup(rows, components_df, ["root"], id_column).withColumns(
        {
            "component_id": coalesce("component_id", id_column),
            "component_size": coalesce("component_size", lit(1)),
        }
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        node, root = stars(edges["node"].to_numpy(), edges["root"].to_numpy())
        yield pa.record_batch({"node": node, "root": root})


def _shortcut_to_grandparents(edges: DataFrame) -> DataFrame:
    min_roots_df = edges.groupBy("node").agg(F.min("root").alias("above"))
    joined_df = join_lookup(
        edges, min_roots_df.withColumnRenamed("node", "root"), ["root"], "node"
    )
    return joined_df.select("node", coalesce("above", "root").alias("root"))


def _are_disjoint_stars(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges.select(
        posexplode(array("node", "root")).alias("end", "vertex")
    )
    not_converged = (F.min("end") == 0) & (count("*") > 1)
    return (
        not endpoints_df.groupBy("vertex")
        .agg(not_converged.alias("open"))
        .filter("open")
        .count()
    )
