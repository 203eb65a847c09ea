"""Traverse parent-child hierarchies of arbitrary depth using pointer jumping.

Each iteration replaces a node's parent pointer with its grandparent, so a chain of depth d takes
about log2(d) joins, and each iteration produces at most one row per node. Every iteration is
materialized to shared storage, which truncates lineage and makes executor loss cheap to recover.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, try_add, when

from epilake.functions.columns import alias_columns
from epilake.functions.measures import or_zero
from epilake.operators.reshape import union_all
from epilake.sources.scratch import materialize_and_measure

ROOTED = "rooted"
ORPHANED = "orphaned"
CIRCULAR = "circular"


def trace_to_roots(edges: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its root via ``parent``, summing the ``weight`` of each edge.

    The ``state`` is ``rooted`` if a node without a parent is reached, ``orphaned`` if an ancestor
    is missing and ``circular`` if the path enters a cycle. ``root``, ``depth`` and ``total`` are
    null unless the node is rooted.
    """
    is_root = col("parent").isNull()
    is_unresolved = col("state").isNull()
    initial_cols = alias_columns(
        state=when(is_root, ROOTED),
        root=coalesce("parent", "node"),
        depth=(~is_root).cast("bigint"),
        total=or_zero(when(~is_root, col("weight"))),
    )
    nodes = edges.select("node", *initial_cols)
    prev_unresolved_count = None
    while True:
        next_nodes = union_all(
            nodes.filter(~is_unresolved),
            _advance_to_ancestors(nodes.filter(is_unresolved), nodes),
        )
        nodes, unresolved_count = materialize_and_measure(
            next_nodes, "roots", count_if(is_unresolved)
        )
        # Each iteration resolves the topmost unresolved node of every acyclic chain, so if the
        # count is unchanged, all remaining nodes lead into cycles.
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count

    is_rooted = col("state") == ROOTED
    result_cols = {
        name: when(is_rooted, col(name)) for name in ("root", "depth", "total")
    }
    return nodes.select(
        "node", *alias_columns(state=coalesce("state", lit(CIRCULAR)), **result_cols)
    )


def _advance_to_ancestors(unresolved_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    ancestors = nodes.select(col("node").alias("root"), struct("*").alias("above"))
    updated_cols = alias_columns(
        state=when(col("above").isNull(), ORPHANED).otherwise(col("above.state")),
        root="above.root",
        depth=col("depth") + col("above.depth"),
        total=try_add("total", "above.total"),
    )
    return unresolved_nodes.join(ancestors, "root", "left").select(
        "node", *updated_cols
    )


def count_descendants(edges: DataFrame) -> DataFrame:
    """Return the ``descendants`` count and subtree ``height`` for each ``node`` in a forest.

    ``edges`` must be acyclic, with one row for every node that has a ``parent``. Counts are
    propagated upwards, which avoids building the transitive closure.
    """
    zero = lit(0).cast("bigint")
    has_parent = col("parent").isNotNull()
    aggregations = alias_columns(
        descendants=F.sum("descendants"), height=F.max("height")
    )
    active_df = edges.select(
        "node", "parent", *alias_columns(descendants=zero, height=zero)
    )
    partial_results = []
    jump_distance = 1
    prev_active_count = None
    while prev_active_count != 0:
        propagated_df = active_df.select(
            col("parent").alias("node"),
            (col("descendants") + 1).alias("descendants"),
            (col("height") + jump_distance).alias("height"),
        )
        merged_df = (
            union_all(link_to_grandparents(active_df), propagated_df)
            .groupBy("node")
            .agg(F.max("parent").alias("parent"), *aggregations)
        )
        materialized_df, active_count = materialize_and_measure(
            merged_df, "counts", count_if(has_parent)
        )
        if active_count == prev_active_count:
            raise ValueError("the parent links contain a loop")
        partial_results.append(materialized_df.filter(~has_parent))
        active_df = materialized_df.filter(has_parent)
        jump_distance = 2 * jump_distance
        prev_active_count = active_count
    return union_all(*partial_results).groupBy("node").agg(*aggregations)


def link_to_grandparents(edges: DataFrame) -> DataFrame:
    """Replace each node's ``parent`` with its grandparent, or null if it has none."""
    parent_edges = edges.select(*alias_columns(parent="node", grandparent="parent"))
    joined_df = edges.join(parent_edges, "parent", "left")
    return joined_df.drop("parent").withColumnRenamed("grandparent", "parent")
