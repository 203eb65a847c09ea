"""Trigger dependency lineage and the downstream impact of failed windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from epilake.functions.columns import alias_columns
from epilake.functions.dates import from_micros
from epilake.functions.measures import or_zero
from epilake.operators.hierarchy import (
    CIRCULAR,
    count_descendants,
    link_to_grandparents,
    trace_to_roots,
)
from epilake.operators.reshape import filter_not_null, union_all
from epilake.schedules.windows import (
    UNSUCCESSFUL,
    expand_dependent_windows,
    outcomes,
    schedules,
)
from epilake.sources.scratch import materialize, materialize_and_measure


def resolve_trigger_lineage(triggers: DataFrame) -> DataFrame:
    """Resolve each trigger's root ingest trigger, dependency depth and total offset.

    A chain is ``orphaned`` if it reaches a deleted trigger and ``circular`` if it reaches a cycle.
    """
    edge_columns = alias_columns(
        node="trigger_id", parent="parent_trigger_id", weight="offset_seconds"
    )
    return trace_to_roots(triggers.select(*edge_columns)).select(
        col("node").alias("trigger_id"),
        "state",
        col("root").alias("root_trigger_id"),
        col("depth").cast("int"),
        col("total").alias("total_offset_seconds"),
    )


def compute_failed_window_impact(triggers: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the due windows that transitively depend on each window whose latest run failed."""
    scheduled = schedules(triggers)
    circular_triggers = resolve_trigger_lineage(triggers).filter(
        col("state") == CIRCULAR
    )
    impact = _compute_acyclic_impact(
        _materialize_window_dependencies(
            scheduled.join(circular_triggers, "trigger_id", "left_anti")
        )
    )
    if not circular_triggers.isEmpty():
        cyclic_edges = _materialize_window_dependencies(
            scheduled.join(circular_triggers, "trigger_id", "left_semi")
        )
        impact = union_all(impact, _compute_cyclic_impact(cyclic_edges))

    failed_windows = outcomes(runs).filter(col("status").isin(*UNSUCCESSFUL))
    return failed_windows.join(
        impact, _window_key("trigger_id", "start") == col("node"), "left"
    ).select(
        "trigger_id",
        from_micros("start").alias("window_start"),
        "status",
        or_zero("windows").alias("downstream_windows"),
        or_zero("triggers").alias("downstream_triggers"),
        or_zero("depth").cast("int").alias("max_depth"),
    )


def _window_key(trigger_column: str, start_column: str) -> Column:
    return struct(*alias_columns(trigger=trigger_column, start=start_column))


def _materialize_window_dependencies(scheduled: DataFrame) -> DataFrame:
    """Materialize the edges so joins are planned from their actual size, not the trigger table's."""
    edge_columns = alias_columns(
        node=_window_key("trigger_id", "start"),
        parent=_window_key("parent_trigger_id", "parent_start"),
    )
    return materialize(
        expand_dependent_windows(scheduled).select(*edge_columns), "links"
    )


def _compute_acyclic_impact(edges: DataFrame) -> DataFrame:
    """Count descendants in an acyclic graph, where each downstream trigger adds at most one window."""
    impact_columns = alias_columns(
        windows="descendants", triggers="descendants", depth="height"
    )
    return count_descendants(edges).select("node", *impact_columns)


def _compute_cyclic_impact(edges: DataFrame) -> DataFrame:
    """Count downstream windows and triggers when the trigger dependencies contain a cycle.

    A trigger can appear downstream more than once, e.g. when it depends on its own previous window,
    so windows are counted per trigger. The traversal distance doubles with each iteration. If a
    cycle's offsets sum to zero, the same window is revisited and is counted only once.
    """
    one = lit(1).cast("bigint")
    seed_columns = alias_columns(
        node="parent",
        trigger="node.trigger",
        earliest="node.start",
        latest="node.start",
        windows=one,
        depth=one,
    )
    is_single_window = F.min("earliest") == F.max("latest")
    aggregations = alias_columns(
        earliest=F.min("earliest"),
        latest=F.max("latest"),
        windows=when(is_single_window, one).otherwise(F.sum("windows")),
        depth=when(is_single_window, F.min("depth")).otherwise(F.max("depth")),
    )
    descendants = edges.select(*seed_columns)
    hops = 1
    previous_count = None
    while True:
        propagated = descendants.join(edges, "node").withColumns(
            {"node": col("parent"), "depth": col("depth") + hops}
        )
        reachable = (
            union_all(descendants, propagated)
            .groupBy("node", "trigger")
            .agg(*aggregations)
        )
        descendants, window_count = materialize_and_measure(
            reachable, "impact", or_zero(F.sum("windows"))
        )
        if window_count == previous_count:
            break
        edges = materialize(
            filter_not_null(link_to_grandparents(edges), "parent"), "links"
        )
        hops, previous_count = 2 * hops, window_count

    is_self_reference = (col("windows") == 1) & (
        col("node") == _window_key("trigger", "earliest")
    )
    return (
        descendants.filter(~is_self_reference)
        .groupBy("node")
        .agg(
            *alias_columns(
                windows=F.sum("windows"), triggers=count("*"), depth=F.max("depth")
            )
        )
    )
