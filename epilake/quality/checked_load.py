"""Validate processed datasets against data quality rules before replacing their serving tables."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    struct,
    when,
)

from epilake import schemas
from epilake.concurrency import run_in_parallel
from epilake.functions.columns import alias_columns
from epilake.functions.text import trim_to_null
from epilake.operators.conform import may_be_refused
from epilake.operators.joins import skew_join, materialize_for_join
from epilake.operators.reshape import union_all
from epilake.plans.publish import FACTS, Fact, load_rows
from epilake.sources.catalog import ServingStore
from epilake.sources.lake import Lake
from epilake.sources.scratch import materialize, materialize_and_measure, store


class AllowedShares(NamedTuple):
    """Maximum fraction of a dataset's rows allowed to fail each rule.

    A row fails ``complete`` if any grain column or both measures are null, ``unique`` if another
    row has the same grain key, and ``non_negative`` if any measure is below 0.
    """

    complete: float = 0.05
    unique: float = 0.05
    non_negative: float = 0.05


def validate_and_load(
    lake: Lake,
    serving: ServingStore,
    allowed: AllowedShares = AllowedShares(),
    facts: Sequence[Fact] = FACTS,
) -> DataFrame:
    """Validate each processed dataset, load those that pass every rule, and return the results.

    A passing dataset is loaded in full, including its failing rows. A failing dataset leaves its
    serving table unchanged. The results and failing rows are written to the ``checks`` zone.
    """
    load_tasks = [
        partial(_validate_and_load_fact, lake, serving, allowed, fact) for fact in facts
    ]
    return union_all(*run_in_parallel(lake.spark, load_tasks))


def _validate_and_load_fact(
    lake: Lake, serving: ServingStore, allowed: AllowedShares, fact: Fact
) -> DataFrame:
    # Parse the input once so that the loaded rows are exactly the ones that were validated.
    df, row_count = materialize_and_measure(
        lake.read(fact.processed), "checked", count("*")
    )
    suspect_df = materialize(_flag_suspect_rows(df, fact), "doubtful")
    failure_counts = {rule: count_if(col("rule") == rule) for rule in allowed._fields}
    observation = Observation()
    failures_df = _explode_rule_failures(suspect_df, fact).observe(
        observation, *alias_columns(**failure_counts)
    )
    store(failures_df, lake.folder("checks", fact.name, "failing_rows"))

    results = [
        (
            fact.name,
            rule,
            row_count,
            failed_count,
            failed_count / max(row_count, 1) <= getattr(allowed, rule),
        )
        for rule, failed_count in observation.get.items()
    ]
    serving.create(fact.table)
    if all(passed for *_, passed in results):
        load_rows(lake, fact, serving, df, suspect_df)
    report_schema = (
        "dataset string, rule string, row_count long, failed_rows long, passed boolean"
    )
    served_count = lit(serving.read(fact.table).count()).cast("long")
    report = lake.spark.createDataFrame(results, report_schema).withColumn(
        "served_rows", served_count
    )
    return store(report.coalesce(1), lake.folder("checks", fact.name, "results"))


def _flag_suspect_rows(df: DataFrame, fact: Fact) -> DataFrame:
    """Return rows that fail a rule or that the serving table may reject, with a flag per rule."""

    def normalize_key(name: str) -> Column:
        return (
            trim_to_null(name)
            if df.schema[name].dataType == schemas.TEXT
            else col(name)
        )

    keyed_df = df.withColumn(
        "grain", struct(*(normalize_key(n).alias(n) for n in fact.grain))
    )
    duplicate_keys = (
        keyed_df.groupBy("grain").count().filter("count > 1").select("grain.*", "count")
    )
    duplicate_keys = materialize_for_join(duplicate_keys, "grains")
    duplicate_keys = duplicate_keys.select(struct(*fact.grain).alias("grain"), "count")
    measures = [col(name) for name in fact.totals]
    null_key_checks = [col("grain")[name].isNull() for name in fact.grain]
    failure_flags = {
        "complete": reduce(or_, null_key_checks)
        | reduce(and_, (value.isNull() for value in measures)),
        "unique": col("count").isNotNull(),
        "non_negative": least(*measures) < 0,
    }
    is_suspect = reduce(or_, failure_flags.values()) | may_be_refused(
        schemas.SERVING[fact.table]
    )
    joined_df = skew_join(keyed_df, duplicate_keys, ["grain"], "left")
    return joined_df.filter(is_suspect).select(
        *df.columns, *alias_columns(**failure_flags)
    )


def _explode_rule_failures(suspect_df: DataFrame, fact: Fact) -> DataFrame:
    """Return one row per input row and failed ``rule``."""
    failed_rules = array_compact(
        array(*(when(col(rule), rule) for rule in AllowedShares._fields))
    )
    return suspect_df.select(
        *fact.processed.schema.names, explode(failed_rules).alias("rule")
    )
