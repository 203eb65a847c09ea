"""Tests for the shared operators against brute-force Python on small random inputs."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import chain, groupby
from random import Random

import pytest
from epilake.operators import sequences
from epilake.operators.hierarchy import count_descendants, trace_to_roots
from epilake.operators.intervals import mark_covered
from epilake.operators.lookups import add_week_labels
from epilake.operators.series import (
    fill_missing_days,
    pivot_daily_sums,
    sum_into_series,
)
from epilake.session import session_settings
from tests.support import assert_rows_equal, at, day


@pytest.fixture
def events() -> list[tuple]:
    """Return (key, time, value) rows, ordered by time within each key."""
    rng = Random(1)
    times = {key: sorted(rng.sample(range(500), 40)) for key in ("a", "b", None)}
    return [
        (key, t, rng.choice([None, 1, t % 50])) for key in times for t in times[key]
    ]


@pytest.mark.parametrize("block_rows", [1, 7, 25, 1000])
def test_adjacent_rows_are_independent_of_block_size(
    spark, events, monkeypatch, block_rows
):
    monkeypatch.setattr(sequences, "BLOCK_ROWS", block_rows)
    expected = []
    for key in ("a", "b", None):
        items = [None, *[row[1:] for row in events if row[0] == key], None]
        expected += [
            (key, *items[n], n, items[n - 1], items[n + 1]) for n in range(1, 41)
        ]
    df = spark.createDataFrame(events, "key string, time int, value int")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual_df = sequences.with_adjacent_rows(df, ["key"], ["time"], ["value"])
    assert_rows_equal(actual_df, expected)


@pytest.mark.parametrize("block_rows", [1, 3, 1000])
def test_only_changes_drops_consecutive_duplicates_across_blocks(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(sequences, "BLOCK_ROWS", block_rows)
    rng, events, expected = Random(3), [], []
    for key in ("a", "b", None):
        runs = [
            [rng.choice([None, 1, 2])] * rng.choice([1, 1, 2, 9]) for _ in range(20)
        ]
        items = list(enumerate(chain.from_iterable(runs)))
        events += [(key, *item) for item in items]
        changes = [
            None,
            *(next(run) for _, run in groupby(items, lambda item: item[1])),
            None,
        ]
        for n in range(1, len(changes) - 1):
            expected.append((key, *changes[n], n, changes[n - 1], changes[n + 1]))
    df = spark.createDataFrame(events, "key string, time int, value int")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual_df = sequences.with_adjacent_rows(
            df, ["key"], ["time"], ["value"], only_changes=True
        )
    assert_rows_equal(actual_df, expected)


def test_sum_into_series_handles_dates_before_and_after_epoch(spark):
    rng = Random(2)
    days = [day("1969-12-01") + timedelta(rng.randrange(70)) for _ in range(300)]
    rows = [(rng.choice(["a", None]), d, rng.choice([None, 0, -4, 9])) for d in days]
    expected = defaultdict(int)
    for key, reported_date, amount in rows:
        if amount is not None:
            expected[key, reported_date] += amount
    df = spark.createDataFrame(rows, "key string, reported_date date, amount bigint")
    assert_rows_equal(
        sum_into_series(df, ["key"], "amount"), [(*k, v) for k, v in expected.items()]
    )


def test_pivot_daily_sums_keeps_null_dates_and_days_without_values(spark):
    rng = Random(4)
    days = [None, *(day("1969-12-01") + timedelta(n) for n in range(70))]
    choices = (["a", None], days, ["x", "y"], [None, None, 0, -4, 9])
    rows = [tuple(map(rng.choice, choices)) for _ in range(300)] + [("a", None, "x", 1)]
    groups = defaultdict(dict)
    for key, reported_date, label, amount in rows:
        sums = groups[key, reported_date]
        if amount is not None:
            sums[label] = sums.get(label, 0) + amount
    df = spark.createDataFrame(
        rows, "key string, reported_date date, label string, n bigint"
    )
    actual_df = pivot_daily_sums(df, ["key"], "label", "n", {"x": "xs", "y": "ys"})
    assert_rows_equal(
        actual_df, [(*k, sums.get("x"), sums.get("y")) for k, sums in groups.items()]
    )


def test_missing_days_are_filled_only_within_series_date_range(spark):
    rows = [
        ("a", day("2020-02-28"), 5),
        ("a", day("2020-03-01"), 7),
        ("b", day("2020-01-01"), 1),
    ]
    df = spark.createDataFrame(rows, "key string, reported_date date, cases int")
    assert_rows_equal(
        fill_missing_days(df, ["key"], ["cases"]), [*rows, ("a", day("2020-02-29"), 0)]
    )


def test_overlapping_intervals_do_not_duplicate_rows(spark):
    rng, origin = Random(3), at("2021-03-01 00:00")

    def random_offset(limit):
        return timedelta(hours=6 * rng.randrange(-1, limit))

    starts = [
        (rng.choice(["a", "b", None]), origin + random_offset(300)) for _ in range(25)
    ]
    intervals = [(key, start, start + random_offset(40)) for key, start in starts]
    rows = [
        (rng.choice(["a", "b", "c", None]), origin + random_offset(350))
        for _ in range(400)
    ]
    expected = [
        (
            key,
            time,
            key is not None
            and any(k == key and a <= time < b for k, a, b in intervals),
        )
        for key, time in rows
    ]
    actual_df = mark_covered(
        spark.createDataFrame(rows, "key string, time timestamp_ntz"),
        "time",
        spark.createDataFrame(
            intervals, "key string, start timestamp_ntz, end timestamp_ntz"
        ),
        "key",
    )
    assert_rows_equal(actual_df, expected)


def test_trace_to_roots_handles_deep_chains_orphans_and_cycles(spark):
    rooted = [(0, None, 99), *[(n, n - 1, 2) for n in range(1, 300)]]
    invalid = [
        (400, 999, 1),
        (401, 400, 1),
        (500, 501, 1),
        (501, 500, 1),
        (502, 500, 1),
    ]
    edges_df = spark.createDataFrame(
        rooted + invalid, "node bigint, parent bigint, weight bigint"
    )
    expected = [(n, "rooted", 0, n, 2 * n) for n in range(300)]
    expected += [
        (n, "orphaned" if n < 500 else "circular", None, None, None)
        for n, *_ in invalid
    ]
    assert_rows_equal(trace_to_roots(edges_df), expected)


def test_count_descendants_matches_brute_force(spark):
    rng = Random(4)
    parents = {node: rng.randrange(max(0, node - 6), node) for node in range(3, 120)}
    descendants, heights = Counter(), Counter()
    for node in parents:
        distance = 0
        while node in parents:
            node, distance = parents[node], distance + 1
            descendants[node] += 1
            heights[node] = max(heights[node], distance)
    actual_df = count_descendants(
        spark.createDataFrame(parents.items(), "node int, parent int")
    )
    assert_rows_equal(
        actual_df,
        [(n, descendants[n], heights[n]) for n in {*parents, *parents.values()}],
    )


def test_count_descendants_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="loop"):
        count_descendants(
            spark.createDataFrame([(1, 2), (2, 1)], "node int, parent int")
        )


def test_add_week_labels_raises_on_unknown_rule(odd):
    with pytest.raises(ValueError, match="fiscal"):
        add_week_labels(odd.calendar, "fiscal")
