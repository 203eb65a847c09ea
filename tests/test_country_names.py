"""Tests for fuzzy country name matching, using a pure Python edit distance as the reference."""

import unicodedata
from collections import Counter, defaultdict

from epilake.definitions import load_sql_definition
from epilake.plans.queries import recovered_occupancy
from epilake.quality.queries import country_name_suggestions
from tests.support import assert_rows_equal, run_sql


def normalize_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name)
    return (
        "".join(c for c in decomposed if not unicodedata.combining(c))
        .lower()
        .strip(" ")
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def count_names(table: str, tables_dir: str) -> Counter:
    rows = run_sql(
        f"SELECT country FROM {table} WHERE country IS NOT NULL", tables_dir
    ).fetchall()
    return Counter(name for (name,) in rows)


def reference_suggestions(tables_dir: str) -> list[tuple]:
    known_names = count_names("dim_country", tables_dir)
    suggestions = []
    for name, row_count in count_names("raw_hospital", tables_dir).items():
        if name not in known_names:
            distance, closest = min(
                (
                    edit_distance(normalize_name(name), normalize_name(candidate)),
                    candidate,
                )
                for candidate in known_names
            )
            suggestions.append(
                (
                    name,
                    row_count,
                    *((closest, distance) if distance <= 2 else (None, None)),
                )
            )
    return suggestions


def test_suggests_closest_country_name(spark, tables_dir):
    assert_rows_equal(
        country_name_suggestions(spark, tables_dir), reference_suggestions(tables_dir)
    )


def test_misspelled_rows_are_aggregated_under_suggested_country(spark, tables_dir):
    canonical_names = {name: name for name in count_names("dim_country", tables_dir)}
    canonical_names |= {
        name: closest
        for name, _, closest, _ in reference_suggestions(tables_dir)
        if closest
    }
    sql = f"SELECT country, indicator, reported_date, beds FROM ({load_sql_definition('bed_counts')})"
    groups = defaultdict(list)
    for name, indicator, reported_date, beds in run_sql(sql, tables_dir).fetchall():
        if name in canonical_names:
            is_corrected = canonical_names[name] != name
            groups[canonical_names[name], indicator, reported_date].append(
                (beds, beds * is_corrected, is_corrected)
            )
    expected = [(*key, *map(sum, zip(*rows))) for key, rows in groups.items()]
    assert_rows_equal(recovered_occupancy(spark, tables_dir), expected)
