"""Tests for column expressions, against plain Python and with ANSI mode on and off."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import struct

from epilake.functions import dates, measures, parsing, text
from epilake.session import session_settings
from tests.support import at, day


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def evaluate(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [
        result for _, result in sorted(df.select("place", function("value")).collect())
    ]


EXAMPLES = {
    parsing.to_integer: {
        " +7 ": 7,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["9223372036854775808", "1,204", "12.0", "\t5", "5\n", "", None]
        ),
    },
    parsing.to_rounded_integer: {
        "12.0": 12,
        "12.5": 13,
        "-12.5": -13,
        "12.49999999999999999": 12,
        **dict.fromkeys([".5", "5.", "1e2", "NaN", "9" * 20]),
    },
    parsing.to_number: {
        "1e3": 1000.0,
        ".5": 0.5,
        **dict.fromkeys(["5d", "Infinity", "0x10"]),
    },
    parsing.to_date: {
        "2020-02-29": day("2020-02-29"),
        **dict.fromkeys(
            ["2021-02-29", "2021-1-5", "2021-01-05 ", "2021", "0000-01-01"]
        ),
    },
    parsing.to_share: {
        "10.9 ep": Decimal("10.90"),
        "12.345": Decimal("12.35"),
        **dict.fromkeys([": ", "7.5 P", "100.0 ", "99.995"]),
    },
    parsing.flags_of: {"10.9 ep": "ep", ": c": "c", "7.5 P": None, None: None},
    dates.iso_week_monday: {
        "2020-W53": day("2020-12-28"),
        "2020-W01": day("2019-12-30"),
        **dict.fromkeys(["2021-W53", "2021-W00", "2021-W5", "2021-w05", "soon", None]),
    },
    text.trim_to_null: {"\t a b\r\n": "a b", "\xa0é": "\xa0é", " \x00": None, "": None},
    text.is_web_page: {"\n <html>": True, "a,<b>": False, "": False},
    text.is_safe_relative_path: {
        **dict.fromkeys(["a.csv", "a/..b/é c.csv"], True),
        **dict.fromkeys([None, "", "/a", "a/", "a//b", "./a", "a/../b"], False),
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_examples(spark, either_mode, function):
    expected = EXAMPLES[function]
    assert dict(zip(expected, evaluate(spark, function, expected))) == expected


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text("0123456789+- .,", max_size=21), min_size=50, max_size=100))
def test_to_integer_matches_python_int(spark, texts):
    def parse_int64(value: str) -> int | None:
        try:
            return int(value) if -(2**63) <= int(value) < 2**63 else None
        except ValueError:
            return None

    assert evaluate(spark, parsing.to_integer, texts) == [
        parse_int64(value) for value in texts
    ]


def test_week_labels_and_mondays_match_iso_calendar(spark):
    def get_label_and_monday(column):
        label = dates.iso_week_label(column)
        return struct(label, dates.iso_week_monday(label))

    days = [date(1998, 12, 1) + timedelta(n) for n in range(12_000)]
    expected = [(d.strftime("%G-W%V"), d - timedelta(d.weekday())) for d in days]
    assert evaluate(spark, get_label_and_monday, days, "date") == expected


def test_micros_round_trip_preserves_timestamp_in_dst_gap(spark):
    timestamps = [at("2021-03-14 02:30:00.000001"), at("1969-12-31 23:59:59")]
    micros = evaluate(spark, dates.to_micros, timestamps, "timestamp_ntz")
    assert micros == [1_615_689_000_000_001, -1_000_000]
    assert evaluate(spark, dates.from_micros, micros, "bigint") == timestamps


def test_floor_division_is_exact_for_large_and_negative_numbers(spark):
    values = [2**62 + 1, -1, -7, 0, 13]
    actual = evaluate(
        spark, lambda column: measures.floor_divide(column, 7), values, "bigint"
    )
    assert actual == [value // 7 for value in values]


def test_ratio_of_sums_ignores_rows_with_null_numerator_or_denominator(
    spark, either_mode
):
    rows = [("a", 1, 10), ("a", 3, 30), ("a", 50, None), ("a", None, 50), ("b", 1, 0)]
    grouped = spark.createDataFrame(rows, "key string, part int, whole int").groupBy(
        "key"
    )
    actual_df = grouped.agg(measures.ratio_of_sums("part", "whole", measures.PER_100))
    assert dict(actual_df.collect()) == {"a": 10.0, "b": None}
