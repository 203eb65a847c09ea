"""Strict parsers for the numeric and date strings in the source feeds.

Malformed values become null and never fail a job. Each cast is guarded by a regex because Spark's
casts are too lenient: they accept ``2021-1`` as a date and ``5d`` as a number.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, when

from epilake.functions.columns import ColumnOrName, as_column

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_PLAIN_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_NUMBER_PATTERN = (
    r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]{1,3})? *\z"
)
_DATE_PATTERN = r"\A\d\d\d\d-\d\d-\d\d\z"

# Statistical flags, such as "p" for provisional, and the data type used for percentages.
FLAG_LETTERS = "a-z"
SHARE_TYPE = "decimal(4,2)"


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(pattern), text.try_cast(data_type))


def to_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed 64-bit integer, ignoring leading and trailing spaces."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def to_plain_decimal(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a number with an optional fractional part. Decimal types round half up."""
    return _cast_if_matches(text, _PLAIN_DECIMAL_PATTERN, data_type)


def to_rounded_integer(text: ColumnOrName) -> Column:
    """Parse a plain decimal such as ``12.0`` as an integer, rounding half away from zero."""
    return to_plain_decimal(text, "decimal(19,0)").try_cast("bigint")


def to_number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a number in decimal or scientific notation."""
    return _cast_if_matches(text, _NUMBER_PATTERN, data_type)


def to_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format. Year 0 is rejected."""
    return when(
        as_column(text) >= "0001", _cast_if_matches(text, _DATE_PATTERN, "date")
    )


def to_share(
    text: ColumnOrName, flag_letters: str = FLAG_LETTERS, data_type: str = SHARE_TYPE
) -> Column:
    """Parse the percentage from a flagged value such as ``10.9 p``. Returns null on overflow."""
    without_flags = _if_flagged(
        text, flag_letters, regexp_replace(text, f"[{flag_letters}]", "")
    )
    return to_number(coalesce(without_flags, text), data_type)


def flags_of(text: ColumnOrName, flag_letters: str = FLAG_LETTERS) -> Column:
    """Extract a value's statistical flag letters in order, or null if it has none."""
    return _if_flagged(
        text, flag_letters, regexp_replace(text, f"[^{flag_letters}]+", "")
    )


def _if_flagged(text: ColumnOrName, flag_letters: str, value: Column) -> Column:
    """Return ``value`` if the text contains a flag, otherwise null.

    Most values have no flags, and a regex match is far cheaper than a replacement.
    """
    return when(as_column(text).rlike(f"[{flag_letters}]"), value)
