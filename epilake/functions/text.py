"""Column expressions for cleaning and validating strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    forall,
    lit,
    nullif,
    octet_length,
    split,
    substring,
    when,
)

from epilake.functions.columns import ColumnOrName, as_column

# Treat every character up to U+0020 as whitespace, matching Spark's CSV writer.
_WHITESPACE = "".join(map(chr, range(0x21)))
_LEADING_TAG_PATTERN = r"\A[\x00-\x20]*<"
_MAX_NAME_BYTES = 255


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    text = as_column(text)
    # Fast path: trimming a character set is slow, and most values are already trimmed.
    is_trimmed = (text >= "!") & (substring(text.cast("binary"), -1, 1) >= lit(b"!"))
    trimmed = nullif(btrim(text, lit(_WHITESPACE)), lit(""))
    return when(is_trimmed, text).otherwise(trimmed)


def is_web_page(body: ColumnOrName) -> Column:
    """Detect HTML by a leading tag, since the Content-Type sent by hosts is unreliable."""
    return as_column(body).rlike(_LEADING_TAG_PATTERN)


def is_safe_relative_path(name: ColumnOrName) -> Column:
    """Check that no segment of a relative path is too long, empty, ``.`` or ``..``."""

    def is_safe_segment(segment: Column) -> Column:
        return ~segment.isin("", ".", "..") & (octet_length(segment) <= _MAX_NAME_BYTES)

    return coalesce(forall(split(name, "/"), is_safe_segment), lit(False))


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or null if there are none."""
    names = [when(condition, lit(name)) for name, condition in conditions.items()]
    return nullif(concat_ws(",", *names), lit(""))
