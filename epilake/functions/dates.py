"""Week labels, period boundaries and exact arithmetic on timezone-naive UTC timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_add,
    dayofmonth,
    expr,
    extract,
    last_day,
    lit,
    lpad,
    make_date,
    substring,
    trunc,
    weekofyear,
    when,
)

from epilake.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000

_WEEK_LABEL_PATTERN = r"\A(?!0000)[0-9]{4}-W[0-9]{2}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def week_label(year: ColumnOrName, week: ColumnOrName) -> Column:
    """Format a year and week as a label such as ``2020-W09``, or null if either is null."""
    padded_week = lpad(as_column(week).cast("string"), 2, "0")
    return concat(as_column(year).cast("string"), lit("-W"), padded_week)


def iso_week_label(date: ColumnOrName) -> Column:
    """Return a date's ISO week label. Around New Year, the ISO and calendar years can differ."""
    return week_label(extract(lit("yearofweek"), date), weekofyear(date))


def iso_week_monday(label: ColumnOrName) -> Column:
    """Parse an ISO week label into that week's Monday, or null if the label is invalid."""
    label = as_column(label)
    year = substring(label, 1, 4).try_cast("int")
    week = substring(label, 7, 2).try_cast("int")
    # ISO week 1 contains 4 January, and a week belongs to the year of its Thursday.
    monday = date_add(start_of_week(make_date(year, lit(1), lit(4))), 7 * (week - 1))
    return when(
        label.rlike(_WEEK_LABEL_PATTERN) & (F.year(date_add(monday, 3)) == year), monday
    )


def start_of_week(date: ColumnOrName) -> Column:
    """Truncate a date to the start of its Monday-to-Sunday week."""
    return trunc(date, "week")


def start_of_month(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def start_of_next_month(date: ColumnOrName) -> Column:
    """Return the first day of the following month."""
    return date_add(last_day(date), 1)


def day_of_month_bitmask(date: ColumnOrName) -> Column:
    """Encode the day of month as a single bit, so ``bit_or`` can aggregate distinct days."""
    return call_function("shiftleft", lit(1), dayofmonth(date) - 1)


def to_utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return as_column(time).cast("date")


def to_micros(time: ColumnOrName) -> Column:
    """Convert to epoch microseconds. Unlike a cast, this ignores the session time zone."""
    return call_function("div", as_column(time) - expr(_EPOCH), expr(_MICROSECOND))


def from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`to_micros`."""
    return expr(_EPOCH) + expr(_MICROSECOND) * as_column(micros)
