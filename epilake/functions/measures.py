"""Sums and ratios with consistent null handling across all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    try_divide,
    when,
)

from epilake.functions.columns import ColumnOrName, as_column

PER_100 = 100
PER_100K = 100_000


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``. Returns null, not 0, if none match."""
    return F.sum(when(condition, as_column(value)))


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def ratio(numerator: ColumnOrName, divisor: ColumnOrName, per: int = 1) -> Column:
    """Return ``numerator * per / divisor`` without rounding, or null if the divisor is 0."""
    return try_divide(as_column(numerator).cast("double") * per, divisor)


def ratio_if_positive(
    numerator: ColumnOrName, divisor: ColumnOrName, per: int = 1
) -> Column:
    """Like :func:`ratio`, but also return null if data corrections made the divisor negative."""
    return when(as_column(divisor) > 0, ratio(numerator, divisor, per))


def ratio_of_sums(numerator: str, divisor: str, per: int = 1) -> Column:
    """Divide two sums over rows where both columns are non-null, to avoid missing-value bias."""
    both_not_null = col(numerator).isNotNull() & col(divisor).isNotNull()
    return ratio(
        sum_where(both_not_null, numerator), sum_where(both_not_null, divisor), per
    )


def floor_divide(value: ColumnOrName, divisor: Column | int) -> Column:
    """Floor-divide by a positive divisor using exact integer arithmetic."""
    value, divisor = as_column(value), lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)
