"""Arithmetic expressions for population counts, rates and years."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    rint,
    try_add,
    try_divide,
    try_subtract,
    unix_seconds,
    when,
)

from yearbook.functions import ColumnOrName, as_column

_SECONDS_PER_DAY = 86_400
_FIXED_POINT_SCALE = 1e12


def percent_to_count(total: ColumnOrName, percent: ColumnOrName) -> Column:
    """Return ``percent`` of ``total`` as a bigint count, rounded half to even."""
    return rint(as_column(total) * as_column(percent) / 100).try_cast("bigint")


def safe_subtract(total: ColumnOrName, part: ColumnOrName) -> Column:
    """Return ``total - part``, or null if either is null or the result overflows."""
    return try_subtract(total, part)


def row_total(columns: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise sum of the columns, or null if any is null or the sum overflows."""
    return reduce(try_add, map(as_column, columns))


def bucketize(
    value: ColumnOrName,
    bounds: Sequence[float],
    labels: Sequence[str | int],
    null_label: str | int | None = None,
) -> Column:
    """Return the value's bucket label, given ascending, exclusive upper ``bounds``.

    ``labels`` has one more entry than ``bounds``, for values at or above the last bound.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError(
            f"{len(bounds)} bounds need {len(bounds) + 1} labels, got {len(labels)}"
        )
    value = as_column(value)
    bucket = when(isnull(value), null_label)
    for bound, label in zip(bounds, labels):
        bucket = bucket.when(value < bound, label)
    return bucket.otherwise(labels[-1])


def decade(year: ColumnOrName) -> Column:
    """Floor the year to a multiple of ten: 1959 becomes 1950, and -5 becomes -10."""
    return try_subtract(year, pmod(year, lit(10)))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's UTC date, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null on division by zero."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return safe_divide(part, total) * 100


def rescale_unit(value: ColumnOrName, divisor: float) -> Column:
    """Convert the value to a larger unit, such as millions with a divisor of 1e6."""
    return as_column(value) / float(divisor)


def snap_to_zero(value: ColumnOrName, tolerance: float) -> Column:
    """Replace values within ``tolerance`` of zero with zero to remove floating-point noise."""
    value = as_column(value)
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def clamp(value: ColumnOrName, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a non-null value to the range from ``lower_bound`` to ``upper_bound``."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def row_weight(weight_col: str | None) -> Column:
    """Return the row's frequency weight from ``weight_col``, or 1 if no column is given."""
    return (col(weight_col) if weight_col else lit(1)).cast("bigint")


def deterministic_sum(value: ColumnOrName) -> Column:
    """Aggregate with a fixed-point sum (twelve decimal places) that is independent of row order.

    Floating-point sums vary in their last digits between runs, which is enough to flip a model's
    borderline decisions. Values must be less than nine million in magnitude.
    """
    scaled_value = rint(as_column(value) * _FIXED_POINT_SCALE).cast("bigint")
    return F.sum(scaled_value.cast("decimal(19,0)")).cast("double") / _FIXED_POINT_SCALE
