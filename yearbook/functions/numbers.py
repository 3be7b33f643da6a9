"""Parse numbers from strings. Missing values are always null, never NaN or infinity."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    nanvl,
    raise_error,
    replace,
    when,
)

from yearbook.functions import ColumnOrName, as_column
from yearbook.functions.text import trimmed

# An ASCII decimal with optional whitespace, sign and exponent. Strings are validated first because
# a cast also accepts 'NaN', '12d' and hexadecimal floats, and is slow to reject invalid input.
_DECIMAL_PATTERN = (
    r"(?U)\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)
_DIGITS_PATTERN = r"\A[0-9]++\z"


def finite(value: ColumnOrName) -> Column:
    """Return the double unchanged, or null if it is NaN or infinite."""
    # Modulo infinity preserves finite values and turns the rest into NaN. This evaluates the
    # expression once, whereas when/otherwise would evaluate it twice.
    return nanvl(as_column(value) % math.inf, lit(None))


def to_number(text: ColumnOrName) -> Column:
    """Parse a double, returning null for invalid input such as 'NA', '1,204' or '<0.1'."""
    text = as_column(text)
    # The cast handles ASCII whitespace, so trim only as a fallback for rare Unicode whitespace.
    value = coalesce(text.try_cast("double"), trimmed(text).try_cast("double"))
    return when(text.rlike(_DECIMAL_PATTERN), finite(value))


def to_int(text: ColumnOrName) -> Column:
    """Parse an int, truncating toward zero. Return null for invalid input or on overflow."""
    return to_number(text).try_cast("int")


def to_bigint(text: ColumnOrName) -> Column:
    """Parse a bigint like `to_int`. Digit-only strings stay exact beyond double precision."""
    return coalesce(_parse_digits(as_column(text)), to_number(text).try_cast("bigint"))


def to_int_strict(text: ColumnOrName) -> Column:
    """Parse an int like `to_int`, but fail the query on null or invalid input."""
    return _require_parsed(to_int(text), text)


def parse_grouped_int(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a bigint with comma thousands separators.

    Invalid input returns null, or fails the query if ``strict`` is set.
    """
    value = to_bigint(replace(text, lit(",")))
    return _require_parsed(value, text) if strict else value


def parse_head_count(text: ColumnOrName) -> Column:
    """Parse a bigint from digits and commas only. Signed or fractional values return null."""
    return _parse_digits(replace(text, lit(",")))


def parse_percent(text: ColumnOrName) -> Column:
    """Parse a percentage without rescaling: '0.89 %' returns 0.89, and 'N.A.' returns null."""
    return to_number(replace(text, lit("%")))


def _parse_digits(text: Column) -> Column:
    return when(text.rlike(_DIGITS_PATTERN), text.try_cast("bigint"))


def _require_parsed(value: Column, text: ColumnOrName) -> Column:
    return coalesce(value, raise_error(format_string("not an integer: %s", text)))
