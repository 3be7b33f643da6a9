"""String cleaning and normalization for names and other free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    substring,
    when,
)

from yearbook.functions import ColumnOrName, as_column

# Characters with the Unicode White_Space property. Spark's built-in trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the string is empty or only whitespace. Null input returns null."""
    return ~_starts_with_visible_ascii(as_column(text)) & (trimmed(text) == "")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalize_key(name: ColumnOrName, null_as: str | None = None) -> Column:
    """Normalize a name into a join key by trimming and lowercasing it. Accents are preserved."""
    name = as_column(name)
    is_trimmed = _starts_with_visible_ascii(name) & _ends_with_visible_ascii(name)
    key = lower(when(is_trimmed, name).otherwise(trimmed(name)))
    return key if null_as is None else coalesce(key, lit(null_as))


def absolute_url(origin: str, href: ColumnOrName) -> Column:
    """Prepend ``origin`` to a trimmed site-relative link, without further normalization."""
    return concat(lit(origin), trimmed(href))


def _starts_with_visible_ascii(text: Column) -> Column:
    """Check for a leading visible ASCII character, a common case far cheaper to test than trim."""
    return text.between("!", "~")


def _ends_with_visible_ascii(text: Column) -> Column:
    return substring(text.cast("binary"), -1, 1).between(b"!", b"~")
