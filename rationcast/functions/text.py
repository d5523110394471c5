"""Normalization of manually entered names.

Whitespace means any character with the Unicode White_Space property, including tabs and no-break
spaces. Spark's ``trim`` removes only the ASCII space.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_WHITESPACE = r"\P{IsWhite_Space}"


def strip(name: str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_extract(name, rf"(?s){_NON_WHITESPACE}(?:.*{_NON_WHITESPACE})?", 0)


def is_not_blank(name: str) -> Column:
    """Return whether the value contains a non-whitespace character; false for null."""
    return F.col(name).isNotNull() & F.col(name).rlike(_NON_WHITESPACE)


def normalize_district_name(name: str) -> Column:
    """Return the canonical district name: trimmed and uppercased."""
    return F.upper(strip(name))
