"""Parsing of delimited integer text with built-in expressions only.

Validation stays inside whole-stage codegen: ``split``, ``regexp``,
``try_cast`` and higher-order array functions, no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer: optional minus, ASCII digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def strip_chars(c: Column, chars: str = " ") -> Column:
    """Remove leading and trailing ``chars`` (a set of single characters)."""
    cls = "[" + "".join("\\t" if ch == "\t" else ch for ch in chars) + "]"
    return F.regexp_replace(c, f"^{cls}+|{cls}+\\z", "")


def is_blank(c: Column, chars: str = " ") -> Column:
    """True for NULL, empty, or only ``chars``."""
    return c.isNull() | (strip_chars(c, chars) == "")


def is_long_text(c: Column) -> Column:
    """True when ``c`` is a base-10 integer that fits in 64 bits."""
    return c.rlike(INTEGER_PATTERN) & c.try_cast("long").isNotNull()


def fields(line: Column, sep: str = ",") -> Column:
    """Split at ``sep``, keeping empty fields (a trailing separator gives one)."""
    return F.split(line, sep, -1)
