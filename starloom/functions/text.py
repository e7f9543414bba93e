"""Text helpers: identifier quoting, literal escaping and cleansing rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Account string layout: company (4 digits), account (4), department (3).
GL_STRING_PATTERN = r"^[0-9]{4}-[0-9]{4}-[0-9]{3}\z"


def bracket(name: Column) -> Column:
    """Quote an identifier in square brackets, doubling each ``]``."""
    return F.concat(F.lit("["), F.replace(name, F.lit("]"), F.lit("]]")), F.lit("]"))


def n_literal_body(text: Column) -> Column:
    """Escape text for use inside a ``N'...'`` literal (double each quote)."""
    return F.replace(text, F.lit("'"), F.lit("''"))


def cleanse_text(col: Column, replace_from: str = "-", replace_to: str = "00",
                 missing: str = "unknown") -> Column:
    """The classic cleansing rule: substitute a substring, then fill NULL.

    The replacement is exact and case-sensitive; only the given substring
    (by default the ASCII hyphen) is touched.
    """
    return F.coalesce(F.replace(col, F.lit(replace_from), F.lit(replace_to)),
                      F.lit(missing))


def fill_missing(col: Column, missing: str = "unknown") -> Column:
    """Turn NULL text into a sentinel, leaving every other value alone."""
    return F.coalesce(col, F.lit(missing))
