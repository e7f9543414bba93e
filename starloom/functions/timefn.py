"""Time expressions used by the loaders and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_END = "9999-12-31 00:00:00"
BEGINNING = "1900-01-01 00:00:00"


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    return F.to_timestamp_ntz(F.lit(text))


def open_end() -> Column:
    """End of an open validity interval: midnight on 9999-12-31."""
    return ntz(OPEN_END)


def beginning() -> Column:
    """Start of the unknown member's interval: 1900-01-01."""
    return ntz(BEGINNING)


def seconds_crossed(start: Column, end: Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the second first, so 0.9 s to 1.1 s counts one
    boundary, as a database's DATEDIFF(second, ...) does.
    """
    s = F.date_trunc("second", start)
    e = F.date_trunc("second", end)
    return F.timestamp_diff("SECOND", s, e).cast("int")


def month_start(d: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(d.cast("date"), "month")
