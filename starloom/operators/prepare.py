"""Shaping and cleaning source rows before they are staged or loaded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_table(df: DataFrame, schema: T.StructType, sources: Mapping[str, Column] | None = None,
                  defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Shape ``df`` to a declared schema: names, order and types.

    Each declared column comes from ``sources[name]`` (an expression over the
    input), else from the input column of the same name, else from
    ``defaults[name]``.  Casts are plain casts, so under ANSI mode a value
    that cannot be represented fails the job instead of turning into NULL.
    Text is never trimmed.
    """
    sources = dict(sources or {})
    defaults = dict(defaults or {})
    out = []
    for field in schema.fields:
        if field.name in sources:
            expr = sources[field.name]
        elif field.name in df.columns:
            expr = F.col(field.name)
        elif field.name in defaults:
            expr = defaults[field.name]
        else:
            expr = F.lit(None)
        out.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*out)


DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_amount_text(text: Column, scale: int = 2) -> tuple[Column, Column]:
    """Parse free-form amount text into ``decimal(18, scale)``.

    Spaces around the value and thousands commas are removed; an optionally
    signed decimal is read and rounded half away from zero.  Returns
    ``(amount, malformed)``: NULL, empty, blank and ``n/a`` (any case) give a
    NULL amount and are not malformed; other text is, if it is not a number or
    one too large for the type.  Digits beyond the 18th place are cut off, not
    rounded, so that the value is rounded once.
    """
    cleaned = F.replace(F.trim(text), F.lit(","), F.lit(""))
    empty = text.isNull() | (F.trim(text) == "") | (F.lower(F.trim(text)) == "n/a")
    numeric = cleaned.rlike(DECIMAL_TEXT)
    places = F.regexp_replace(cleaned, r"(\.[0-9]{18})[0-9]+", "$1")
    value = F.round(places.try_cast("decimal(38,18)"), scale).try_cast(f"decimal(18,{scale})")
    amount = F.when(~empty & numeric, value)
    malformed = ~empty & amount.isNull()
    return amount, malformed


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The first reason whose condition holds, else NULL."""
    expr = None
    for cond, reason in reversed(checks):
        expr = F.when(cond, F.lit(reason)) if expr is None else \
            F.when(cond, F.lit(reason)).otherwise(expr)
    return expr
