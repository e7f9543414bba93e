"""Change hashes, natural-key hashes, keyed tokens and table fingerprints.

A change hash reduces a group of columns to one SHA-256 digest so that a
merge compares one value instead of many.  Two encodings exist:

* the *escaped* form (the default): every value is rendered as text, ``\\``
  is written ``\\\\`` and ``|`` is written ``\\|``, NULL is written ``\\N``,
  and the parts are joined with ``|``.  Distinct rows give distinct input
  text, so only a SHA-256 collision can hide a change.
* the *plain* form: values joined with ``|``, NULLs skipped, nothing
  escaped.  ``('a', NULL)`` and ``(NULL, 'a')`` collide in it, as do
  ``('a|b', 'c')`` and ``('a', 'b|c')``.  It exists for compatibility with
  digests computed by conventional SQL loaders.

All expressions are built-in Spark functions, so they run inside
whole-stage code generation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = "|"
NULL_TOKEN = "\\N"


def render_text(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """Render a value as the text that hashes see.

    Booleans become ``1``/``0``, timestamps ``yyyy-MM-dd HH:mm:ss.SSSSSS``,
    dates ``yyyy-MM-dd``, decimals keep their declared scale, binary becomes
    upper-case hex; everything else uses Spark's cast to string.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("1")).when(~c, F.lit("0"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    return c.cast("string")


def escape_text(text: Column) -> Column:
    """Escape ``\\`` and ``|`` with a backslash and write NULL as ``\\N``."""
    escaped = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")),
                        F.lit("|"), F.lit("\\|"))
    return F.coalesce(escaped, F.lit(NULL_TOKEN))


def _typed(df_schema: T.StructType | None, name: str) -> T.DataType | None:
    if df_schema is None or name not in df_schema.fieldNames():
        return None
    return df_schema[name].dataType


def hash_input(cols: Sequence[str], schema: T.StructType | None = None,
               escaped: bool = True) -> Column:
    """The text a change hash digests: the columns joined with ``|``."""
    if not cols:
        return F.lit("")
    parts = [render_text(c, _typed(schema, c)) for c in cols]
    if escaped:
        return F.concat_ws(SEPARATOR, *[escape_text(p) for p in parts])
    return F.concat_ws(SEPARATOR, *parts)


def change_hash(cols: Sequence[str], schema: T.StructType | None = None,
                escaped: bool = True) -> Column:
    """Lower-case hex SHA-256 of the columns' hash input (UTF-8)."""
    return F.sha2(hash_input(cols, schema, escaped), 256)


def change_digest(cols: Sequence[str], schema: T.StructType | None = None,
                  escaped: bool = True) -> Column:
    """The same digest as 32 raw bytes, the form stored in tables."""
    return F.unhex(change_hash(cols, schema, escaped))


def natural_key_hash(cols: Sequence[str]) -> Column:
    """Hash of a single or composite business key (values joined by ``|``).

    Keys are never NULL where this is used, so the plain and escaped forms
    agree for integer keys; the escaped form is used for safety with text.
    """
    return change_hash(cols, escaped=True)


def hmac_sha256_hex(message: Column, secret: str) -> Column:
    """Lower-case hex HMAC-SHA256 of ``message`` (text) keyed by ``secret``.

    HMAC is H((K xor opad) || H((K xor ipad) || m)).  The two padded keys are
    derived once on the driver from the run-time secret; the per-row work is
    two built-in ``sha2`` calls on binary input, so it stays in the JVM.
    """
    key = secret.encode("utf-8")
    if len(key) > 64:
        key = hashlib.sha256(key).digest()
    key = key.ljust(64, b"\x00")
    ipad = bytes(b ^ 0x36 for b in key)
    opad = bytes(b ^ 0x5C for b in key)
    msg = message.cast("binary")
    inner = F.unhex(F.sha2(F.concat(F.lit(ipad), msg), 256))
    return F.sha2(F.concat(F.lit(opad), inner), 256)


def hash_prefix_value(hex_hash: Column, digits: int = 15) -> Column:
    """The first ``digits`` hex digits of a digest as a non-negative integer.

    Fifteen digits are 60 bits, so the value fits a ``bigint`` and a sum
    over a table fits ``decimal(38,0)`` exactly.
    """
    return F.conv(F.substring(hex_hash, 1, digits), 16, 10).cast("decimal(28,0)")
