"""UTF-8 decoding and SQL quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column or field name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def decode_utf8(column: str) -> Column:
    """Decode a binary column as UTF-8, replacing each invalid byte or truncated sequence with one U+FFFD."""
    return expr(f"make_valid_utf8(CAST({quoted(column)} AS STRING))")


def has_invalid_utf8(column: str) -> Column:
    """Return whether a binary column has bytes that :func:`decode_utf8` would replace. Nulls return false."""
    return expr(f"is_valid_utf8(CAST({quoted(column)} AS STRING)) IS FALSE")
