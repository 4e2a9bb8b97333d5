"""64-bit arithmetic that treats overflow the same way whether or not ANSI mode is on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    isnotnull,
    raise_error,
    try_add,
    try_multiply,
    when,
)


def checked_sum(a: Column | str, b: Column | str, strict: bool = False) -> Column:
    """Return ``a + b``. On overflow, return null, or fail the query if ``strict``."""
    total = try_add(a, b)
    return _raise_on_overflow(total, a, b, "+") if strict else total


def checked_product(a: Column | str, b: Column | str, strict: bool = False) -> Column:
    """Return ``a * b``. On overflow, return null, or fail the query if ``strict``."""
    product = try_multiply(a, b)
    return _raise_on_overflow(product, a, b, "*") if strict else product


def _raise_on_overflow(
    result: Column, a: Column | str, b: Column | str, operator: str
) -> Column:
    overflowed = result.isNull() & isnotnull(a) & isnotnull(b)
    message = format_string(f"%d {operator} %d overflows 64 bits", a, b)
    return when(overflowed, raise_error(message)).otherwise(result)
