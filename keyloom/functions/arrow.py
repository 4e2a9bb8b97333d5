"""Efficient conversion of nested values between Spark, Arrow and Python."""

from __future__ import annotations

from datetime import timezone
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, create_map, lit, struct
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def python_values(column: pa.Array) -> list:
    """Convert an array like ``to_pylist``, but vectorized for strings, integers, UTC timestamps, lists and structs."""
    arrow_type = column.type
    if (
        pa.types.is_string(arrow_type)
        or pa.types.is_integer(arrow_type)
        and not column.null_count
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(arrow_type):
        values = python_values(column.fill_null(0))
    elif arrow_type == pa.timestamp("us", "UTC"):
        timestamps = (
            column.cast(pa.int64())
            .fill_null(0)
            .to_numpy()
            .view("datetime64[us]")
            .tolist()
        )
        values = [timestamp.replace(tzinfo=timezone.utc) for timestamp in timestamps]
    elif pa.types.is_list(arrow_type):
        items = python_values(column.values)
        values = [
            items[start:end]
            for start, end in pairwise(column.offsets.to_numpy().tolist())
        ]
    elif pa.types.is_struct(arrow_type):
        names = [field.name for field in arrow_type]
        values = [
            dict(zip(names, fields))
            for fields in zip(*map(python_values, column.flatten()))
        ]
    else:
        return column.to_pylist(maps_as_pydicts="lossy")
    for index in column.is_null().to_numpy(zero_copy_only=False).nonzero()[0].tolist():
        values[index] = None
    return values


def placeholder(data_type: DataType) -> Column:
    """Return a typed placeholder for a missing value, with arrays and maps empty instead of null.

    Spark's Arrow writer takes quadratic time over a long run of null arrays.
    """
    if isinstance(data_type, StructType):
        return struct(
            *(placeholder(field.dataType).alias(field.name) for field in data_type)
        )
    if isinstance(data_type, ArrayType):
        return array().cast(data_type)
    return (create_map() if isinstance(data_type, MapType) else lit(None)).cast(
        data_type
    )
