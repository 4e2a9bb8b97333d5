"""Strict JSON parsing and compact JSON serialization with Spark's built-in functions.

``from_json`` with the target schema is too permissive for externally produced topics: it coerces
objects to strings, reformats numbers and keeps an earlier value when a duplicate field is invalid. It
is therefore used only as a fast path for values that clearly match the schema, which covers nearly all
of them. The rest are parsed into variants, which preserve their JSON type, and validated field by field.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, to_json, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from keyloom.functions.text import literal, quoted

_STANDARD_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_malformed')"

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_PLAIN_VALUE_PATTERNS = {
    StringType(): r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"',
    BooleanType(): "(?:true|false)",
    IntegerType(): r"-?(?:0|[1-9]\d{0,8})",
    LongType(): r"-?(?:0|[1-9]\d{0,17})",
}
# Group 1 consumes strings and punctuation since the previous match; group 2 is the next unquoted number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'


@dataclass(frozen=True)
class RecordType:
    """The expected schema of a topic's JSON values.

    Attributes:
        schema: The fields as a DDL string. ``NOT NULL`` marks a required, non-null field.
            Supported types are strings, booleans, numbers, and arrays of these without null elements.
        closed: Whether to reject values with fields that are not in the schema.
        columns: Mapping from JSON field name to output column name, for fields that should be renamed.
    """

    schema: str
    closed: bool = False
    columns: Mapping[str, str] = field(default_factory=dict)

    def column_of(self, schema_field: StructField) -> str:
        """Return the output column name for a field."""
        return self.columns.get(schema_field.name, schema_field.name)


def to_compact_json(value: Column | str) -> Column:
    """Serialize a struct, array or map as JSON without whitespace, keeping null fields."""
    return to_json(value, {"ignoreNullFields": "false", "timeZone": "UTC"})


def to_scalar_json(value: Column) -> Column:
    """Serialize a string, number or boolean as JSON. Strings are quoted even if they look like JSON."""
    return to_json(value.cast("variant"))


def parse_json_fields(column: str) -> Column:
    """Parse a JSON string column into a map of field names to variants, or null if it is not an object."""
    return expr(
        f"from_json({quoted(column)}, 'MAP<STRING, VARIANT>', {_STANDARD_JSON})"
    )


def get_json_kind(column: str) -> Column:
    """Return a variant column's JSON type, distinguishing a 64-bit ``integer`` from any other ``number``."""
    spark_type = (
        f"lower(regexp_extract(schema_of_variant({quoted(column)}), '^[A-Z]+', 0))"
    )
    type_mapping = "map('void', 'null', 'bigint', 'integer', 'decimal', 'number', 'double', 'number')"
    return expr(f"coalesce({type_mapping}[{spark_type}], {spark_type})")


def bind_json(
    df: DataFrame, json_text: Column, record_type: RecordType, error_column: str
) -> DataFrame:
    """Parse and validate ``json_text``, adding one column per schema field plus ``error_column``.

    The error is null for a valid value. Otherwise it is the first of ``not_object``,
    ``unknown_field``, ``missing_<column>`` and ``bad_<column>`` that applies, and the fields are null.
    Text after the first JSON value is ignored. Duplicate fields resolve to the last value, with one
    exception: if the overridden value contains an object with duplicate fields, the error is ``not_object``.
    """
    fields = StructType.fromDDL(record_type.schema).fields
    field_ddls = [f"{quoted(f.name)} {f.dataType.simpleString()}" for f in fields]
    fast_path_sql = (
        f"from_json(_json, {literal(', '.join([*field_ddls, '_problem STRING']))})"
    )
    parse_sql = f"IF(_json RLIKE {literal(_plain_object_pattern(fields))}, {fast_path_sql}, {_validate_and_bind_sql(record_type, fields)})"
    columns = ", ".join(
        map(quoted, [*map(record_type.column_of, fields), error_column])
    )
    # The single-row generator blocks predicate pushdown. Without it, Spark would push filters
    # into the projection and parse each value again for every condition.
    parsed = (
        df.withColumn("_json", json_text)
        .selectExpr("*", f"{parse_sql} AS _bound")
        .selectExpr("*", f"inline(array(_bound)) AS ({columns})")
        .drop("_json", "_bound")
    )
    return _check_required_fields(parsed, record_type, fields, error_column)


def _check_required_fields(
    df: DataFrame, record_type: RecordType, fields: list[StructField], error_column: str
) -> DataFrame:
    """Flag otherwise valid rows that are missing a required field, and set their fields to null."""
    required = [record_type.column_of(f) for f in fields if not f.nullable]
    if not required:
        return df
    error = coalesce(
        error_column,
        *(when(isnull(quoted(name)), f"missing_{name}") for name in required),
    )
    columns = {
        name: when(isnull(error), col(quoted(name)))
        for name in map(record_type.column_of, fields)
    }
    return df.withColumns({**columns, error_column: error})


def _plain_object_pattern(fields: list[StructField]) -> str:
    """Return the fast-path regex, matching objects that contain only schema fields with simple, well-typed values."""

    def build_key_pattern(f: StructField) -> str:
        return f'"{re.escape(f.name)}"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}'

    entries = (
        f"{build_key_pattern(f)}(?:{_plain_value_pattern(f.dataType)}{'|null' * f.nullable})"
        for f in fields
    )
    return rf"\A{_WHITESPACE_PATTERN}\{{{_comma_separated_pattern('(?:' + '|'.join(entries) + ')')}\}}"


def _plain_value_pattern(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return rf"\[{_comma_separated_pattern(_plain_value_pattern(data_type.elementType))}\]"
    return _PLAIN_VALUE_PATTERNS.get(data_type, "(?!)")


def _comma_separated_pattern(item: str) -> str:
    return f"{_WHITESPACE_PATTERN}(?:{item}{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}{item}{_WHITESPACE_PATTERN})*+)?+"


def _validate_and_bind_sql(record_type: RecordType, fields: list[StructField]) -> str:
    """Return SQL that validates and parses any ``_json`` value into a struct of the fields and ``_problem``."""

    def build_parse_sql(sql_type: str) -> str:
        ddl = ", ".join(
            [*(f"{quoted(f.name)} {sql_type}" for f in fields), "_malformed STRING"]
        )
        return f"from_json(_json, {literal(ddl)}, {_STANDARD_JSON})"

    # Variant parsing rejects objects with duplicate fields, which are valid JSON. String parsing accepts them.
    variant_failed = "_fields._malformed IS NOT NULL"
    string_fields = build_parse_sql("STRING")
    checks = [
        (
            f"_fields IS NULL OR {variant_failed} AND {string_fields}._malformed IS NOT NULL",
            "not_object",
        )
    ]
    if record_type.closed:
        names = ", ".join(literal(f.name) for f in fields)
        checks.append(
            (
                f"size(array_except(json_object_keys(_json), array({names}))) > 0",
                "unknown_field",
            )
        )
    for f in fields:
        field_text = f"{string_fields}.{quoted(f.name)}"
        is_unparsable = f"{variant_failed} AND left({field_text}, 1) IN ('[', '{{') AND try_parse_json({field_text}) IS NULL"
        checks.append((is_unparsable, f"bad_{record_type.column_of(f)}"))
    checks.append((variant_failed, "not_object"))
    values = []
    for f in fields:
        variant = f"_fields.{quoted(f.name)}"
        column = record_type.column_of(f)
        is_missing = f"({variant} IS NULL OR is_variant_null({variant}))"
        if not f.nullable:
            checks.append((is_missing, f"missing_{column}"))
        checks.append(
            (
                f"NOT ({is_missing} OR {_type_check_sql(variant, f.dataType)})",
                f"bad_{column}",
            )
        )
        values.append(
            f"IF(_problem IS NULL, {_typed_value_sql(variant, f)}, NULL) AS {quoted(f.name)}"
        )

    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(reason)}" for condition, reason in checks
    )
    result = _let_sql(
        "_problem",
        f"CASE {when_clauses} END",
        f"struct({', '.join(values)}, _problem AS _problem)",
    )
    return _let_sql("_fields", build_parse_sql("VARIANT"), result)


def _let_sql(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _type_check_sql(variant: str, data_type: DataType) -> str:
    """Return SQL that checks whether a variant is a non-null value of the given type."""
    variant_type = f"schema_of_variant({variant})"
    in_range = f"try_cast({variant} AS {data_type.simpleString()}) IS NOT NULL"
    if isinstance(data_type, ArrayType):
        element_check = _type_check_sql("_element", data_type.elementType)
        return f"(forall(try_cast({variant} AS ARRAY<VARIANT>), _element -> {element_check}) IS TRUE)"
    if isinstance(data_type, StringType):
        return f"(substring_index({variant_type}, '<', 1) NOT IN ('VOID', 'ARRAY', 'OBJECT'))"
    if isinstance(data_type, BooleanType):
        return f"({variant_type} = 'BOOLEAN')"
    if isinstance(data_type, IntegralType):
        return f"({variant_type} = 'BIGINT' AND {in_range})"
    if isinstance(data_type, FractionalType):
        return f"(substring_index({variant_type}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE') AND {in_range})"
    raise TypeError(f"JSON fields cannot be declared as {data_type.simpleString()}")


def _typed_value_sql(variant: str, schema_field: StructField) -> str:
    """Return SQL that casts a variant to the field's type, assuming it passed the type check."""
    ddl = schema_field.dataType.simpleString()
    if "string" in ddl:
        # Numbers in string fields keep their original formatting: 1.50 stays "1.50". Parsers reformat
        # numbers, so read strings from a copy of the JSON in which numbers are quoted.
        name = quoted(schema_field.name)
        quoted_json = (
            f"""regexp_replace(_json, {literal(_NEXT_NUMBER_PATTERN)}, '$1"$2"')"""
        )
        variant = f"from_json({quoted_json}, {literal(f'{name} VARIANT')}).{name}"
    return f"try_cast({variant} AS {ddl})"
