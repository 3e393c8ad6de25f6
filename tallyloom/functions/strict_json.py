"""Strict JSON parsing on top of ``from_json``.

By default Spark accepts single quotes, ``NaN`` and trailing text, does not distinguish the number 7 from
the string "7", and nulls an entire array if one element is invalid. Here the input must be exactly one
JSON value, and a type mismatch nulls only the affected field or element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    concat,
    from_json,
    json_object_keys,
    lit,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tallyloom.frames import ColumnLike, column

_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Prefix added to every string literal before parsing. All leaf values can then be read as text, and the
# prefix still distinguishes strings from numbers, booleans and nested values.
_STRING_MARKER = "~"
_STRING_LITERAL = r'"([^"\\]*+(?:\\.[^"\\]*+)*+")'


def is_json(text: ColumnLike) -> Column:
    """Return true if the text is exactly one well-formed JSON value, otherwise false.

    The text is parsed as the first element of an array, followed by its hash as a sentinel.
    The parser reaches the sentinel and the end of the array only if the text is a single complete value.
    """
    json_col = column(text)
    sentinel = xxhash64(json_col).cast("string")
    wrapped = concat(lit("["), json_col, lit(',"'), sentinel, lit('"]'))
    elements = from_json(wrapped, "array<string>", _STRICT_OPTIONS)
    return F.slice(elements, 2, 2).eqNullSafe(array(sentinel))


def is_json_object(text: ColumnLike) -> Column:
    """Return true if the text is exactly one well-formed JSON object, otherwise false."""
    return column(text).rlike(r"\A\s*\{") & is_json(text)


def has_key(text: ColumnLike, key: str) -> Column:
    """Return true if the text is a well-formed JSON object with the given top-level key, otherwise false."""
    contains_key = array_contains(json_object_keys(column(text)), key)
    return contains_key.eqNullSafe(True) & is_json(text)


def parse_json(text: ColumnLike, schema: str) -> Column:
    """Parse a JSON object or array using a DDL schema of strings, numbers, arrays and structs.

    Returns null if the text is malformed or its top-level type does not match the schema. Keys must match
    exactly, and duplicate keys resolve to the last value.
    """
    data_type = DataType.fromDDL(schema)
    start_pattern = r"\A\s*\{" if isinstance(data_type, StructType) else r"\A\s*\["
    marked_json = regexp_replace(column(text), _STRING_LITERAL, f'"{_STRING_MARKER}$1')
    return when(
        column(text).rlike(start_pattern) & is_json(text),
        _parse_marked_json(marked_json, data_type),
    )


def _parse_marked_json(marked_json: Column, data_type: DataType) -> Column:
    raw = from_json(marked_json, _raw_type(data_type), _STRICT_OPTIONS)
    # Bind the parsed value in a lambda so the JSON is not reparsed for every field.
    return transform(array(raw), lambda parsed: _cast_to_type(parsed, data_type))[0]


def _raw_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        fields = [
            StructField(_STRING_MARKER + f.name, _raw_type(f.dataType))
            for f in data_type
        ]
        return StructType(fields)
    return ArrayType(StringType()) if isinstance(data_type, ArrayType) else StringType()


def _cast_to_type(raw: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = (
            _cast_to_type(raw[_STRING_MARKER + f.name], f.dataType).alias(f.name)
            for f in data_type
        )
        return when(raw.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            raw, lambda element: _cast_element(element, data_type.elementType)
        )
    if isinstance(data_type, StringType):
        return when(raw.startswith(_STRING_MARKER), substr(raw, lit(2)))
    return raw.try_cast(data_type)


def _cast_element(element: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StructType, ArrayType)):
        open_bracket = "{" if isinstance(data_type, StructType) else "["
        return when(
            element.startswith(open_bracket), _parse_marked_json(element, data_type)
        )
    return _cast_to_type(element, data_type)
