"""Strict JSON parsing with lenient casting: malformed JSON yields no fields, and an invalid value becomes null.

Spark's variant type is deliberately avoided. It decodes strings in the JVM's default charset, which
corrupts accented names on executors whose locale is not UTF-8.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

# Patterns for JSON string and number tokens, as defined in RFC 8259.
JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
}
_INTEGER_PATTERN = r"^-?[0-9]+\z"
_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def parse_json(text: Column | str, schema: str, known_valid: bool = False) -> Column:
    """Parse the fields in ``schema`` from a JSON string, ignoring the rest.

    The result is null for invalid JSON; ``known_valid`` skips that validation. In valid JSON, a type
    mismatch nulls only the affected field, numbers may be quoted, and a string field accepts any
    value as its JSON text.
    """
    data_type = DataType.fromDDL(schema)

    def cast_if_valid(parsed: Column) -> Column:
        # Spark returns partial results for both syntax errors and type mismatches, so records
        # flagged as corrupt are parsed again to distinguish the two.
        is_valid_in_object = parsed["whole"] & (
            parsed["trouble"].isNull() | _is_valid_in_object(text)
        )
        value = _cast_to_type(parsed["value"], data_type)
        return (
            value
            if known_valid
            else F.when(is_valid_in_object & _is_valid_in_array(text), value)
        )

    wrapper_schema = f"value {_numeric_types_to_string(data_type).simpleString()}, whole boolean, trouble string"
    return let(_parse_wrapped_json(text, wrapper_schema), cast_if_valid)


def is_valid_json(text: Column | str) -> Column:
    """Return whether a string is exactly one JSON value of any type.

    Wrapping it in an object would accept a trailing ``,"key":1``, and wrapping it in an array a
    trailing ``,1``. Only a single value is valid in both.
    """
    return _is_valid_in_object(text) & _is_valid_in_array(text)


def merge_json_objects(*objects: Column) -> Column:
    """Merge the fields of ``objects`` into one JSON object string, dropping null fields at any depth."""
    null_field_pattern = rf"\s*{JSON_STRING}\s*:\s*null\s*"
    contents = (F.nullif(_strip_braces(text), F.lit("")) for text in objects)

    def drop_null_fields(text: Column) -> Column:
        # Other string literals are captured and restored, so that their contents are not modified.
        cleaned = F.regexp_replace(
            text, f",{null_field_pattern}|{null_field_pattern},?|({JSON_STRING})", "$1"
        )
        return F.when(text.contains("null"), cleaned).otherwise(text)

    return let(
        F.concat(F.lit("{"), F.concat_ws(",", *contents), F.lit("}")), drop_null_fields
    )


def drop_json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Drop the given top-level fields from a valid JSON object string; nested fields of the same name are kept."""
    if not field_names:
        return text
    key_pattern = rf'"(?:{"|".join(map(re.escape, field_names))})"\s*:'
    token_pattern = rf',\s*{JSON_STRING}\s*:|{JSON_STRING}|[^"{{}}\[\],]+|[{{}}\[\],]'

    def make_state(depth: Column, is_dropping: Column, output: Column) -> Column:
        return F.struct(
            depth.alias("depth"), is_dropping.alias("dropping"), output.alias("kept")
        )

    def consume_token(acc: Column, token: Column) -> Column:
        is_dropping = F.when(
            (acc["depth"] == 0) & token.startswith(","),
            token.rlike(rf"^,\s*{key_pattern}"),
        )
        is_dropping = is_dropping.otherwise(acc["dropping"])
        depth = (
            acc["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        return make_state(
            depth,
            is_dropping,
            F.when(is_dropping, acc["kept"]).otherwise(F.concat(acc["kept"], token)),
        )

    tokens = F.regexp_extract_all(
        F.concat(F.lit(","), _strip_braces(text)), F.lit(token_pattern), 0
    )
    output = F.aggregate(
        tokens, make_state(F.lit(0), F.lit(False), F.lit("")), consume_token
    )["kept"]
    return F.when(
        text.rlike(key_pattern),
        F.concat(F.lit("{"), F.substr(output, F.lit(2)), F.lit("}")),
    ).otherwise(text)


def to_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Cast a string to an integer; null for ``'45+2'``, ``'n/a'``, fractions and overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def to_number(text: Column) -> Column:
    """Cast a string to a double; null unless it is a finite number."""
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def prevent_filter_pushdown(value: Column | str) -> Column:
    """Wrap a parsed column in a generator to block pushdown of downstream filters.

    Catalyst pushes filters below projections by inlining the expression, which would parse
    each string several times. It does not push them below a generator.
    """
    return F.explode(F.array(value))


def _strip_braces(text: Column) -> Column:
    return F.regexp_extract(text, r"(?s)^\{\s*(.*)\}\z", 1)


def _is_valid_in_object(text: Column | str) -> Column:
    return _parse_wrapped_json(text, "whole boolean")["whole"].eqNullSafe(True)


def _is_valid_in_array(text: Column | str) -> Column:
    return F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).eqNullSafe(1)


def _parse_wrapped_json(text: Column | str, schema: str) -> Column:
    """Parse a string as the ``value`` of a wrapper object that ends with the sentinel field ``whole``.

    Spark stops after the first JSON value and would otherwise ignore trailing text.
    """
    return F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit(',"whole":true}')),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def _numeric_types_to_string(data_type: DataType) -> DataType:
    """Recursively replace numeric types with ``StringType``."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _numeric_types_to_string(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_numeric_types_to_string(data_type.elementType))
    return StringType() if isinstance(data_type, NumericType) else data_type


def _cast_to_type(value: Column, data_type: DataType) -> Column:
    """Cast a value whose numbers were parsed as strings to ``data_type``."""
    if _numeric_types_to_string(data_type) == data_type:
        return value
    if isinstance(data_type, StructType):
        fields = (
            _cast_to_type(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _cast_to_type(element, data_type.elementType)
        )
    return (
        to_integer(value, data_type)
        if isinstance(data_type, IntegralType)
        else to_number(value)
    )
