"""Strict parsing of a string as a single JSON document with a given schema.

``from_json`` alone is too permissive: it accepts an object where an array is expected, ignores
trailing content, and coerces nested values to strings. The input is therefore wrapped in a JSON
envelope, which exposes the first two cases, and is checked separately for the third.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    exists,
    from_json,
    get,
    json_object_keys,
    lit,
    md5,
    regexp_replace,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tagloom.functions.evaluation import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_BLANK_PATTERN = r"\A[ \t\r\n]*+\z"
_NON_SCALAR_PATTERN = r"\A(?:[\[{]|(?:true|false)\z)"

# Spark reformats fractions and exponents (1.50 becomes 1.5). Quoting preserves the original text.
_MAYBE_FLOAT_PATTERN = r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE][-+.eE0-9]++)\s*+[,\]}]"
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)(?!\s*+:)"
)


def parse_document(body: Column, schema: DataType) -> Column:
    """Parse the body, returning null unless it is exactly one JSON value matching the schema.

    The schema's leaf types are strings. Null fields, null array elements, missing fields and
    unknown fields are allowed. Numbers are read as their original text.
    """
    quoted = when(
        body.rlike(_MAYBE_FLOAT_PATTERN),
        regexp_replace(body, _NEXT_NUMBER_PATTERN, '$1"$2"'),
    )

    def validate(envelope: Column) -> Column:
        document = get(envelope["values"], 0)
        # A leaf like "[live]" may be a valid string. Reparse with variant types only in that case.
        maybe_nested = _any_leaf_matches(
            document, schema, lambda leaf: leaf.rlike(_NON_SCALAR_PATTERN)
        )
        confirmed_nested = _any_leaf_matches(
            _parse_with_envelope(body, _with_variant_leaves(schema))["values"],
            ArrayType(schema),
            lambda leaf: to_json(leaf).rlike(_NON_SCALAR_PATTERN),
        )
        has_nested_leaf = when(maybe_nested, confirmed_nested).eqNullSafe(True)
        return when(
            _is_envelope_intact(envelope)
            & _has_no_injected_keys(body)
            & ~has_nested_leaf,
            document,
        )

    return let(_parse_with_envelope(quoted.otherwise(body), schema), validate)


def get_parse_failure_reason(body: Column) -> Column:
    """Return why ``parse_document`` rejected a body: blank, malformed, error or wrong_shape."""
    return (
        when(body.isNull() | body.rlike(_BLANK_PATTERN), "blank")
        .when(
            ~(
                let(_parse_with_envelope(body, StringType()), _is_envelope_intact)
                & _has_no_injected_keys(body)
            ),
            "malformed",
        )
        .when(has_error_field(body), "error")
        .otherwise("wrong_shape")
    )


def has_error_field(body: Column) -> Column:
    """Check whether a well-formed body is an object with a non-null ``error`` field."""
    return from_json(body, "error string")["error"].isNotNull()


def _parse_with_envelope(body: Column, schema: DataType) -> Column:
    envelope_schema = (
        f"values array<{schema.simpleString()}>, sealed boolean, damage string"
    )
    wrapped = concat(lit('{"values":['), body, lit(',null],"sealed":true}'))
    return from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)


def _is_envelope_intact(envelope: Column) -> Column:
    """Check that the body parsed as one value of the schema without corrupting the envelope."""
    has_single_value = array_size(envelope["values"]) == 2
    return (
        envelope["damage"].isNull() & envelope["sealed"] & has_single_value
    ).eqNullSafe(True)


def _has_no_injected_keys(body: Column) -> Column:
    """Check that the body injects no keys into an enclosing object.

    The sentinel key is the body's own hash, so the body cannot forge it.
    """
    sentinel_key = md5(body)
    keys = json_object_keys(
        concat(lit('{"":['), body, lit('],"'), sentinel_key, lit('":0}'))
    )
    return keys.eqNullSafe(array(lit(""), sentinel_key))


def _any_leaf_matches(
    value: Column, schema: DataType, predicate: Callable[[Column], Column]
) -> Column:
    if isinstance(schema, StructType):
        return reduce(
            operator.or_,
            (_any_leaf_matches(value[f.name], f.dataType, predicate) for f in schema),
        )
    if isinstance(schema, ArrayType):
        return exists(
            value,
            lambda element: _any_leaf_matches(element, schema.elementType, predicate),
        )
    return predicate(value)


def _with_variant_leaves(schema: DataType) -> DataType:
    if isinstance(schema, StructType):
        return StructType(
            [StructField(f.name, _with_variant_leaves(f.dataType)) for f in schema]
        )
    if isinstance(schema, ArrayType):
        return ArrayType(_with_variant_leaves(schema.elementType))
    return VariantType()
