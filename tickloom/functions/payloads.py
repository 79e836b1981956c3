"""Strict parsing and serialization of JSON objects.

``from_json`` alone is too permissive for a feed: it coerces the number 12 to the symbol
"12" and ignores anything after the first object. Here a payload must be exactly one object, and a
field of the wrong JSON type is treated as missing without affecting other fields. For duplicate
keys, the last value is used.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}

# Matches a line that ``from_json`` may have coerced from an array, object, boolean or number.
_POSSIBLE_COERCION_PATTERN = r"(?m)^(?:[\[{]|(?:true|false|[-+.\deE]++)$)"

# Field name for the wrapper around each payload. It is random so a payload cannot forge the end of the wrapper.
_SENTINEL_FIELD = f"seal{secrets.token_hex(8)}"
# Prefix added to every JSON string, including keys. No other JSON value starts with it.
_STRING_MARKER = "s"
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'


def with_json_fields(
    df: DataFrame,
    json_col: str,
    schema: StructType,
    **converters: Callable[[Column], Column],
) -> DataFrame:
    """Parse the JSON object in ``json_col``, adding a column per schema field and an ``is_object`` flag.

    Fields may be strings, doubles, variants that will be cast to strings, and arrays of structs of
    these. ``converters`` maps field names to functions applied to the parsed values.

    Most payloads need a single typed parse. Only ambiguous ones are reparsed, one nesting level at
    a time and with string markers, which is slower but preserves each value's JSON type.
    """
    text = _decode_utf8(col(json_col))
    parsed = col("_typed")
    strict_parsed = _convert_marked_fields(_unwrap_parsed(col("_marked")), schema)

    values = (
        converters.get(name, lambda value: value)(col(f"_object.{name}")).alias(name)
        for name in schema.names
    )
    return (
        df.withColumn("_typed", _parse_wrapped(text, schema))
        .withColumn("_is_in_doubt", _needs_strict_parse(parsed, schema))
        .withColumn(
            "_marked",
            when(col("_is_in_doubt"), _parse_with_string_markers(text, schema)),
        )
        .withColumn(
            "_object",
            when(col("_is_in_doubt"), strict_parsed).otherwise(_unwrap_parsed(parsed)),
        )
        # The generator blocks predicate pushdown, so downstream filters reuse the parsed fields instead of reparsing.
        .select(
            *df.columns,
            inline(array(struct(*values, isnotnull("_object").alias("is_object")))),
        )
    )


def parse_json_fields(payload: Column, schema: StructType) -> Column:
    """Parse like :func:`with_json_fields`, returning a struct (null for non-objects). Works on array elements."""
    text = _decode_utf8(payload)

    def convert_marked(marked: Column) -> Column:
        return _convert_marked_fields(_unwrap_parsed(marked), schema)

    def reparse_if_needed(parsed: Column) -> Column:
        strict_parsed = _evaluate_once(
            _parse_with_string_markers(text, schema), convert_marked
        )
        return when(_needs_strict_parse(parsed, schema), strict_parsed).otherwise(
            _unwrap_parsed(parsed)
        )

    return _evaluate_once(_parse_wrapped(text, schema), reparse_if_needed)


def to_json_object(**fields: Column) -> Column:
    """Serialize the given fields as a JSON object, omitting nulls."""
    return to_json(
        struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "true"},
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    return get(transform(array(value), func), 0)


def _decode_utf8(payload: Column) -> Column:
    return try_validate_utf8(payload.cast("string"))


def _parse_wrapped(text: Column, schema: StructType) -> Column:
    """Parse ``text`` as an array element followed by a sentinel. Any trailing content displaces the sentinel."""
    wrapped = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['), text, lit(f',{{"{_SENTINEL_FIELD}":true}}]}}')
    )
    array_type = ArrayType(StructType([*schema]).add(_SENTINEL_FIELD, "boolean"))
    return from_json(
        wrapped,
        StructType().add(_SENTINEL_FIELD, array_type).add("rejected", "string"),
        _PARSER_OPTIONS,
    )


def _parse_with_string_markers(text: Column, schema: StructType) -> Column:
    return _parse_wrapped(
        regexp_replace(text, _JSON_STRING, f'"{_STRING_MARKER}$1'),
        _to_marked_string_schema(schema),
    )


def _needs_strict_parse(parsed: Column, schema: StructType) -> Column:
    strings = concat_ws(
        "\n", *_iter_string_columns(get(parsed[_SENTINEL_FIELD], 0), schema)
    )
    return isnotnull(parsed["rejected"]) | strings.rlike(_POSSIBLE_COERCION_PATTERN)


def _unwrap_parsed(parsed: Column) -> Column:
    elements = parsed[_SENTINEL_FIELD]
    is_well_formed = (
        (size(elements) == 2)
        & get(elements, 1)[_SENTINEL_FIELD]
        & isnull(parsed["rejected"])
    )
    return when(is_well_formed, get(elements, 0).dropFields(_SENTINEL_FIELD))


def _iter_string_columns(value: Column, data_type: DataType) -> Iterator[Column]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_string_columns(value[field.name], field.dataType)
    elif isinstance(data_type, ArrayType):
        yield from _iter_string_columns(value, data_type.elementType)
    elif isinstance(data_type, StringType):
        yield value


def _to_marked_string_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(_STRING_MARKER + name, StringType()) for name in schema.names]
    )


def _convert_marked_fields(marked: Column, schema: StructType) -> Column:
    values = (
        _convert_marked_value(
            marked[_STRING_MARKER + field.name], field.dataType
        ).alias(field.name)
        for field in schema
    )
    return when(isnotnull(marked), struct(*values))


def _convert_marked_value(value: Column, data_type: DataType) -> Column:
    """Convert the text of a marked JSON value to ``data_type``. Parts with the wrong JSON type become null."""
    if isinstance(data_type, ArrayType):
        entry_schema = data_type.elementType
        entries = from_json(when(value.startswith("["), value), "array<string>")
        objects = transform(entries, lambda entry: when(entry.startswith("{"), entry))
        structs = transform(
            objects,
            lambda entry: from_json(entry, _to_marked_string_schema(entry_schema)),
        )
        return transform(
            structs, lambda entry: _convert_marked_fields(entry, entry_schema)
        )
    string_value = when(value.startswith(_STRING_MARKER), substr(value, lit(2)))
    if isinstance(data_type, StringType):
        return string_value
    if isinstance(data_type, DoubleType):
        # The parser renders a number that overflows a double as "Infinity", including the quotes.
        return btrim(value, lit('"')).try_cast("double")
    return coalesce(string_value, value).cast(data_type)
