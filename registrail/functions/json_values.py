"""Column expressions for parsing JSON text and extracting typed values.

``try_parse_json`` stops after the first value and ignores trailing content. To detect this, the
text is wrapped in an array that ends with a *sentinel*, and is accepted only if the sentinel is
parsed as the second element. The sentinel contains the text's hash, so the input cannot forge it.

When a long text exceeds the parser's limits, or parsing would reformat a value, the value is
extracted from the source text instead.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    create_map,
    get,
    isnotnull,
    left,
    lit,
    map_from_entries,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    schema_of_variant,
    size,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from registrail.functions import json_source
from registrail.schemas import BIGINT, BOOLEAN, DATE, TEXT, TIME, Field

# Accepted formats. Spark's own casts are more lenient, e.g. they accept "2020" as a date.
NUMBER_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})?\z"
DATE_FRAGMENT = r"(?!0000)\d{4}-\d\d-\d\d"
DATE_PATTERN = rf"\A{DATE_FRAGMENT}\z"
TIMESTAMP_PATTERN = (
    rf"\A({DATE_FRAGMENT}[T ]\d\d:\d\d(:\d\d(\.\d+)?)?)(Z|[+-]\d\d(:?\d\d)?)?\z"
)
TRUE_PATTERN = r"(?i)\A(true|t|yes|y|1)\z"
FALSE_PATTERN = r"(?i)\A(false|f|no|n|0)\z"
ZERO_PATTERN = r"\A-?[0.]+([eE]|\z)"

# Text up to this size cannot exceed any of the parser's limits.
SAFE_PARSE_BYTES = 1000
# Matches the colon before a value that a variant may reformat: an array, an object, or a number
# other than an integer of up to 38 digits.
REFORMATTED_VALUE_PATTERN = r":(?=\s*+(?:[\[{]|-0|-?\d++(?:[.eE]|(?<=\d{39}))))"

# JSON type name by a value's first character. All other values are numbers.
KIND_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
# JSON type name for each variant type.
VALUE_KINDS = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def is_single_json_value(text: Column) -> Column:
    """Return whether the text is exactly one JSON value, ignoring whitespace."""
    sentinel = try_variant_get(_try_parse_strict(text), "$[1]._seal", "bigint")
    return sentinel.eqNullSafe(xxhash64(text)) | _is_long_and_valid(text)


def parse_value(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON value.

    Valid JSON that exceeds the parser's limits fails the job, so it is not mistaken for invalid JSON.
    """

    def unwrap(parsed: Column) -> Column:
        has_sentinel = try_variant_get(parsed, "$[1]._seal", "bigint") == xxhash64(text)
        message = concat(lit("No variant can hold the document "), left(text, lit(80)))
        value = when(has_sentinel, variant_get(parsed, "$[0]", "variant"))
        return value.when(_is_long_and_valid(text), raise_error(message))

    return _named(_try_parse_strict(text), unwrap)


def parse_fields(text: Column, fields: Sequence[Field]) -> Column:
    """Parse a document into the struct read by ``field_text`` and ``field_value``; null on failure.

    ``parsed`` holds all fields, extracted with a single cast, which is cheaper than one lookup per
    path. ``written`` holds the few fields that must be extracted from the source text.
    """
    schema = ArrayType(_build_fields_schema(fields).add("_seal", BIGINT))
    paths = split(lit("\n".join(field.path for field in fields)), "\n")
    leaf_pattern = "|".join(
        dict.fromkeys(re.escape(field.steps[-1]) for field in fields)
    )
    # Captures the key of each value that may be reformatted, or "" if escapes or spacing obscure it.
    reformatted_key_pattern = rf'{REFORMATTED_VALUE_PATTERN}(?<="({leaf_pattern})"\s?:|\\u\w{{4,40}}"\s?:|\s\s:)'

    def extract_source_entry(path: Column) -> Column:
        steps = split(substr(path, lit(3)), r"\.")
        return struct(
            path, _named(json_source.extract_json_at_path(text, steps), _json_and_text)
        )

    def with_source_fields(parsed: Column) -> Column:
        def build_document(keys: Column) -> Column:
            def needs_source_text(path: Column) -> Column:
                return arrays_overlap(
                    keys, array(lit(""), substring_index(path, ".", -1))
                )

            entries = transform(
                F.filter(array_distinct(paths), needs_source_text), extract_source_entry
            )
            source_fields = when(size(keys) > 0, map_from_entries(entries))
            document = struct(parsed.alias("parsed"), source_fields.alias("written"))
            return when(isnotnull(keys), document)

        keys = when(
            isnotnull(parsed), regexp_extract_all(text, lit(reformatted_key_pattern))
        )
        return _named(
            keys.when(_is_long_and_valid(text), array(lit(""))), build_document
        )

    def unwrap(parsed: Column) -> Column:
        return when(get(parsed, 1)["_seal"] == xxhash64(text), get(parsed, 0))

    return _named(
        _named(_try_parse_strict(text).try_cast(schema), unwrap), with_source_fields
    )


@cache
def field_text(document: str, field: Field) -> Column:
    """Return a field of the ``document`` column as a string, or null if it is missing or null.

    Strings are returned unchanged. Other values return their source JSON with whitespace removed.
    """
    return coalesce(
        _get_source_field(document, field)["text"],
        _get_parsed_field(document, field).cast("string"),
    )


@cache
def field_value(document: str, field: Field) -> Column:
    """Cast a field to its declared type; null if it is missing, null or not in an accepted format."""
    text = field_text(document, field)
    if field.type == TEXT:
        return text
    if field.type == BIGINT:
        # Cast through decimal to round half away from zero; a direct cast would truncate.
        return when(
            text.rlike(NUMBER_PATTERN),
            text.try_cast("decimal(38,0)").try_cast("bigint"),
        )
    if field.type == DATE:
        return when(text.rlike(DATE_PATTERN), text.try_cast("date"))
    if field.type == TIME:
        return regexp_extract(text, TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    if field.type == BOOLEAN:
        # JSON strings are quoted, so the raw JSON distinguishes numbers from numeric strings.
        json = coalesce(
            _get_source_field(document, field)["json"],
            to_json(_get_parsed_field(document, field)),
        )
        return (
            when(text.rlike(TRUE_PATTERN), True)
            .when(text.rlike(FALSE_PATTERN), False)
            .when(json.rlike(r"\A[-\d]"), ~text.rlike(ZERO_PATTERN))
        )
    raise TypeError(
        f"Field {field.name} has the unsupported type {field.type.simpleString()}"
    )


def value_kind(value: Column) -> Column:
    """Return the JSON type of a variant: object, array, string, number, boolean or null."""
    type_name = regexp_extract(schema_of_variant(value), r"\A\w+", 0)
    return _map_literal(VALUE_KINDS)[type_name]


def record_kind(record: Column) -> Column:
    """Return the JSON type of a raw record of any size. Assumes no leading whitespace."""
    return coalesce(
        _map_literal(KIND_BY_FIRST_CHAR)[left(record, lit(1))], lit("number")
    )


def _map_literal(mapping: dict[str, str]) -> Column:
    return create_map(*[lit(item) for pair in mapping.items() for item in pair])


def _named(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _is_long_and_valid(text: Column) -> Column:
    return when(
        octet_length(text) > SAFE_PARSE_BYTES, json_source.is_valid(text)
    ).otherwise(False)


def _json_and_text(json: Column) -> Column:
    text = when(json.startswith('"'), json_source.decode_json_string(json)).when(
        json != "null", json
    )
    return struct(json.alias("json"), text.alias("text"))


def _try_parse_strict(text: Column) -> Column:
    wrapped = concat(lit("["), text, lit(',{"_seal":'), xxhash64(text), lit("}]"))
    return try_parse_json(wrapped)


def _build_fields_schema(fields: Sequence[Field]) -> StructType:
    """Build a nested struct schema with a leaf at each field's path."""
    root = StructType()
    for field in fields:
        *parents, leaf = field.steps
        node: DataType = root
        for name in parents:
            if name not in node.names:
                node.add(name, StructType())
            node = node[name].dataType
        if leaf not in node.names:
            node.add(leaf, VariantType() if field.type == BOOLEAN else TEXT)
    return root


def _get_parsed_field(document: str, field: Field) -> Column:
    return col(".".join(f"`{name}`" for name in (document, "parsed", *field.steps)))


def _get_source_field(document: str, field: Field) -> Column:
    return col(document)["written"][field.path]
