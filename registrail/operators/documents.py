"""Parse JSON documents in a ``raw_data`` column into typed columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    isnotnull,
    isnull,
    lit,
    map_entries,
    regexp_count,
    size,
    struct,
    transform,
    variant_get,
    when,
)

from registrail.functions.json_values import (
    field_text,
    field_value,
    parse_fields,
    parse_value,
    value_kind,
)
from registrail.operators.keyed import evaluate_once
from registrail.schemas import FIELDS, KEY_FIELD, TEXT, PARSE_ERRORS, Field

VERDICTS = ("loadable", "keyless", "unreadable")
DOCUMENT_COLUMN = "_document"


def with_document(documents: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse the given fields from ``raw_data`` into ``DOCUMENT_COLUMN``."""
    return evaluate_once(documents, **{DOCUMENT_COLUMN: _parse_raw_data(tuple(fields))})


def with_key(documents: DataFrame, key: Field = KEY_FIELD) -> DataFrame:
    """Add each document's key as a string, or null if missing. Other fields are not parsed."""
    parsed = with_document(documents, [key])
    return parsed.withColumn(key.name, field_text(DOCUMENT_COLUMN, key)).drop(
        DOCUMENT_COLUMN
    )


def flatten(
    documents: DataFrame, fields: Sequence[Field] = FIELDS, key: Field = KEY_FIELD
) -> DataFrame:
    """Add each document's typed fields without dropping rows or failing on invalid values.

    Also adds two status columns. ``unreadable`` lists (column_name, bad_value) for fields that are
    present but cannot be parsed; those fields are null. ``verdict`` is "keyless" if the key is
    missing, otherwise "unreadable" if any field failed to parse, otherwise "loadable".
    """
    values = {field.name: field_value(DOCUMENT_COLUMN, field) for field in fields}
    typed = evaluate_once(with_document(documents, fields), **values)
    bad_values = {
        field.name: when(isnull(field.name), field_text(DOCUMENT_COLUMN, field))
        for field in fields
        if field.type != TEXT
    }
    has_bad_value = isnotnull(coalesce(*bad_values.values(), lit(None)))
    candidates = array(
        *[struct(lit(name), value) for name, value in bad_values.items()]
    )
    parse_errors = F.filter(
        candidates.cast(PARSE_ERRORS), lambda error: error.bad_value.isNotNull()
    )
    verdict = when(isnull(key.name), "keyless").when(has_bad_value, "unreadable")
    return typed.withColumns(
        {
            "unreadable": when(has_bad_value, parse_errors).otherwise(array()),
            "verdict": verdict.otherwise("loadable"),
        }
    ).drop(DOCUMENT_COLUMN)


def loadable(documents: DataFrame) -> DataFrame:
    """Return the documents that have a key and no parse errors, with their typed fields."""
    return (
        flatten(documents)
        .filter(col("verdict") == "loadable")
        .drop("unreadable", "verdict")
    )


def extract_json_paths(raw_data: Column) -> Column:
    """Extract distinct (json_path, value_kind) pairs at any depth, without traversing arrays.

    The traversal is breadth-first: each step expands one level of objects, and is a no-op once a
    level is empty. The number of opening braces bounds the nesting depth, and so the step count.
    """

    def make_node(path: Column, value: Column) -> Column:
        return struct(
            path.alias("path"), value_kind(value).alias("kind"), value.alias("value")
        )

    def get_children(parent: Column) -> Column:
        entries = map_entries(variant_get(parent.value, "$", "map<string, variant>"))
        return transform(
            entries, lambda e: make_node(concat_ws(".", parent.path, e.key), e.value)
        )

    def expand_level(levels: Column, _: Column) -> Column:
        frontier = element_at(levels, -1)
        objects = F.filter(frontier, lambda parent: parent.kind == "object")
        expanded = concat(levels, array(F.flatten(transform(objects, get_children))))
        return when(size(frontier) > 0, expanded).otherwise(levels)

    def to_path_entry(node: Column) -> Column:
        return struct(node.path.alias("json_path"), node.kind.alias("value_kind"))

    initial_levels = array(array(make_node(lit("$"), parse_value(raw_data))))
    levels = aggregate(
        array_repeat(lit(0), regexp_count(raw_data, lit(r"\{"))),
        initial_levels.cast(
            "array<array<struct<path: string, kind: string, value: variant>>>"
        ),
        expand_level,
    )
    nodes = F.filter(F.flatten(levels), lambda node: node.kind.isNotNull())
    return array_distinct(transform(nodes, to_path_entry))


@cache
def _parse_raw_data(fields: tuple[Field, ...]) -> Column:
    return parse_fields(col("raw_data"), fields)
