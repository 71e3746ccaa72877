"""Split the text of staged files into JSON records.

A file containing exactly one JSON value is one record, regardless of formatting; arrays are not
exploded. Any other file is parsed as JSON Lines: a line containing exactly one JSON value is a
record, blank lines are skipped, and all other lines are malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    isnotnull,
    left,
    length,
    lit,
    posexplode,
    split,
    try_parse_json,
    when,
)

from registrail.functions.json_values import (
    field_text,
    is_single_json_value,
    parse_fields,
)
from registrail.functions.text import strip
from registrail.operators.keyed import evaluate_once
from registrail.schemas import KEY_FIELD


def split_lines(files_df: DataFrame) -> DataFrame:
    """Explode ``file_text`` into one row per line: ``line_number``, ``line_text``, ``line_kind``.

    ``line_kind`` is record, malformed or blank. A file with a single JSON value counts as one line,
    and an empty file as one blank line, so every file produces at least one row.
    """
    passthrough_cols = [name for name in files_df.columns if name != "file_text"]
    text, line = col("file_text"), col("_line")
    line_array = when(col("_whole"), array(text)).otherwise(split(text, "\n"))
    lines_df = evaluate_once(files_df, _whole=is_single_json_value(text)).select(
        *passthrough_cols, "_whole", posexplode(line_array).alias("_index", "_line")
    )
    line_kind = (
        when(col("_whole"), "record")
        .when(strip(line) == "", "blank")
        .when(is_single_json_value(line), "record")
        .otherwise("malformed")
    )
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return evaluate_once(lines_df, line_kind=line_kind).select(
        *passthrough_cols,
        (col("_index") + 1).cast("bigint").alias("line_number"),
        line_without_cr.alias("line_text"),
        "line_kind",
    )


def records(files_df: DataFrame) -> DataFrame:
    """Return one row per record, with its ``line_number`` and its JSON text as ``raw_data``."""
    return (
        split_lines(files_df)
        .filter(col("line_kind") == "record")
        .withColumn("raw_data", strip("line_text"))
        .drop("line_text", "line_kind")
    )


def malformed_lines(files_df: DataFrame) -> DataFrame:
    """Return the malformed lines that a load skips, each with a ``reason``."""
    return (
        split_lines(files_df)
        .filter(col("line_kind") == "malformed")
        .withColumn("reason", malformed_reason(col("line_text")))
        .drop("line_kind")
    )


def malformed_reason(line: Column) -> Column:
    """Classify the parse error for a line that is known to be malformed."""
    return (
        when(try_parse_json(line).isNotNull(), "other text follows a JSON value")
        .when(strip(line).rlike(r'\A[\[{"]'), "JSON value is cut off or broken")
        .otherwise("not JSON")
    )


def extract_first_record(text: Column) -> Column:
    """Return the JSON text of a file's first record, or null. Subsequent lines are not parsed."""
    first_valid_line = aggregate(
        split(text, "\n"),
        lit(None).cast("string"),
        lambda acc, line: coalesce(acc, when(is_single_json_value(line), line)),
    )
    return strip(when(is_single_json_value(text), text).otherwise(first_valid_line))


def with_first_record(files_df: DataFrame) -> DataFrame:
    """Replace ``file_text`` with the first record as ``raw_data``. Drop files with no records."""
    extracted_df = evaluate_once(
        files_df, raw_data=extract_first_record(col("file_text"))
    ).drop("file_text")
    return extracted_df.filter(isnotnull("raw_data"))


def with_first_record_key(files_df: DataFrame) -> DataFrame:
    """Add the key of each file's first record. Single-object files are parsed only once."""
    text = col("file_text")
    first_record = coalesce(
        *[
            parse_fields(part, [KEY_FIELD])
            for part in (text, extract_first_record(text))
        ]
    )
    parsed_df = evaluate_once(files_df, _first=first_record)
    return parsed_df.withColumn(KEY_FIELD.name, field_text("_first", KEY_FIELD)).drop(
        "_first"
    )
