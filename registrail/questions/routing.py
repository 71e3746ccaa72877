"""Route questions to country tables and describe table schemas for prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    isnull,
    sort_array,
    struct,
    when,
)

from registrail.functions.statements import (
    country_code,
    is_country_table,
    table_name_if_valid,
)
from registrail.functions.text import format_template
from registrail.schemas import TURN_KEY

SCHEMA_LINE = "{name} ({type})"


def describe_tables(catalog: DataFrame) -> DataFrame:
    """Return each table's ``column_count`` and ``schema_text`` (one line per column)."""
    line = format_template(SCHEMA_LINE, name=col("column_name"), type=col("data_type"))
    lines = sort_array(collect_list(struct("ordinal", line.alias("line"))))["line"]
    return catalog.groupBy("table_name").agg(
        count("*").cast("int").alias("column_count"),
        array_join(lines, "\n").alias("schema_text"),
    )


def route(questions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per question with its ``country_code``, ``table_name`` and ``schema_text``.

    ``outcome`` is invalid_code, unknown_table or routed.
    """
    table_name = table_name_if_valid(country_code("country_input"))
    unique_questions = questions.dropDuplicates(TURN_KEY).select(
        *TURN_KEY,
        "question",
        country_code("country_input").alias("country_code"),
        table_name.alias("table_name"),
    )
    # Two-letter country codes allow at most 676 tables, so this is always safe to broadcast.
    schemas = describe_tables(catalog.filter(is_country_table(col("table_name"))))
    outcome = (
        when(isnull("table_name"), "invalid_code")
        .when(isnull("schema_text"), "unknown_table")
        .otherwise("routed")
    )
    return unique_questions.join(broadcast(schemas), "table_name", "left").select(
        *unique_questions.columns, "schema_text", outcome.alias("outcome")
    )


def filter_routed(questions: DataFrame) -> DataFrame:
    """Filter the output of ``route`` to questions that matched a table."""
    return questions.filter(col("outcome") == "routed").drop("outcome")
