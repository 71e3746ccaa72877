"""Model prompts: system and user messages for a question, and a single message for a repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, isnotnull, lit, struct

from registrail.functions.statements import country_table_name
from registrail.functions.text import format_template, null_to_empty, strip
from registrail.operators.keyed import join_lookup
from registrail.questions.routing import describe_tables
from registrail.schemas import TURN_KEY

DEFAULT_LIMIT = 50

QUESTION_PROMPT = """\
Translate the user's question into one Spark SQL SELECT statement.
It may read the table {table_name} and no other. These are its columns; spell their names exactly:

{schema_text}

End the statement with LIMIT {limit}, unless the user gives a limit of their own.
If the question follows up on an earlier result, use the query history below.
Reply with the statement alone, without explanation or markdown.
{history_text}"""

REPAIR_PROMPT = """\
This Spark SQL statement did not run:

{sql_text}

The error was:

{error_message}

Write one corrected SELECT statement that reads the table {table_name} and no other.
These are its columns; spell their names exactly:

{schema_text}

Reply with the statement alone, without explanation or markdown.
"""


def system_message(limit: int = DEFAULT_LIMIT) -> Column:
    """Build the system prompt from a row's ``table_name``, ``schema_text`` and ``history_text``."""
    return format_template(
        QUESTION_PROMPT,
        limit=lit(limit),
        **_columns_by_name("table_name", "schema_text", "history_text"),
    )


def user_message() -> Column:
    """Return a row's trimmed ``question``, or an empty string if it is null."""
    return null_to_empty(strip("question"))


def repair_prompt() -> Column:
    """Build the repair prompt for a row's failed statement, omitting the question and history."""
    return format_template(
        REPAIR_PROMPT,
        **_columns_by_name("sql_text", "error_message", "table_name", "schema_text"),
    )


def build_question_messages(limit: int = DEFAULT_LIMIT) -> Column:
    """Build the ``messages`` that ask the model to translate a row's question into SQL."""
    return _build_chat_messages(system=system_message(limit), user=user_message())


def build_repair_messages() -> Column:
    """Build the ``messages`` that ask the model to repair a row's statement."""
    return _build_chat_messages(system=repair_prompt())


def needs_repair() -> Column:
    """Return whether a log row is a first attempt whose statement failed. Repairs run only once."""
    return (col("attempt") == 1) & ~col("ok") & isnotnull("sql_text")


def build_repair_requests(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a repair request for each failed first attempt in a log, with a ``retried`` flag."""
    failures = (
        log.filter(needs_repair())
        .select(
            *TURN_KEY,
            country_table_name("country").alias("table_name"),
            "sql_text",
            "error_message",
        )
        .distinct()
    )
    retries = log.filter(col("attempt") == 2).select(
        *TURN_KEY, lit(True).alias("retried")
    )
    turns = failures.join(retries.distinct(), TURN_KEY, "left")
    return (
        join_lookup(turns, describe_tables(catalog), ["table_name"], "left")
        .fillna({"schema_text": "", "error_message": "", "retried": False})
        .select(
            *TURN_KEY,
            "table_name",
            "schema_text",
            "sql_text",
            "error_message",
            repair_prompt().alias("repair_prompt"),
            "retried",
        )
    )


def _build_chat_messages(**content_by_role: Column) -> Column:
    messages = [
        struct(lit(role).alias("role"), content.alias("content"))
        for role, content in content_by_role.items()
    ]
    return array(*messages).alias("messages")


def _columns_by_name(*names: str) -> dict[str, Column]:
    return {name: col(name) for name in names}
