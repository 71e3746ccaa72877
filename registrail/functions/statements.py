"""Column expressions for country codes, questions and model-generated SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    nullif,
    regexp_replace,
    regexp_substr,
    replace,
    upper,
    when,
)

from registrail.functions.text import normalize_whitespace, strip

COUNTRY_CODE = "[A-Z]{2}"
TABLE_SUFFIX = "_DATA"


def country_code(raw_code: Column | str) -> Column:
    """Trim and uppercase a user-entered country code."""
    return upper(strip(raw_code))


def country_table_name(country: Column | str) -> Column:
    """Return the name of a country's curated table."""
    return concat(country, lit(TABLE_SUFFIX))


def table_name_if_valid(code: Column) -> Column:
    """Return the table name for a country code, or null unless the code is two letters A-Z."""
    return when(code.rlike(rf"\A{COUNTRY_CODE}\z"), country_table_name(code))


def is_country_table(table_name: Column) -> Column:
    """Return whether a name follows the naming pattern of curated country tables."""
    return table_name.rlike(rf"\A{COUNTRY_CODE}{TABLE_SUFFIX}\z")


def extract_statement(reply: Column | str) -> Column:
    """Extract the SQL statement from a model's reply, or return null if there is none.

    Code fences are removed. The match runs from the first "select" (case-insensitive, even inside
    a word) through the next semicolon or to the end. Quotes and a leading WITH are not handled:
    an incorrectly extracted statement fails to execute and is sent for repair.
    """
    cleaned_reply = strip(replace(replace(reply, lit("```sql")), lit("```")))
    return regexp_substr(cleaned_reply, lit(r"(?is)select.[^;]*;?"))


def normalize_statement(sql_text: Column | str) -> Column:
    """Mask a statement's literals and country code, and normalize its case and whitespace."""
    normalized = regexp_replace(lower(sql_text), r"'[^']*'", "?")
    normalized = regexp_replace(normalized, r"(?<!\w)\d++(?!\w)", "?")
    normalized = regexp_replace(normalized, r"(?<!\w)[a-z]{2}_data(?!\w)", "cc_data")
    return normalize_whitespace(replace(normalized, lit(";")))


def statement_template(sql_text: Column) -> Column:
    """Blank the strings and truncate the integers to one digit in comparisons and LIMIT clauses.

    Unlike a normalized statement, a template is valid if and only if the original is, and reads the
    same tables. To ensure this, other literals and statements with ambiguous quoting are unchanged.
    """
    operator_pattern = r"(?:[=<>]|\bi?like|\blimit\s)\s*"
    literal_pattern = rf"(?i)({operator_pattern}')[^']*(')|('[^']*')|({operator_pattern}\d)\d{{1,8}}(?![\w.])"
    template = regexp_replace(sql_text, literal_pattern, "$1$2$3$4")
    return when(sql_text.rlike(r'[\\"`$]|--|/\*'), sql_text).otherwise(template)


def normalize_error(message: Column | str) -> Column:
    """Replace quoted names and standalone numbers in an error message with placeholders."""
    return normalize_whitespace(
        regexp_replace(message, r"'[^']*'|`[^`]*`|(?<!\w)\d++(?!\w)", "?")
    )


def normalize_question(question: Column | str) -> Column:
    """Lowercase a question and remove question marks and extra whitespace; null if left empty."""
    return nullif(normalize_whitespace(replace(lower(question), lit("?"))), lit(""))
