"""Fallback JSON parsing on source text, for the few values that Spark's parser rejects or alters.

Spark's parser fails on strings of 20 million characters, keys of 50,000, numbers of 1,000 digits
and 1,000 levels of nesting. It also rounds some numbers and sorts object keys. These expressions
have no such limits, but are far slower, so they are evaluated only where needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    expr,
    format_string,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    transform,
    translate,
    when,
)

# The RFC 8259 grammar, except for bracket matching. None of these patterns backtrack.
SPACE = r"[ \t\r\n]*+"
STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
KEY = f"{STRING}{SPACE}:{SPACE}"
OPENINGS = rf"(?:\[{SPACE}(?!\])|\{{{SPACE}{KEY})*+"
ITEM = rf"{OPENINGS}(?>{STRING}|{NUMBER}|true|false|null|\[{SPACE}\]|\{{{SPACE}\}})[\]}} \t\r\n]*+"
ITEMS = rf"\A{SPACE}{ITEM}(?:,{SPACE}(?:{KEY})?+{ITEM})*+\z"
TOKEN = rf"{STRING}|[\[\]{{}},:]|[\w.+-]++"
# A chunk of string content that is short enough for Spark's parser and never splits an escape.
STRING_CHUNK = r"(?:[^\\]|\\u[dD][89abAB]..\\u....|\\u....|\\.){1,1000000}+"


def is_valid(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON value."""
    delimiters = regexp_replace(text, rf'{STRING}|[^\[\]{{}},:"]++', "")
    # A comma before a key must be in an object, and any other comma in an array. Rewrite each as
    # closing and reopening its container, so that only bracket matching remains to be checked.
    delimiters = replace(replace(delimiters, lit(",:"), lit("}{")), lit(","), lit("]["))

    def update_stack(stack: Column, delimiter: Column) -> Column:
        pushed = concat(translate(delimiter, "[{", "]}"), stack)
        popped = when(stack.startswith(delimiter), substr(stack, lit(2)))
        return (
            when(delimiter == ":", stack)
            .when(delimiter.isin("[", "{"), pushed)
            .otherwise(popped)
        )

    unclosed = aggregate(
        regexp_extract_all(delimiters, lit("."), 0), lit(""), update_stack
    )
    return when(text.rlike(ITEMS), unclosed.eqNullSafe("")).otherwise(False)


def extract_json_at_path(text: Column, path_keys: Column) -> Column:
    """Return the value at a key path in valid JSON, verbatim except for whitespace, or null."""
    tokens = regexp_extract_all(text, lit(TOKEN), 0)
    return array_join(aggregate(path_keys, tokens, _get_member_tokens), "")


def decode_json_string(json_string: Column) -> Column:
    """Unquote and unescape a JSON string literal."""
    content = substr(json_string, lit(2), length(json_string) - 2)
    decoded_chunks = transform(
        regexp_extract_all(content, lit(STRING_CHUNK), 0),
        lambda chunk: from_json(format_string('["%s"]', chunk), "array<string>")[0],
    )
    return when(json_string.contains("\\"), array_join(decoded_chunks, "")).otherwise(
        content
    )


def _get_member_tokens(tokens: Column, name: Column) -> Column:
    """Return the value tokens for an object key, using the last occurrence of a duplicate key."""

    def scan_token(state: Column, token: Column) -> Column:
        count, depth, start, end = (
            state[field] for field in ("count", "depth", "first", "end")
        )
        starts_value = (
            (depth == 1)
            & (token == ":")
            & (decode_json_string(get(tokens, count - 1)) == name)
        )
        ends_value = (depth == 1) & token.isin(",", "}") & (end < start)
        depth_delta = token.isin("[", "{").cast("int") - token.isin("]", "}").cast(
            "int"
        )
        return struct(
            (count + 1).alias("count"),
            (depth + depth_delta).alias("depth"),
            when(starts_value, count + 2).otherwise(start).alias("first"),
            when(ends_value, count + 1).otherwise(end).alias("end"),
        )

    def slice_value(state: Column) -> Column:
        return when(
            state.first > 0, F.slice(tokens, state.first, state.end - state.first)
        )

    initial_state = expr("named_struct('count', 0, 'depth', 0, 'first', 0, 'end', 0)")
    return aggregate(tokens, initial_state, scan_token, slice_value)
