"""Corpus table reader and conventions shared by all document operators.

A document table has at least ``doc_id`` and ``text`` columns. Null text is treated as empty. IDs
may be null or duplicated, and other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from registrail.session import configure
from registrail.sources.datasets import get_table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_SCHEMA = "key struct<doc_id: long, text_hash: long>"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all its columns."""
    return configure(spark).read.parquet(get_table_path(data_dir, table))


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def document_key() -> Column:
    """Build a composite key that tolerates null or duplicate IDs. Duplicate rows share a key."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    )


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the ``key`` and sanitized ``text`` of each document."""
    return docs.select(document_key().alias("key"), sanitize_text().alias("text"))


def wrap_in_row_struct(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all document columns in a ``row`` struct to avoid name collisions with ``extra_cols``."""
    aliased_cols = [column.alias(name) for name, column in extra_cols.items()]
    return docs.select(struct("*").alias("row"), *aliased_cols)
