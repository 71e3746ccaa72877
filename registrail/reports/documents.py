"""Content profiling and load lag reports for documents in the raw table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    count,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    schema_of_variant,
    sha2,
    size,
    struct,
    to_date,
)
from pyspark.sql.types import DataType

from registrail.functions.json_values import field_text, field_value, parse_value
from registrail.functions.times import seconds_between
from registrail.operators.documents import (
    DOCUMENT_COLUMN,
    flatten,
    extract_json_paths,
    with_document,
)
from registrail.schemas import FIELDS, FILE_KEY, Field


def parse_typed_documents(raw: DataFrame) -> DataFrame:
    """Parse each document into typed columns and report whether a load would accept it."""
    return flatten(raw).select(
        *FILE_KEY,
        "load_timestamp",
        *[field.name for field in FIELDS],
        size("unreadable").alias("unreadable_count"),
        "verdict",
    )


def find_unparseable_values(raw: DataFrame) -> DataFrame:
    """Return each unparseable value with its column and source document."""
    return flatten(raw).select(*FILE_KEY, "registration_number", inline("unreadable"))


def extract_field_texts(raw: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Extract the given fields from each document as text, before casting."""
    text_columns = [
        field_text(DOCUMENT_COLUMN, field).alias(field.name) for field in fields
    ]
    return with_document(raw, fields).select(*FILE_KEY, *text_columns)


def profile_conversions(raw: DataFrame, data_type: DataType) -> DataFrame:
    """Return the source text (``written``) and parsed ``value`` for fields of ``data_type``."""
    fields = [field for field in FIELDS if field.type == data_type]
    conversions = [
        struct(
            lit(field.name).alias("column_name"),
            field_text(DOCUMENT_COLUMN, field).alias("written"),
            field_value(DOCUMENT_COLUMN, field).alias("value"),
        )
        for field in fields
    ]
    return (
        with_document(raw, fields)
        .select(*FILE_KEY, inline(array(*conversions)))
        .filter(isnotnull("written"))
    )


def profile_json_paths(raw: DataFrame) -> DataFrame:
    """Report each JSON path's value types, their load times, and whether it maps to a column.

    Documents are grouped by schema first, so only one document per schema is traversed.
    """
    schema = schema_of_variant(parse_value(col("raw_data")))
    by_schema = raw.groupBy(sha2(schema, 256)).agg(
        any_value("raw_data").alias("example"),
        count("*").alias("documents"),
        F.min("load_timestamp").alias("first_loaded"),
        F.max("load_timestamp").alias("last_loaded"),
    )
    return (
        by_schema.select("*", inline(extract_json_paths(col("example"))))
        .groupBy("json_path", "value_kind")
        .agg(
            F.sum("documents").alias("documents"),
            F.min("first_loaded").alias("first_loaded"),
            F.max("last_loaded").alias("last_loaded"),
        )
        .withColumn(
            "is_mapped", col("json_path").isin([field.path for field in FIELDS])
        )
    )


def estimate_load_lag_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 lag from file modification to load, per country and day.

    Each estimate is an observed lag with a rank error of at most 0.1%.
    """
    lag = seconds_between(col("s3_last_modified"), col("load_timestamp")).cast("double")
    probabilities = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    quantiles = percentile_approx(lag, list(probabilities.values()), 1000)
    return (
        raw.filter(isnotnull("s3_last_modified"))
        .groupBy("country", to_date("load_timestamp").alias("load_day"))
        .agg(
            count("*").alias("row_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )
