"""Batch operations on stored answers (query result sets) with arbitrary schemas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    conv,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from registrail.operators.keyed import evaluate_once, join_lookup, stack
from registrail.operators.ordered import scan, running_sum
from registrail.questions.execution import STATEMENT_KEY, StatementRunner
from registrail.schemas import BIGINT, BOOLEAN, DATE, TEXT, TIME, columns
from registrail.sources.files import empty
from registrail.sources.scratch import materialize

CELL = columns(
    integer_value=BIGINT,
    fraction_value=DoubleType(),
    boolean_value=BOOLEAN,
    date_value=DATE,
    timestamp_value=TIME,
    text_value=TEXT,
)
# Order matters: a value is stored in the first cell field that matches its type.
CELL_FIELD_TYPES = {
    "integer_value": IntegralType,
    "fraction_value": FractionalType,
    "boolean_value": BooleanType,
    "date_value": DateType,
    "timestamp_value": (TimestampNTZType, TimestampType),
    "text_value": DataType,
}
# Row hashes are summed in chunks of this many hex digits to avoid overflow.
DIGITS_PER_SUM = 13


def read_typed_cells(runner: StatementRunner, results: DataFrame) -> DataFrame:
    """Read the stored answers for the given ``results`` and return one row per cell.

    Each row has the answer_id, 1-based row_position and column_position, the statement's
    column_name and data_type, and the ``CELL`` fields. Only the field matching the type is set.
    """
    rows_df = _read_converted_rows(runner, results, _to_cell, CELL)
    numbered_df = scan(
        rows_df, ["answer_id"], ["place"], row_position=running_sum(lit(1))
    )
    schemas_df = results.select("answer_id", "column_names", "column_types").distinct()
    cells_df = join_lookup(numbered_df, schemas_df, ["answer_id"]).select(
        "answer_id",
        "row_position",
        posexplode(arrays_zip("column_names", "column_types", "values")),
    )
    return cells_df.select(
        "answer_id",
        "row_position",
        (col("pos") + 1).alias("column_position"),
        col("col.column_names").alias("column_name"),
        col("col.column_types").alias("data_type"),
        "col.values.*",
    )


def single_values(runner: StatementRunner, results: DataFrame) -> DataFrame:
    """Return answer_id and ``single_value``, as text, for scalar integer, date or string answers.

    Statements containing any LIMIT are excluded, since their results may be truncated.
    """
    scalar_results = results.filter(
        "row_count = 1 AND column_count = 1 AND NOT any_limit"
    )
    exact_values = [col(name).cast(TEXT) for name in ("integer_value", "date_value")]
    string_value = when(col("data_type").startswith("STRING"), col("text_value"))
    return read_typed_cells(runner, scalar_results).select(
        "answer_id", coalesce(*exact_values, string_value).alias("single_value")
    )


def compare_statements(runner: StatementRunner, pairs: DataFrame) -> DataFrame:
    """Run each row's ``known_sql`` and ``model_sql`` on its ``table_name`` and compare the results.

    Adds known_rows, model_rows and a ``verdict``: no_baseline if the known statement fails, else
    model_failed if the model's fails, else same or different. Answers match if they have the same
    column count and the same multiset of rows, ignoring row order and column names.

    Each distinct answer is read once and reduced to a checksum with map-side aggregation, so its
    rows are never shuffled, however many pairs reference it.
    """
    sides = ("known", "model")
    statements = stack(
        pairs.select("table_name", f"{s}_sql").toDF(*STATEMENT_KEY) for s in sides
    )
    results = runner.run(statements.distinct()).filter(col("outcome") == "ok")
    answers_df = materialize(
        results.join(_compute_checksums(runner, results), "answer_id", "left").select(
            *STATEMENT_KEY,
            "row_count",
            struct("column_count", "digest").alias("content"),
        )
    )
    joined_df = pairs
    for side in sides:
        side_df = answers_df.toDF("table_name", f"{side}_sql", f"{side}_rows", side)
        joined_df = joined_df.join(side_df, ["table_name", f"{side}_sql"], "left")
    verdict = (
        when(isnull("known_rows"), "no_baseline")
        .when(isnull("model_rows"), "model_failed")
        .when(col("known") == col("model"), "same")
        .otherwise("different")
    )
    return joined_df.select(
        *pairs.columns, "known_rows", "model_rows", verdict.alias("verdict")
    )


def _compute_checksums(runner: StatementRunner, results: DataFrame) -> DataFrame:
    """Sum SHA-256 row hashes into an order-independent checksum for each non-empty answer."""
    rows_df = _read_converted_rows(runner, results, _to_canonical_text, TEXT)
    hashed_df = evaluate_once(rows_df, sha256=sha2(to_json("values"), 256))
    chunks = [
        substring("sha256", i + 1, DIGITS_PER_SUM) for i in range(0, 64, DIGITS_PER_SUM)
    ]
    sums = [F.sum(conv(chunk, 16, 10).cast("decimal(28,0)")) for chunk in chunks]
    return hashed_df.groupBy("answer_id").agg(array(*sums).alias("digest"))


def _read_converted_rows(
    runner: StatementRunner,
    results: DataFrame,
    convert: Callable[[Column, DataType], Column],
    kind: DataType,
) -> DataFrame:
    """Read answer rows as answer_id, place and ``values``, converting values to type ``kind``."""
    schema = columns(answer_id=TEXT, place=BIGINT, values=ArrayType(kind))
    dfs = [empty(runner.spark, schema)]
    for rows_df in runner.answers_by_types(results):
        answer_schema = rows_df.drop("answer_id", "place").schema
        values = array(
            *[convert(col(field.name), field.dataType) for field in answer_schema]
        )
        dfs.append(rows_df.withColumn("values", values).select(*schema.names))
    return stack(dfs)


def _to_cell(value: Column, kind: DataType) -> Column:
    target_field = next(
        name for name, types in CELL_FIELD_TYPES.items() if isinstance(kind, types)
    )
    field_values = (
        (value if field.name == target_field else lit(None), field) for field in CELL
    )
    return struct(
        *[expr.cast(field.dataType).alias(field.name) for expr, field in field_values]
    )


def _to_canonical_text(value: Column, kind: DataType) -> Column:
    """Serialize a value to a type-prefixed string for comparison. Numeric types share a prefix."""
    type_name = kind.simpleString()
    text = value.cast(TEXT)
    if isinstance(kind, NumericType):
        type_name = "number"
        text = _format_number(value, kind)
    elif isinstance(kind, StringType):
        type_name = "string"
    elif isinstance(kind, BinaryType):
        text = F.hex(value)
    elif not isinstance(kind, AtomicType):
        # JSON delimits nested strings, and the cast preserves microseconds in nested timestamps.
        text = concat(to_json(value), text)
    return concat(lit(f"{type_name}:"), text)


def _format_number(value: Column, kind: NumericType) -> Column:
    """Format a number as a double, or with all its digits if a double would lose precision."""
    as_double = value.cast("double")
    double_text = when(as_double == 0, "0").otherwise(as_double.cast(TEXT))
    if isinstance(kind, (FloatType, DoubleType)):
        return double_text
    decimal_type = kind if isinstance(kind, DecimalType) else DecimalType(20, 0)
    exact_text = value.cast(TEXT)
    if decimal_type.scale:
        exact_text = regexp_replace(exact_text, r"\.?0*\z", "")
    return when(as_double.try_cast(decimal_type) == value, double_text).otherwise(
        exact_text
    )
