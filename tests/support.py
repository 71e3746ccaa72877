"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from registrail.sources.datasets import TABLE_SCHEMAS, get_table_path, stream


def create_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Create an Arrow table from row dicts, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema.toNullable())


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every table to ``data_dir`` as Parquet. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            get_table_path(data_dir, name),
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table)).to_pylist()


def document(number: str | None, **fields) -> str:
    """Return a synthetic business record as JSON."""
    defaults = {
        "registration_number": number,
        "id": 1,
        "name": "Acme",
        "status": "active",
    }
    return json.dumps({**defaults, **fields})


class StagedFiles:
    """A local staging directory whose files are written atomically with a given mtime."""

    def __init__(self, stage_dir: Path):
        self.path = str(stage_dir)
        stage_dir.mkdir()

    def put(self, name: str, text: str, modified_at: datetime) -> None:
        temp_path = Path(f"{self.path}.draft")
        target_path = Path(self.path, name)
        temp_path.write_bytes(text.encode())
        os.utime(temp_path, (modified_at.replace(tzinfo=UTC).timestamp(),) * 2)
        target_path.parent.mkdir(parents=True, exist_ok=True)
        temp_path.replace(target_path)


class TableStreamSource:
    """A file-based streaming source that receives a table's rows in batches."""

    def __init__(self, spark: SparkSession, data_dir: Path, table: str):
        self.spark = spark
        self.folder = str(data_dir)
        self.table = table
        Path(get_table_path(data_dir, table)).mkdir(parents=True)

    def deliver(self, rows: list[dict]) -> None:
        temp_path = Path(self.folder, f"{uuid.uuid4().hex}.parquet")
        pq.write_table(create_arrow_table(rows, TABLE_SCHEMAS[self.table]), temp_path)
        temp_path.rename(Path(get_table_path(self.folder, self.table), temp_path.name))

    def stream(self) -> DataFrame:
        return stream(self.spark, self.folder, self.table)


def pieces(rows: list, num_batches: int) -> list[list]:
    """Split the rows into consecutive batches of roughly equal size."""
    return [
        rows[i * len(rows) // num_batches : (i + 1) * len(rows) // num_batches]
        for i in range(num_batches)
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name, schema in TABLE_SCHEMAS.items():
        connection.execute(
            f"CREATE VIEW {name} AS SELECT {', '.join(schema.names)} "
            f"FROM '{get_table_path(data_dir, name)}'"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return pa.table(connection.sql(sql))


def to_multiset(
    rows: DataFrame | pa.Table | Iterable[dict], cols: Iterable[str] | None = None
) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to nine significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return Counter(
        tuple(_normalize_value(row[col]) for col in cols or row) for row in rows
    )


def assert_same_rows(
    actual_df: DataFrame, expected: pa.Table | DataFrame | list[dict]
) -> None:
    """Assert that rows match as multisets. For Arrow tables, also check column names and types."""
    table = actual_df.toArrow()
    if isinstance(expected, pa.Table):
        assert _get_column_types(table) == _get_column_types(expected)
    actual_rows = to_multiset(table, table.column_names)
    expected_rows = to_multiset(expected, table.column_names)
    unexpected = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert not unexpected and not missing, (
        f"{len(unexpected)} rows too many, such as {sorted(unexpected, key=repr)[:2]}; "
        f"{len(missing)} too few, such as {sorted(missing, key=repr)[:2]}"
    )


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``check(name)`` to a thread pool for each selected test in a class.

    Small queries are dominated by single-threaded planning, so running several concurrently
    takes about as long as running one.
    """
    tests = [test for test in request.session.items if test.parent is request.node]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(check, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: str(field.type).removeprefix("large_") for field in table.schema
    }


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, list):
        return tuple(_normalize_value(item) for item in value)
    if isinstance(value, dict):
        return tuple(_normalize_value(item) for item in value.values())
    return value
