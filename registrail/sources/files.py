"""I/O helpers for small files and Parquet folders on any file system Spark supports."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Compresses documents and their many versions far better than the default codec.
HIGH_COMPRESSION_CODEC = "zstd"


class Location:
    """A path accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def in_full(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._handle)

    def size_bytes(self) -> int:
        return self._system.getContentSummary(self._handle).getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file written outside its folder."""
        folder = posixpath.dirname(self.path)
        temp_file = Location(self.spark, unique_path(f"{folder}-drafts"))
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self._system.mkdirs(self._handle.getParent())
        if self.exists() or not self._system.rename(temp_file._handle, self._handle):
            raise FileExistsError(f"Another writer has already created {self.path}")

    def remove(self) -> None:
        self._system.delete(self._handle, True)


class Part(NamedTuple):
    """The result of a write: its output folder (omitted if there are no rows) and row count."""

    folders: list[str]
    rows: int


class BucketSpec(NamedTuple):
    """The bucket count and keys for hash bucketing, which lets joins avoid a shuffle."""

    count: int
    keys: Sequence[str]


def unique_path(parent: str) -> str:
    """Generate a unique path under ``parent``."""
    return f"{parent.rstrip('/')}/{uuid.uuid4().hex}"


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*nulls).limit(0)


def from_rows(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, so it is written as one file."""
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return (
        spark.createDataFrame(arrow_table, schema).coalesce(1)
        if rows
        else empty(spark, schema)
    )


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet folders with the given schema. Columns missing from a file are null."""
    return (
        spark.read.schema(schema).parquet(*folders) if folders else empty(spark, schema)
    )


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, buckets: BucketSpec
) -> DataFrame:
    """Read a folder written with ``buckets``, exposing its bucketing to the query planner."""
    bucket_columns = ", ".join(f"`{key}`" for key in buckets.keys)
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({bucket_columns}) INTO {buckets.count} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(name)


def write_with_metrics(
    df: DataFrame,
    path: str,
    metrics: dict[str, Column],
    partition_by: Sequence[str] = (),
    buckets: BucketSpec | None = None,
) -> dict[str, Any]:
    """Write a new Parquet folder and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    if buckets is None:
        writer = df.observe(observation, *metric_exprs).write
        writer.parquet(
            path,
            partitionBy=list(partition_by) or None,
            compression=HIGH_COMPRESSION_CODEC,
        )
    else:
        # Rebalance so that each task writes few buckets and skewed buckets are split across tasks.
        writer = (
            df.hint("rebalance", *buckets.keys)
            .observe(observation, *metric_exprs)
            .write
        )
        writer = writer.bucketBy(buckets.count, *buckets.keys)
        with _temporary_table_name(df.sparkSession) as name:
            writer.saveAsTable(
                name, "parquet", path=path, compression=HIGH_COMPRESSION_CODEC
            )
    return observation.get


def write_part(df: DataFrame, path: str) -> Part:
    """Write a new Parquet folder and count its rows."""
    row_count = write_with_metrics(df, path, {"rows": F.count("*")})["rows"]
    return Part([path] if row_count else [], row_count)


def write_partitioned(
    df: DataFrame, path: str, partition_col: str, values: Sequence[str]
) -> dict[str, Part]:
    """Write partitioned data in a single pass and return a ``Part`` for each of ``values``."""
    counts = write_with_metrics(
        df,
        path,
        {v: count_if(col(partition_col) == v) for v in values},
        [partition_col],
    )
    return {
        v: Part([f"{path}/{partition_col}={v}"] if counts[v] else [], counts[v])
        for v in values
    }


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, keeping its files.

    Spark only supports bucketing through catalog tables.
    """
    name = f"spark_catalog.default.registrail_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
