"""Readers for a data folder with one ``<table>.parquet`` file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrail import schemas
from registrail.session import configure, get_shuffle_partitions
from registrail.sources.files import Location

TABLE_SCHEMAS = {
    "stage_files": schemas.UPLOADS,
    "raw_documents": schemas.RAW,
    "raw_changes": schemas.combine_schemas(schemas.CHANGE, schemas.RAW),
    "businesses": schemas.CURATED,
    "business_changes": schemas.combine_schemas(schemas.CHANGE, schemas.CURATED),
    "analysis_businesses": schemas.CURATED,
    "task_runs": schemas.TASK_RUNS,
    "table_columns": schemas.TABLE_COLUMNS,
    "agent_sessions": schemas.SESSIONS,
    "query_log": schemas.QUERY_LOG,
    "questions": schemas.QUESTIONS,
    "model_replies": schemas.REPLIES,
}
BATCH_BYTES_PER_TASK = 256 * 2**20


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table within a data folder."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return (
        configure(spark)
        .read.schema(TABLE_SCHEMAS[table])
        .parquet(get_table_path(data_dir, table))
    )


def stream(
    spark: SparkSession, data_dir: str, table: str, **options: str | int
) -> DataFrame:
    """Read a table as a stream with its declared schema.

    ``options`` are passed to the file source. If none are given, micro-batches are sized by the
    number of shuffle partitions, so progress through a backlog is checkpointed incrementally.
    """
    options = options or {
        "maxBytesPerTrigger": BATCH_BYTES_PER_TASK * get_shuffle_partitions(spark)
    }
    path = get_table_path(data_dir, table)
    if not Location(spark, path).is_folder():
        # The file source requires a folder or a glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        configure(spark)
        .readStream.schema(TABLE_SCHEMAS[table])
        .options(**options)
        .parquet(path)
    )
