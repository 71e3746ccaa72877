"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from registrail.sources.files import (
    Location,
    read_folders,
    unique_path,
    write_with_metrics,
)

_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="registrail-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, registered for cleanup if a scope is active."""
    path = unique_path(f"{get_shared_folder(spark).rstrip('/')}/registrail")
    scratch_paths = _scope.get()
    if scratch_paths is not None:
        scratch_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch folders on exit, so long-running jobs don't accumulate them."""
    scratch_paths: list[str] = []
    token = _scope.set(scratch_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for path in scratch_paths:
            Location(spark, path).remove()


def materialize(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so it is computed only once.

    This truncates the lineage and gives the planner an accurate size for broadcast decisions.
    """
    path = new_folder(df.sparkSession)
    df.write.parquet(path, compression=codec)
    return read_folders(df.sparkSession, [path], df.schema)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with aggregate metrics computed during the write."""
    path = new_folder(df.sparkSession)
    metric_values = write_with_metrics(df, path, metrics)
    return read_folders(df.sparkSession, [path], df.schema), metric_values


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(df, count=count("*"))
    return materialized_df, metrics["count"]
