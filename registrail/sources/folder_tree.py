"""Distributed listing and reading of folder trees with many small files.

Spark's file sources hold every file's status in one process, which does not scale to a stage with
one file per business. They also skip empty files and names that start with an underscore or a
dot. Here the listing is a regular DataFrame, and executors access the files through Arrow.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from contextlib import suppress
from itertools import batched

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, isnotnull, lit, substr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from registrail.operators.keyed import stack
from registrail.schemas import BIGINT, BOOLEAN, TEXT, TIME, columns, combine_schemas
from registrail.session import get_shuffle_partitions
from registrail.sources.files import Location
from registrail.sources.scratch import materialize_with_metrics

Batches = Iterator[pa.RecordBatch]

ENTRIES = columns(path=TEXT, is_folder=BOOLEAN, size_bytes=BIGINT, last_modified=TIME)
CONTENTS = columns(path=TEXT, last_modified=TIME, content=BinaryType())
# Approximate sizes of the Arrow batches that tasks emit when listing and reading files.
ENTRY_BATCH_ROWS = 10_000
CONTENT_BATCH_BYTES = 16 * 2**20


def resolve_file_system(
    spark: SparkSession, path: str
) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system that tasks use to access a path, and the path within it."""
    uri = Location(spark, path).in_full().removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3a://", "s3://", uri))


class FolderTree:
    """The files under a root folder, identified by their relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = Location(spark, path).in_full()
        self._system, self._root = resolve_file_system(spark, path)
        self.is_mounted = isinstance(self._system, arrow_fs.LocalFileSystem)

    def files(self, subfolders: Sequence[str] | None = None) -> DataFrame:
        """List ``path``, ``size_bytes`` and ``last_modified`` for all files or given subfolders."""
        files = self._walk(subfolders)
        if self.is_mounted:
            files = self._look(self._spread(files.select("path")), inside=False)
        return files.select(self._relative(), "size_bytes", "last_modified").dropna()

    def contents(self, subfolders: Sequence[str] | None = None) -> DataFrame:
        """Read all files, or only those in ``subfolders``, as ``CONTENTS`` rows.

        On a mount, the modification time comes from the open file, which avoids a second pass.
        """
        if not self.is_mounted:
            return self.with_content(self.files(subfolders).drop("size_bytes"))
        paths = self._spread(self._walk(subfolders).select("path"))
        return paths.mapInArrow(_read_mounted, CONTENTS).withColumn(
            "path", self._relative()
        )

    def _relative(self) -> Column:
        return substr("path", lit(len(self._root) + 2)).alias("path")

    def _walk(self, subfolders: Sequence[str] | None) -> DataFrame:
        """Return file ``ENTRIES`` breadth-first, listing each level's folders in parallel."""
        if self._system.get_file_info(self._root).type != arrow_fs.FileType.Directory:
            raise FileNotFoundError(f"{self.path} is not a folder")
        roots = (
            [self._root]
            if subfolders is None
            else [f"{self._root}/{s}" for s in subfolders]
        )
        folders = self.spark.range(1).select(explode(lit(roots)).alias("path"))
        files_by_level, num_pending = [], len(roots)
        while num_pending:
            entries, metrics = materialize_with_metrics(
                self._look(self._spread(folders, num_pending), inside=True),
                folders=count_if("is_folder"),
            )
            files_by_level.append(entries.where(~col("is_folder")))
            folders = entries.where("is_folder").select("path")
            num_pending = metrics["folders"]
        return stack(files_by_level)

    def with_content(self, files: DataFrame) -> DataFrame:
        """Add the bytes of each ``path`` as ``content``, skipping files that no longer exist."""
        fs, root = self._system, self._root

        def read_file(path: str) -> bytes | None:
            try:
                with fs.open_input_file(f"{root}/{path}") as source:
                    return source.read()
            except FileNotFoundError:
                return None

        def read_partition(batches: Batches) -> Batches:
            for batch in batches:
                buffer, buffer_bytes = [], 0
                for num_processed, path in enumerate(
                    batch["path"].to_pylist(), start=1
                ):
                    buffer.append(read_file(path))
                    buffer_bytes += len(buffer[-1] or b"")
                    if buffer_bytes >= CONTENT_BATCH_BYTES or num_processed == len(
                        batch
                    ):
                        batch_slice = batch.slice(
                            num_processed - len(buffer), len(buffer)
                        )
                        yield batch_slice.append_column(
                            "content", pa.array(buffer, pa.binary())
                        )
                        buffer, buffer_bytes = [], 0

        schema = combine_schemas(files.schema, columns(content=BinaryType()))
        return (
            self._spread(files)
            .mapInArrow(read_partition, schema)
            .where(isnotnull("content"))
        )

    def _look(self, paths: DataFrame, inside: bool) -> DataFrame:
        """Return ``ENTRIES`` for each path's children if ``inside``, otherwise for the path itself.

        Object store listings include sizes and modification times. On a mount these cost a stat
        call per file, so the listing only streams names and the calls are distributed afterwards.
        """
        fs = self._system
        names_only = self.is_mounted
        arrow_schema = to_arrow_schema(ENTRIES)

        def list_entries(path: str) -> Iterator[tuple]:
            if inside and names_only:
                children = os.scandir(path) if os.path.isdir(path) else ()
                files_and_dirs = (
                    entry for entry in children if entry.is_file() or entry.is_dir()
                )
                return (
                    (entry.path, entry.is_dir(), None, None) for entry in files_and_dirs
                )
            selector = (
                arrow_fs.FileSelector(path, allow_not_found=True) if inside else [path]
            )
            return (
                (e.path, not e.is_file, e.size, e.mtime)
                for e in fs.get_file_info(selector)
            )

        def list_partition_entries(batches: Batches) -> Batches:
            input_paths = (
                path for batch in batches for path in batch["path"].to_pylist()
            )
            for rows in batched(
                (row for path in input_paths for row in list_entries(path)),
                ENTRY_BATCH_ROWS,
            ):
                yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

        return paths.mapInArrow(list_partition_entries, ENTRIES)

    def _spread(self, paths: DataFrame, count: int | None = None) -> DataFrame:
        """Repartition paths explicitly, since Spark would use too few tasks for such small rows."""
        num_partitions = get_shuffle_partitions(self.spark)
        return paths.repartition(min(num_partitions, count or num_partitions), "path")


def _read_mounted(batches: Batches) -> Batches:
    """Read paths on a mount as ``CONTENTS`` rows, skipping files that no longer exist."""
    arrow_schema = to_arrow_schema(CONTENTS)
    for batch in batches:
        buffer, buffer_bytes = [], 0
        for num_processed, path in enumerate(batch["path"].to_pylist(), start=1):
            with suppress(FileNotFoundError), open(path, "rb", buffering=0) as source:
                buffer.append(
                    (path, os.fstat(source.fileno()).st_mtime_ns // 1000, source.read())
                )
                buffer_bytes += len(buffer[-1][-1])
            if buffer and (
                buffer_bytes >= CONTENT_BATCH_BYTES or num_processed == len(batch)
            ):
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffer_bytes = [], 0
