"""The staging area for exported JSON files, stored as ``<country>/<file_name>``.

Two implementations share one interface. ``listing`` is cheap and reads no content, so a job
can filter it to the files it needs before requesting their ``contents``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    make_valid_utf8,
    max_by,
    octet_length,
    size,
    split,
    struct,
)

from registrail.functions.times import timestamp_ntz_literal
from registrail.operators.keyed import latest_per_key
from registrail.operators.records import with_first_record
from registrail.schemas import FILE_KEY, UPLOAD_ORDER
from registrail.session import configure
from registrail.sources.folder_tree import FolderTree


class Stage(Protocol):
    """The interface that load jobs use to read staged files."""

    def listing(self) -> DataFrame:
        """Return one row per file: country, file_name, last_modified, size_bytes and ``handle``."""

    def contents(self, selected_files: DataFrame | None = None) -> DataFrame:
        """Return country, file_name, last_modified and file_text for all or selected files."""

    def first_records(self, selected_files: DataFrame, since: datetime) -> DataFrame:
        """Return each selected file with its first record as ``raw_data`` in place of the text.

        Files without a record are dropped. The caller guarantees that no selected file was
        modified before ``since``, so implementations can skip older data.
        """

    def only(self, country: str) -> Stage:
        """Return the stage filtered to one country."""


def open_stage(spark: SparkSession, stage: Stage | str) -> Stage:
    """Open a path as a ``StageFolder``, or return an existing stage unchanged."""
    return StageFolder(spark, stage) if isinstance(stage, str) else stage


class UploadLog:
    """A stage backed by a table of uploads. Each upload replaces the file's previous version."""

    def __init__(self, uploads: DataFrame):
        self.uploads = uploads

    def listing(self) -> DataFrame:
        upload_metadata = self.uploads.select(
            *FILE_KEY,
            *UPLOAD_ORDER,
            "last_modified",
            octet_length("file_text").cast("bigint").alias("size_bytes"),
        )
        # Aggregate each column separately so file_text is pruned unless size_bytes is selected.
        sort_key = struct(*UPLOAD_ORDER)
        return upload_metadata.groupBy(*FILE_KEY).agg(
            max_by("last_modified", sort_key).alias("last_modified"),
            max_by("size_bytes", sort_key).alias("size_bytes"),
            max_by("upload_id", sort_key).alias("handle"),
        )

    def contents(self, selected_files: DataFrame | None = None) -> DataFrame:
        uploads = (
            self.uploads if selected_files is None else self._listed(selected_files)
        )
        latest_uploads = latest_per_key(uploads, FILE_KEY, UPLOAD_ORDER)
        return latest_uploads.select(*FILE_KEY, "last_modified", "file_text")

    def first_records(self, selected_files: DataFrame, since: datetime) -> DataFrame:
        recent_uploads = self._listed(selected_files).filter(
            col("last_modified") >= timestamp_ntz_literal(since)
        )
        # Uploads can be redelivered. Deduplicate after extraction to avoid shuffling the full text.
        deduplicated_df = with_first_record(recent_uploads).dropDuplicates(
            ["upload_id"]
        )
        return deduplicated_df.select(*FILE_KEY, "last_modified", "raw_data")

    def only(self, country: str) -> UploadLog:
        return UploadLog(self.uploads.filter(col("country") == country))

    def _listed(self, selected_files: DataFrame) -> DataFrame:
        upload_ids = selected_files.select(col("handle").alias("upload_id"))
        return self.uploads.join(upload_ids, "upload_id", "left_semi")


class StageFolder:
    """A stage backed by a folder tree on a shared mount, HDFS or an object store."""

    def __init__(
        self, spark: SparkSession, path: str, countries: Sequence[str] | None = None
    ):
        self.tree = FolderTree(configure(spark), path)
        self.countries = countries

    def listing(self) -> DataFrame:
        files = _filter_country_files(self.tree.files(self.countries))
        return files.select(
            *FILE_KEY, "last_modified", "size_bytes", col("path").alias("handle")
        )

    def contents(self, selected_files: DataFrame | None = None) -> DataFrame:
        if selected_files is None:
            files = _filter_country_files(self.tree.contents(self.countries))
        else:
            paths = selected_files.select(
                *FILE_KEY, "last_modified", col("handle").alias("path")
            )
            files = self.tree.with_content(paths)
        file_text = make_valid_utf8(col("content").cast("string")).alias("file_text")
        return files.select(*FILE_KEY, "last_modified", file_text)

    def first_records(self, selected_files: DataFrame, since: datetime) -> DataFrame:
        return with_first_record(self.contents(selected_files))

    def only(self, country: str) -> StageFolder:
        return StageFolder(self.tree.spark, self.tree.path, [country])


def _filter_country_files(files: DataFrame) -> DataFrame:
    """Keep files inside a country folder, deriving country and file_name from ``path``."""
    path_parts = split("path", "/", 2)
    key_columns = {"country": get(path_parts, 0), "file_name": get(path_parts, 1)}
    return files.filter(size(path_parts) == 2).withColumns(key_columns)
