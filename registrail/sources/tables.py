"""Versioned Parquet tables with atomic commits.

Spark writes every result to a new directory. A small commit file then records the table's data
directories, the version's outputs (change feed, rejected rows) and the progress of the job that
wrote it. These all become visible atomically, a failed job exposes no partial results, and no data
is ever overwritten. Each table supports a single writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit
from pyspark.sql.types import StructType

from registrail.functions.comparison import all_of
from registrail.operators.keyed import (
    broadcast_size,
    hint_build_side,
    can_broadcast,
    stack,
)
from registrail.operators.upsert import OUTCOME, current_rows
from registrail.schemas import TEXT, columns, combine_schemas
from registrail.session import configure, get_shuffle_partitions
from registrail.sources.files import (
    BucketSpec,
    Location,
    Part,
    read_buckets,
    read_folders,
    unique_path,
    write_with_metrics,
)

COUNTED_OUTCOMES = ("inserted", "updated", "deleted")


@dataclass(frozen=True)
class TableContent:
    """A table snapshot in which rows in ``changes`` override ``base`` rows with the same key."""

    base: str | None = None
    # Number of buckets in the base; 0 if it was loaded or registered without bucketing.
    buckets: int = 0
    changes: str | None = None
    # Estimated broadcast size of the changed keys.
    key_bytes: int = 0
    # Bytes rewritten to maintain a single change set since the base was last written.
    copied_bytes: int = 0

    @classmethod
    def of(cls, part: Part) -> TableContent:
        """Create a snapshot containing only the rows written by a load."""
        return cls(*part.folders)


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. ``progress`` carries over to subsequent versions."""

    version: int = 0
    content: TableContent = TableContent()
    outputs: dict[str, list[str]] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)


class StagedRevision(NamedTuple):
    """The location and write metrics of a revision that has not been committed yet."""

    folder: str
    counts: dict[str, int]
    key_bytes: int


class Table:
    """A merge-on-read table with a declared schema and merge keys, which need not be unique.

    Reads anti-join the base against the changed keys, then union the changed rows. This does not
    shuffle the base: either the changed keys fit in a broadcast, or the base is bucketed by key.

    ``schema`` holds the declared columns followed by any added through schema evolution, as of the
    last call to ``latest``. Writers therefore preserve added columns they never declared.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.spark = configure(spark)
        self.path = Location(spark, path).in_full()
        self.schema = self._declared = schema
        self.keys = list(keys)

    def widened(self, extra_schema: StructType) -> Table:
        """Return this table with extra columns, which are null in rows written without them."""
        return Table(
            self.spark,
            self.path,
            combine_schemas(self._declared, extra_schema),
            self.keys,
        )

    def latest(self) -> Commit:
        """Find the latest commit by exponential search. Version 0 is the empty table."""

        def is_missing(version: int) -> bool:
            return not self._commit_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        commit = self.commit(version)
        self.schema = _extend_schema(self._declared, _get_added_columns(commit))
        return commit

    def commit(self, version: int) -> Commit:
        """Load the commit for the given version."""
        if version == 0:
            return Commit()
        metadata = json.loads(self._commit_file(version).read_text())
        return Commit(**{**metadata, "content": TableContent(**metadata["content"])})

    def commits(self, after: int = 0, through: int | None = None) -> Iterator[Commit]:
        """Iterate over the commits in a version range, newest first."""
        end_version = self.latest().version if through is None else through
        return (self.commit(version) for version in range(end_version, after, -1))

    def versions(self) -> DataFrame:
        """Return a stream that emits one ``version`` row per published commit."""
        return self.spark.readStream.schema("version bigint").json(
            f"{self.path}/commits/*.json"
        )

    def read(
        self, content: TableContent | None = None, keys_in: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot or ``content``, optionally filtered to the given keys."""
        content = content or self.latest().content
        base_df, changes_df = self._base(content), self.read_revision(content.changes)
        if keys_in is not None and content != TableContent():
            keys_df = hint_build_side(keys_in.select(*self.keys))
            base_df, changes_df = (
                self._join(df, keys_df, "left_semi") for df in (base_df, changes_df)
            )
        if content.changes is None:
            return base_df
        return stack(
            [
                self._untouched(base_df, changes_df, content.key_bytes),
                current_rows(changes_df),
            ]
        )

    def read_outcomes(self, commit: Commit | None) -> DataFrame:
        """Read the rows as of a commit with their ``outcome``. With no commit, all are unchanged."""
        folders = commit.outputs.get("revision") if commit else None
        if not folders:
            return self.read(commit and commit.content).withColumn(
                "outcome", lit("unchanged")
            )
        revision_df = self.read_revision(*folders)
        unchanged_df = self._untouched(self.read(commit.content), revision_df, None)
        affected_df = current_rows(revision_df.withColumn("outcome", col(OUTCOME)))
        return stack(
            [unchanged_df.withColumn("outcome", lit("unchanged")), affected_df]
        )

    def read_revision(self, folder: str | None) -> DataFrame:
        """Read a stored revision or change set, or return an empty DataFrame if given no folder."""
        revision_schema = combine_schemas(self.schema, columns(**{OUTCOME: TEXT}))
        return read_folders(self.spark, [folder] if folder else [], revision_schema)

    def output(
        self, name: str, schema: StructType, after: int = 0, through: int | None = None
    ) -> DataFrame:
        """Read the output published under ``name`` across a range of versions."""
        folders = [
            f for c in self.commits(after, through) for f in c.outputs.get(name, [])
        ]
        return read_folders(self.spark, folders, schema)

    def new_folder(self) -> str:
        """Return a unique data path, which readers ignore until a commit references it."""
        return unique_path(f"{self.path}/data")

    def write_revision(self, df: DataFrame) -> StagedRevision:
        """Stage a revision, or plain rows to upsert by key, without committing."""
        outcome = col(OUTCOME) if OUTCOME in df.columns else lit("unchanged")
        count_exprs = {
            name: count_if(col(OUTCOME) == name) for name in COUNTED_OUTCOMES
        }
        metric_exprs = {**count_exprs, "key_bytes": broadcast_size(self.keys)}
        folder, metrics = self._write(df.withColumn(OUTCOME, outcome), metric_exprs)
        return StagedRevision(
            folder, {n: metrics[n] for n in count_exprs}, metrics["key_bytes"]
        )

    def revised(self, content: TableContent, revision: StagedRevision) -> TableContent:
        """Apply a staged revision to ``content`` and return the resulting snapshot.

        The revision is merged into the change set. The table is compacted into a new base instead
        when the cumulative merge cost exceeds that of a rewrite, or when the base needs bucketing
        because the changed keys are too large to broadcast. The first inserts into an empty table
        become its base without a rewrite.
        """
        is_insert_only = (
            revision.counts.get("updated") == revision.counts.get("deleted") == 0
        )
        if content == TableContent() and is_insert_only and revision.counts["inserted"]:
            return TableContent(revision.folder)
        if content.changes is None:
            content = replace(
                content, changes=revision.folder, key_bytes=revision.key_bytes
            )
        else:
            old_df = self.read_revision(content.changes)
            new_df = self.read_revision(revision.folder)
            copied_bytes = content.copied_bytes + self._size_of(content.changes)
            if copied_bytes > self._size_of(content.base):
                unchanged_df = self._untouched(
                    self.read(content), new_df, revision.key_bytes
                )
                return self._write_base(stack([unchanged_df, current_rows(new_df)]))
            combined_df = stack(
                [self._untouched(old_df, new_df, revision.key_bytes), new_df]
            )
            merged = self.write_revision(combined_df.filter(col(OUTCOME) != "replaced"))
            content = replace(
                content,
                changes=merged.folder,
                key_bytes=merged.key_bytes,
                copied_bytes=copied_bytes,
            )
        if content.buckets or can_broadcast(content.key_bytes):
            return content
        return self._write_base(self.read(content))

    def publish(
        self,
        parent: Commit,
        content: TableContent,
        outputs: Mapping[str, list[str]] | None = None,
        counts: Mapping[str, int] | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> Commit:
        """Commit the version after ``parent``. Fails if another writer committed it first."""
        commit = Commit(
            parent.version + 1,
            content,
            dict(outputs or {}),
            dict(counts or {}),
            {**parent.progress, **(progress or {})},
        )
        self._commit_file(commit.version).publish_text(json.dumps(asdict(commit)))
        return commit

    def replace(self, df: DataFrame) -> Commit:
        """Create the table, or replace all its rows."""
        return self.publish(self.latest(), self._write_base(df))

    def add_columns(
        self,
        parent: Commit,
        extra_schema: StructType,
        df: DataFrame,
        progress: Mapping[str, Any] | None = None,
    ) -> Commit:
        """Replace all rows with ``df`` and expose the ``extra_schema`` columns to every reader."""
        added_schema = _extend_schema(_get_added_columns(parent), extra_schema)
        evolved_table = Table(
            self.spark,
            self.path,
            _extend_schema(self._declared, added_schema),
            self.keys,
        )
        progress = {**(progress or {}), "added_columns": added_schema.jsonValue()}
        commit = self.publish(parent, evolved_table._write_base(df), progress=progress)
        self.schema = evolved_table.schema
        return commit

    def adopt(self, path: str) -> Commit:
        """Register existing Parquet data as the table's content without copying or modifying it."""
        return self.publish(self.latest(), TableContent(path))

    def revise(
        self, df: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> Commit:
        """Upsert and commit the given rows or revision, replacing stored rows with the same keys."""
        parent = self.latest()
        revision = self.write_revision(df)
        content = self.revised(parent.content, revision)
        outputs = {"revision": [revision.folder]}
        return self.publish(parent, content, outputs, revision.counts, progress)

    def _base(self, content: TableContent) -> DataFrame:
        if content.buckets:
            bucket_spec = BucketSpec(content.buckets, self.keys)
            return read_buckets(self.spark, content.base, self.schema, bucket_spec)
        return read_folders(
            self.spark, [content.base] if content.base else [], self.schema
        )

    def _write_base(self, df: DataFrame) -> TableContent:
        bucket_spec = BucketSpec(get_shuffle_partitions(self.spark), self.keys)
        folder, _ = self._write(df.drop(OUTCOME), {"rows": count("*")}, bucket_spec)
        return TableContent(folder, bucket_spec.count)

    def _write(
        self,
        df: DataFrame,
        metric_exprs: dict[str, Column],
        bucket_spec: BucketSpec | None = None,
    ) -> tuple[str, dict[str, Any]]:
        """Write the schema's columns to a new folder, raising on nulls in non-nullable columns."""
        cast_exprs = [
            f"CAST(`{c.name}` AS {c.dataType.simpleString()})" for c in self.schema
        ]
        typed_df = df.selectExpr(*cast_exprs, *{OUTCOME}.intersection(df.columns))
        required_cols = [column.name for column in self.schema if not column.nullable]
        null_counts = {f"null_{name}": count_if(isnull(name)) for name in required_cols}
        folder = self.new_folder()
        metrics = write_with_metrics(
            typed_df, folder, metric_exprs | null_counts, buckets=bucket_spec
        )
        for name in required_cols:
            if metrics[f"null_{name}"]:
                raise ValueError(
                    f"{name} is required, but null in {metrics[f'null_{name}']} rows"
                )
        return folder, metrics

    def _untouched(
        self, df: DataFrame, revision_df: DataFrame, key_bytes: int | None
    ) -> DataFrame:
        return self._join(
            df, hint_build_side(revision_df.select(*self.keys), key_bytes), "left_anti"
        )

    def _join(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        """Join with null-safe equality on nullable keys only, as bucketing needs plain equality."""
        conditions = (
            expr(
                f"`{name}` {'<=>' if self.schema[name].nullable else '='} `_other_{name}`"
            )
            for name in self.keys
        )
        return df.join(
            keys.toDF(*[f"_other_{name}" for name in self.keys]),
            all_of(conditions),
            how,
        )

    def _size_of(self, folder: str | None) -> int:
        return Location(self.spark, folder).size_bytes() if folder else 0

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/commits/{version:010d}.json")


def _get_added_columns(commit: Commit) -> StructType:
    return StructType.fromJson(commit.progress.get("added_columns", {"fields": []}))


def _extend_schema(schema: StructType, extra_schema: StructType) -> StructType:
    """Merge two schemas. Shared columns keep their position and take the ``extra_schema`` type."""
    return StructType(
        list(
            {
                column.name.lower(): column for column in (*schema, *extra_schema)
            }.values()
        )
    )


def with_defaults(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Column]
) -> DataFrame:
    """Conform ``df`` to ``schema``, filling missing columns from ``defaults`` or with null."""
    unknown_cols = [
        name for name in (*df.columns, *defaults) if name not in schema.names
    ]
    if unknown_cols:
        raise ValueError(f"The table has no column {', '.join(unknown_cols)}")
    column_exprs = {**defaults, **{name: col(name) for name in df.columns}}
    return df.select(
        *[
            column_exprs.get(c.name, lit(None)).cast(c.dataType).alias(c.name)
            for c in schema
        ]
    )
