"""Persisted table change feeds and consumer offset tracking."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrail.functions.times import MICROSECOND
from registrail.operators.changes import revision_to_changes, assign_change_ids
from registrail.schemas import CHANGE, combine_schemas
from registrail.sources.files import read_folders, write_with_metrics
from registrail.sources.tables import Commit, Table


class ChangeFeed:
    """The change records published by each version of ``table``.

    Within a commit, ``change_id`` increases with the ``order`` columns, which breaks ties between
    post-images for the same business.
    """

    def __init__(self, table: Table, order: Sequence[str]):
        self.table = table
        self.order = list(order)
        self.schema = combine_schemas(CHANGE, table.schema)

    def read(self, after: int = 0, through: int | None = None) -> DataFrame:
        """Read the changes for a range of table versions."""
        return self.table.output("changes", self.schema, after, through)

    def pending(self, consumer: Table) -> tuple[DataFrame | None, dict[str, int]]:
        """Return a consumer's unapplied changes (or None) and the progress to commit with them.

        The offset is stored in the consumer's own commits, so reading does not advance it. It
        advances atomically with the commit that applies the changes.
        """
        after = consumer.latest().progress.get("consumed", 0)
        through = self.table.latest().version
        has_changes = any(
            c.outputs.get("changes") for c in self.table.commits(after, through)
        )
        return self.read(after, through) if has_changes else None, {"consumed": through}

    def write(
        self, parent: Commit, changes: DataFrame
    ) -> tuple[list[str], dict[str, Any]]:
        """Write changes with new IDs, and return the folders and progress for the next commit."""
        last_id = parent.progress.get("last_change_id", 0)
        feed_df = assign_change_ids(changes, self.order, last_id).select(
            *self.schema.names
        )
        folder = self.table.new_folder()
        return _build_append_commit(
            parent,
            folder,
            write_with_metrics(feed_df, folder, _end_offset_aggregates()),
        )

    def write_revision(
        self, parent: Commit, folder: str, run_time: datetime
    ) -> tuple[list[str], dict[str, Any]]:
        """Write a stored revision's changes as one commit, timestamped after all earlier ones."""
        committed_at = run_time
        if "last_committed_at" in parent.progress:
            last_committed_at = datetime.fromisoformat(
                parent.progress["last_committed_at"]
            )
            committed_at = max(run_time, last_committed_at + MICROSECOND)
        return self.write(
            parent, revision_to_changes(self.table.read_revision(folder), committed_at)
        )

    def adopt(self, path: str) -> Commit:
        """Register existing Parquet data as unconsumed changes without copying it."""
        parent = self.table.latest()
        changes = read_folders(self.table.spark, [path], self.schema)
        end_offsets = changes.agg(
            *[expr.alias(name) for name, expr in _end_offset_aggregates().items()]
        ).first()
        folders, progress = _build_append_commit(parent, path, end_offsets.asDict())
        return self.table.publish(
            parent, parent.content, {"changes": folders}, progress=progress
        )


def _build_append_commit(
    parent: Commit, folder: str, end_offsets: dict[str, Any]
) -> tuple[list[str], dict[str, Any]]:
    if end_offsets["last_change_id"] is None:
        return [], {}
    return [folder], {
        name: max(offset, parent.progress.get(name, offset))
        for name, offset in end_offsets.items()
    }


def _end_offset_aggregates() -> dict[str, Column]:
    return {
        "last_change_id": F.max("change_id"),
        "last_committed_at": F.max("committed_at").cast("string"),
    }
