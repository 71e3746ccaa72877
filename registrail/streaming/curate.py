"""Streaming job for the second hop: merge raw changes into the curated table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from registrail.elt.loads import validate_documents
from registrail.elt.merges import DEFAULT_TRACKING, ChangeTrackingConfig
from registrail.elt.warehouse import Warehouse
from registrail.operators.changes import is_insert, is_retraction, drop_retracted
from registrail.operators.documents import flatten
from registrail.operators.keyed import latest_per_key
from registrail.operators.ordered import previous_non_null, scan
from registrail.operators.upsert import incoming, upsert
from registrail.schemas import (
    BUSINESS_KEY,
    CHANGE,
    CURATED,
    RAW_TO_CURATED,
    TEXT,
    TIME,
    columns,
    combine_schemas,
)
from registrail.sources.scratch import materialize
from registrail.sources.tables import Commit
from registrail.streaming.replay import Journal
from registrail.streaming.sink import Position


class CurateHop:
    """Maintains the curated table as if each raw commit were merged separately at its commit time.

    A micro-batch may span many commits but is applied as a single merge. Documents with the same
    business key in one commit are deduplicated, keeping the latest by ``commit_order``.
    """

    task_name = RAW_TO_CURATED

    def __init__(
        self,
        warehouse: Warehouse,
        tracking: ChangeTrackingConfig = DEFAULT_TRACKING,
        commit_order: Sequence[str] = ("change_id",),
        usual_lateness: timedelta = timedelta(days=2),
    ):
        self.warehouse = warehouse
        self.table = warehouse.curated
        self.tracking = tracking
        self.commit_order = list(commit_order)
        business_schema = StructType(
            [CURATED[name] for name in (*BUSINESS_KEY, *tracking.columns)]
        )
        event_schema = combine_schemas(
            CHANGE, business_schema, columns(file_name=TEXT, s3_last_modified=TIME)
        )
        self.journal = Journal(
            self.table, event_schema, "committed_at", self.revision, usual_lateness
        )

    def apply(self, changes_df: DataFrame, position: Position) -> Commit:
        """Process and commit one micro-batch of raw changes."""
        table, parent = self.table, self.table.latest()
        documents_df = flatten(changes_df.filter(is_insert() | is_retraction()))
        is_relevant = is_insert() | (col("verdict") == "loadable")
        validated = validate_documents(
            documents_df.filter(is_relevant), table.new_folder()
        )
        outputs = {**validated.outputs, "journal": validated.part.folders}
        if not validated.part.rows:
            progress = {**position, **self.journal.unchanged(parent)}
            return table.publish(
                parent, parent.content, outputs, validated.counts, progress
            )
        replay_plan = self.journal.rewind(parent, validated.part.folders)
        document_count = validated.part.rows if replay_plan.from_current_rows else None
        revision_df = self.revision(
            replay_plan.rows, replay_plan.events, document_count
        )
        staged = table.write_revision(
            self.journal.correction(parent, replay_plan, revision_df)
        )
        feed = self.warehouse.curated_feed
        outputs["changes"], feed_progress = feed.write_revision(
            parent, staged.folder, replay_plan.through
        )
        return table.publish(
            parent,
            table.revised(parent.content, staged),
            outputs,
            {**staged.counts, **validated.counts},
            {**position, **replay_plan.progress, **feed_progress},
        )

    def revision(
        self,
        target_df: DataFrame,
        documents_df: DataFrame,
        document_count: int | None = None,
    ) -> DataFrame:
        """Compute the net revision from merging the documents in commit order.

        Only the first document for a business key, and those that differ from their predecessor,
        can cause a write. If a key has several such changes, all its target rows take the values
        of the latest one. Pass ``document_count`` if the number of documents is known.
        """
        candidates_df = drop_retracted(documents_df).select(
            *BUSINESS_KEY, "committed_at", *self.commit_order, *self.tracking.columns
        )
        deduped_df = latest_per_key(
            candidates_df, [*BUSINESS_KEY, "committed_at"], self.commit_order
        )
        state = self.tracking.comparable()
        history_df = scan(
            deduped_df,
            BUSINESS_KEY,
            ["committed_at"],
            documents_df,
            document_count,
            before=previous_non_null(state),
        )
        latest_changes_df = latest_per_key(
            history_df.filter(~state.eqNullSafe(col("before"))).drop(
                "before", *self.commit_order
            ),
            BUSINESS_KEY,
            ["committed_at"],
            first_at=F.min("committed_at"),
        )
        committed_at = incoming("committed_at")
        has_multiple_changes = committed_at > incoming("first_at")
        return upsert(
            target_df,
            materialize(latest_changes_df),
            BUSINESS_KEY,
            when=has_multiple_changes | self.tracking.differs(),
            update=self.tracking.update(committed_at),
            insert={
                **self.tracking.insert(committed_at),
                "inserted_at": incoming("first_at"),
                "updated_at": when(has_multiple_changes, committed_at),
            },
        )
