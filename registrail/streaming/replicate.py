"""Streaming job for the third hop: replicate the curated change feed to the analysis table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, zeroifnull

from registrail.elt.warehouse import Warehouse
from registrail.operators.changes import is_delete, is_insert
from registrail.operators.keyed import latest_per_key, stack
from registrail.operators.upsert import incoming, overwrite, with_outcome
from registrail.schemas import (
    BIGINT,
    BUSINESS_KEY,
    CHANGE_ORDER,
    CURATED,
    CURATED_TO_ANALYSIS,
    INT,
    TEXT,
    TIME,
    columns,
)
from registrail.sources.files import read_folders, write_part
from registrail.sources.tables import Commit
from registrail.streaming.sink import Position

RECEIPTS = columns(country=TEXT, registration_number=TEXT, run=INT, applied=BIGINT)


class ReplicateHop:
    """Upserts the latest post-image of each business into the analysis table.

    Each row records its source change, so a late-arriving older change never overwrites a newer
    one. ``run`` identifies this job run in the receipts (audit records of consumed changes).
    Deletes are ignored unless ``follow_deletes`` is set, which requires an in-order feed.
    """

    task_name = CURATED_TO_ANALYSIS

    def __init__(
        self, warehouse: Warehouse, run: int = 1, follow_deletes: bool = False
    ):
        self.warehouse = warehouse
        lineage_schema = columns(last_committed_at=TIME, last_change_id=BIGINT)
        self.table = warehouse.analysis.widened(lineage_schema)
        self.run = run
        self.follow_deletes = follow_deletes

    def apply(self, changes: DataFrame, position: Position) -> Commit | None:
        """Apply one micro-batch of curated changes."""
        table, parent = self.table, self.table.latest()
        should_delete = is_delete() & ~col("is_update") & lit(self.follow_deletes)
        applicable_df = changes.filter(is_insert() | should_delete)
        latest_df = (
            latest_per_key(
                applicable_df, BUSINESS_KEY, CHANGE_ORDER, applied=count("*")
            )
            .withColumnsRenamed({name: f"last_{name}" for name in CHANGE_ORDER})
            .withColumn("run", lit(self.run))
        )
        receipts = write_part(latest_df, table.new_folder())
        if not receipts.rows:
            return None
        source_df = read_folders(table.spark, receipts.folders, latest_df.schema)
        target_df = table.read(parent.content, keys_in=source_df)
        revision = table.write_revision(self._revision(target_df, source_df))
        content = table.revised(parent.content, revision)
        outputs = {"receipts": receipts.folders}
        return table.publish(parent, content, outputs, revision.counts, position)

    def resumption_audit(self) -> DataFrame:
        """Return the table with per-business change counts before and since the start of this run.

        The two counts sum to the business's changes in the feed unless some were lost or
        consumed twice across the restart. ``first_run`` is the run that first saw the business.
        """
        since_restart = col("run") >= self.run
        counts_df = (
            self.table.output("receipts", RECEIPTS)
            .groupBy(*BUSINESS_KEY)
            .agg(
                zeroifnull(F.sum(when(~since_restart, col("applied")))).alias(
                    "applied_before"
                ),
                zeroifnull(F.sum(when(since_restart, col("applied")))).alias(
                    "applied_after"
                ),
                F.min("run").alias("first_run"),
            )
        )
        audit_columns = [
            "applied_before",
            "applied_after",
            "last_change_id",
            "first_run",
        ]
        return (
            self.table.read()
            .join(counts_df, BUSINESS_KEY)
            .select(*CURATED.names, *audit_columns)
        )

    def _revision(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        time_col = "last_committed_at"
        id_col = "last_change_id"
        is_newer = (
            isnull(time_col)
            | (incoming(time_col) > col(time_col))
            | ((incoming(time_col) == col(time_col)) & (incoming(id_col) > col(id_col)))
        )
        revision = overwrite(
            target_df, source_df.filter(is_insert()), BUSINESS_KEY, when=is_newer
        )
        if not self.follow_deletes:
            return revision
        deleted_df = target_df.join(
            source_df.filter(is_delete()), BUSINESS_KEY, "left_semi"
        )
        return stack([revision, with_outcome(deleted_df, "deleted")])
