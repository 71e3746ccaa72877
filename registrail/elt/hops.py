"""The three incremental hops. Each returns its commit, or None if there is nothing to process.

A hop commits its rows, its change feed and its upstream feed offset atomically, so it can be
interrupted at any point and rerun with each change applied exactly once.

Each hop materializes its source rows before reading the large target table, so their size is known,
and then processes only the target rows with matching keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame

from registrail.elt import merges
from registrail.elt.loads import validate_documents
from registrail.elt.merges import DEFAULT_TRACKING, LOOKBACK_DAYS, ChangeTrackingConfig
from registrail.elt.warehouse import Warehouse
from registrail.functions.times import now
from registrail.operators.changes import (
    get_latest_change_per_key,
    get_last_commit_inserts,
    drop_retracted,
)
from registrail.operators.documents import flatten
from registrail.schemas import (
    BUSINESS_KEY,
    CURATED_TO_ANALYSIS,
    FILE_KEY,
    RAW_TO_CURATED,
    STAGE_TO_RAW,
)
from registrail.sources.feeds import ChangeFeed
from registrail.sources.scratch import (
    materialize,
    materialize_with_count,
    scratch_scope,
)
from registrail.sources.stage import Stage, open_stage
from registrail.sources.tables import Commit


def refresh(
    warehouse: Warehouse,
    stage: Stage | str,
    run_time: datetime | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    tracking: ChangeTrackingConfig = DEFAULT_TRACKING,
    strict: bool = False,
    mirror: bool = False,
) -> dict[str, Commit | None]:
    """Incrementally refresh all three tables from the stage, and log each hop's run."""
    run_time = run_time or now()
    hops = {
        STAGE_TO_RAW: lambda: ingest(warehouse, stage, run_time, lookback_days),
        RAW_TO_CURATED: lambda: curate(warehouse, run_time, tracking, strict),
        CURATED_TO_ANALYSIS: lambda: replicate(warehouse, mirror),
    }
    return {
        name: warehouse.runs.track(name, run_time, hop) for name, hop in hops.items()
    }


def ingest(
    warehouse: Warehouse,
    stage: Stage | str,
    run_time: datetime | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> Commit | None:
    """Upsert the first record of each new or overwritten file in the lookback window into raw.

    Files with no records are skipped and counted as ``recordless``.
    """
    raw = warehouse.raw
    parent = warehouse.raw.latest()
    run_time = run_time or now()
    stage = open_stage(warehouse.spark, stage)
    with scratch_scope(warehouse.spark):
        listing = stage.listing().drop("size_bytes")
        recent_files = materialize(
            merges.recent_files(listing, run_time, lookback_days)
        )
        target_df = raw.read(parent.content, keys_in=recent_files)
        files_to_load, file_count = materialize_with_count(
            merges.find_files_to_load(recent_files, target_df)
        )
        if not file_count:
            return None
        first_records = stage.first_records(
            files_to_load, since=run_time - timedelta(days=lookback_days)
        )
        source_df, source_count = materialize_with_count(
            merges.with_load_times(first_records, run_time)
        )
        if not source_count:
            return None
        revision = merges.build_raw_revision(
            raw.read(parent.content, keys_in=source_df), source_df
        )
        counts = {"recordless": file_count - source_count}
        return _publish(warehouse.raw_feed, parent, revision, run_time, counts=counts)


def curate(
    warehouse: Warehouse,
    run_time: datetime | None = None,
    tracking: ChangeTrackingConfig = DEFAULT_TRACKING,
    strict: bool = False,
) -> Commit | None:
    """Upsert pending raw changes into the curated table.

    Uses only the last commit per file, then the latest document per business. Unparseable documents
    are quarantined; with ``strict`` they fail the run and the changes stay pending.
    """
    curated = warehouse.curated
    parent = warehouse.curated.latest()
    run_time = run_time or now()
    changes, offset = warehouse.raw_feed.pending(curated)
    if changes is None:
        return None
    with scratch_scope(warehouse.spark):
        documents = flatten(get_last_commit_inserts(drop_retracted(changes), FILE_KEY))
        validation = validate_documents(documents, curated.new_folder(), strict)
        source_df = materialize(merges.get_latest_documents(validation.loadable))
        target_df = curated.read(parent.content, keys_in=source_df)
        revision = merges.build_curated_revision(
            target_df, source_df, run_time, tracking
        )
        feed = warehouse.curated_feed
        return _publish(
            feed,
            parent,
            revision,
            run_time,
            validation.outputs,
            validation.counts,
            offset,
        )


def replicate(warehouse: Warehouse, mirror: bool = False) -> Commit | None:
    """Apply pending curated changes to the analysis table, including deletes if ``mirror``."""
    analysis = warehouse.analysis
    changes, offset = warehouse.curated_feed.pending(analysis)
    if changes is None:
        return None
    with scratch_scope(warehouse.spark):
        source_df = materialize(get_latest_change_per_key(changes, BUSINESS_KEY))
        build_revision = merges.mirror_revision if mirror else merges.analysis_revision
        return analysis.revise(
            build_revision(analysis.read(keys_in=source_df), source_df), offset
        )


def _publish(
    feed: ChangeFeed,
    parent: Commit,
    revision: DataFrame,
    run_time: datetime,
    outputs: Mapping[str, list[str]] | None = None,
    counts: Mapping[str, int] | None = None,
    offset: Mapping[str, Any] | None = None,
) -> Commit:
    """Commit a revision with its change feed. An empty revision is omitted from the commit."""
    staged = feed.table.write_revision(revision)
    content = parent.content
    revision_outputs = {}
    feed_progress = {}
    if any(staged.counts.values()):
        content = feed.table.revised(content, staged)
        change_folders, feed_progress = feed.write_revision(
            parent, staged.folder, run_time
        )
        revision_outputs = {"revision": [staged.folder], "changes": change_folders}
    return feed.table.publish(
        parent,
        content,
        {**revision_outputs, **(outputs or {})},
        {**staged.counts, **(counts or {})},
        {**feed_progress, **(offset or {})},
    )
