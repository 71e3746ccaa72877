"""Queries that run the incremental hops once or read their change feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from registrail.elt import hops, merges
from registrail.elt.merges import (
    DEFAULT_TRACKING,
    EXACT_TRACKING,
    LOOKBACK_DAYS,
    ChangeTrackingConfig,
)
from registrail.elt.warehouse import Warehouse
from registrail.operators import changes
from registrail.operators.documents import loadable, with_key
from registrail.operators.upsert import OUTCOME
from registrail.plans.common import (
    RUN_TIME,
    load_exported_warehouse,
    create_warehouse,
    load_stage,
)
from registrail.reports.runs import compute_backlog
from registrail.schemas import (
    AUDIT_TIMES,
    BUSINESS_KEY,
    CURATED_TO_ANALYSIS,
    FILE_KEY,
    RAW,
    RAW_TO_CURATED,
)
from registrail.sources.datasets import load, get_table_path
from registrail.sources.scratch import new_folder
from registrail.sources.tables import Table

# Default offsets: the commit time through which each hop has consumed its change feed.
RAW_CONSUMED_THROUGH = datetime(2024, 2, 14)
CURATED_CONSUMED_THROUGH = datetime(2024, 2, 9)


def merge_raw_files(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Run ingest once and return the raw table with each row's merge outcome."""
    warehouse = _prepare_ingest_warehouse(spark, data_dir)
    run = hops.ingest(warehouse, load_stage(spark, data_dir), run_time, lookback_days)
    merged_df = with_key(warehouse.raw.read_outcomes(run))
    return merged_df.select(*RAW.names, "registration_number", "outcome")


def raw_change_feed(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the before and after images that one ingest run publishes for the next hop."""
    warehouse = _prepare_ingest_warehouse(spark, data_dir)
    hops.ingest(warehouse, load_stage(spark, data_dir), run_time)
    return with_key(warehouse.raw_feed.read().drop("change_id", "committed_at"))


def merge_curated(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    tracking: ChangeTrackingConfig = DEFAULT_TRACKING,
) -> DataFrame:
    """Merge pending raw changes and return the curated table with each row's outcome."""
    warehouse = _prepare_curate_warehouse(spark, data_dir)
    return warehouse.curated.read_outcomes(hops.curate(warehouse, run_time, tracking))


def merge_curated_null_safe(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the curated merge with null-safe change detection, also tracking ``entity_uuid``."""
    return merge_curated(spark, data_dir, run_time, EXACT_TRACKING)


def curated_change_feed(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the before and after images that one curated merge publishes for the analysis hop."""
    warehouse = _prepare_curate_warehouse(spark, data_dir)
    hops.curate(warehouse, run_time)
    return warehouse.curated_feed.read().drop("change_id", "committed_at")


def merge_analysis(
    spark: SparkSession, data_dir: str, mirror: bool = False
) -> DataFrame:
    """Replicate pending curated changes and return the analysis table with each row's outcome."""
    warehouse = create_warehouse(spark)
    warehouse.curated_feed.adopt(get_table_path(data_dir, "business_changes"))
    warehouse.analysis.adopt(get_table_path(data_dir, "analysis_businesses"))
    return warehouse.analysis.read_outcomes(hops.replicate(warehouse, mirror))


def merge_analysis_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis merge in mirror mode: apply deletes and deduplicate changed businesses."""
    return merge_analysis(spark, data_dir, mirror=True)


def incremental_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run all three hops once, in order, and return the analysis table."""
    warehouse = load_exported_warehouse(spark, data_dir)
    hops.refresh(warehouse, load_stage(spark, data_dir), run_time)
    return warehouse.analysis.read()


def detect_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview column-level differences for the curated merge, including those it would miss."""
    source_df = _load_pending_documents(spark, data_dir)
    return merges.find_column_differences(
        load(spark, data_dir, "businesses"), source_df
    )


def audit_stamps(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Preview the audit timestamps that the curated merge would write, keep or replace."""
    source_df = _load_pending_documents(spark, data_dir)
    revision = merges.build_curated_revision(
        load(spark, data_dir, "businesses"), source_df, run_time
    )
    return revision.select(
        *BUSINESS_KEY, revision[OUTCOME].alias("outcome"), *AUDIT_TIMES.names
    )


def peek_changes(
    spark: SparkSession,
    data_dir: str,
    consumed_through: datetime = RAW_CONSUMED_THROUGH,
) -> DataFrame:
    """Return the pending net raw changes without advancing the consumer's offset."""
    pending_df = changes.committed_after(
        load(spark, data_dir, "raw_changes"), consumed_through
    )
    return changes.compute_net_changes(pending_df, FILE_KEY)


def run_when_changed(
    spark: SparkSession,
    data_dir: str,
    raw_consumed: datetime = RAW_CONSUMED_THROUGH,
    curated_consumed: datetime = CURATED_CONSUMED_THROUGH,
) -> DataFrame:
    """Report whether changes are pending, and the backlog size, per hop and country."""
    feeds = {
        RAW_TO_CURATED: (load(spark, data_dir, "raw_changes"), raw_consumed),
        CURATED_TO_ANALYSIS: (
            load(spark, data_dir, "business_changes"),
            curated_consumed,
        ),
    }
    return compute_backlog(feeds, load(spark, data_dir, "table_columns"))


def filter_change_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the after images in the curated change feed, the only rows the analysis hop reads."""
    return load(spark, data_dir, "business_changes").filter(changes.is_insert())


def curated_as_of(
    spark: SparkSession, data_dir: str, time: datetime = datetime(2024, 2, 8)
) -> DataFrame:
    """Reconstruct the curated table as of ``time`` by reverting later changes."""
    curated = load(spark, data_dir, "businesses")
    feed = load(spark, data_dir, "business_changes")
    return changes.as_of(curated, feed, BUSINESS_KEY, time)


def business_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each business with its validity period (SCD Type 2)."""
    return _write_and_read_back(
        changes.build_version_history(
            load(spark, data_dir, "business_changes"), BUSINESS_KEY
        )
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the curated table, keeping the most recently written row per business."""
    return _write_and_read_back(
        merges.deduplicate_businesses(load(spark, data_dir, "businesses"))
    )


def _prepare_ingest_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_warehouse(spark)
    warehouse.raw.adopt(get_table_path(data_dir, "raw_documents"))
    return warehouse


def _prepare_curate_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_warehouse(spark)
    warehouse.raw_feed.adopt(get_table_path(data_dir, "raw_changes"))
    warehouse.curated.adopt(get_table_path(data_dir, "businesses"))
    return warehouse


def _load_pending_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    inserts_df = changes.get_last_commit_inserts(
        load(spark, data_dir, "raw_changes"), FILE_KEY
    )
    return merges.get_latest_documents(loadable(inserts_df))


def _write_and_read_back(businesses: DataFrame) -> DataFrame:
    spark = businesses.sparkSession
    table = Table(spark, new_folder(spark), businesses.schema, BUSINESS_KEY)
    table.replace(businesses)
    return table.read()
