"""Queries that read a table as a stream, process all available data and return the output."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from registrail.elt.merges import INGEST_INTERVAL, LOOKBACK_DAYS
from registrail.operators.documents import with_key
from registrail.plans.common import create_warehouse
from registrail.schemas import RAW
from registrail.sources.datasets import load, get_table_path, stream
from registrail.sources.scratch import new_folder
from registrail.streaming import boards
from registrail.streaming.curate import CurateHop
from registrail.streaming.ingest import IngestHop
from registrail.streaming.refresh import ContinuousRefresh, start_hop
from registrail.streaming.replicate import ReplicateHop
from registrail.streaming.sink import drain


def periodic_ingest(
    spark: SparkSession,
    data_dir: str,
    interval: timedelta = INGEST_INTERVAL,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the raw table built by ingesting every ``interval``, with each file's load count."""
    hop = IngestHop(create_warehouse(spark), interval, lookback_days)
    drain(start_hop(hop, stream(spark, data_dir, "stage_files")))
    return with_key(hop.table.read()).select(*RAW.names, "registration_number", "loads")


def stream_raw_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each raw commit at its commit timestamp and return the curated table."""
    warehouse = create_warehouse(spark)
    warehouse.curated.adopt(get_table_path(data_dir, "businesses"))
    drain(start_hop(CurateHop(warehouse), stream(spark, data_dir, "raw_changes")))
    return warehouse.curated.read()


def stream_curated_to_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each business's latest image from the curated feed and return the analysis table."""
    warehouse = create_warehouse(spark)
    warehouse.analysis.adopt(get_table_path(data_dir, "analysis_businesses"))
    drain(
        start_hop(ReplicateHop(warehouse), stream(spark, data_dir, "business_changes"))
    )
    return warehouse.analysis.read()


def continuous_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table from scratch by streaming the uploads through all three hops."""
    warehouse = create_warehouse(spark)
    with ContinuousRefresh(
        warehouse, stream(spark, data_dir, "stage_files")
    ) as pipeline:
        pipeline.catch_up()
    return warehouse.analysis.read()


def stream_upload_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uploads, bytes and uploads too old to load, per five-minute window."""
    view = boards.UploadWindows(spark, new_folder(spark))
    drain(view.start(stream(spark, data_dir, "stage_files")))
    return view.read()


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net change in business count per country and status since the feed began."""
    view = boards.StatusCounts(spark, new_folder(spark))
    drain(view.start(stream(spark, data_dir, "business_changes")))
    return view.read()


def stream_task_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest state, last success and subsequent failures per deployment and hop."""
    view = boards.TaskHealth(spark, new_folder(spark))
    drain(view.start(stream(spark, data_dir, "task_runs")))
    return view.read()


def stream_session_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the memory entries available to each conversation's next question."""
    view = boards.SessionMemory(spark, new_folder(spark))
    sessions = load(spark, data_dir, "agent_sessions")
    drain(view.start(stream(spark, data_dir, "query_log"), sessions))
    return view.read()


def stream_repair_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each failed statement with its repair, or flag it if none arrives within ten minutes."""
    view = boards.RepairPairs(spark, new_folder(spark))
    drain(view.start(stream(spark, data_dir, "query_log")))
    return view.read()
