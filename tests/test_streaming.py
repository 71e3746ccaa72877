"""Streaming jobs produce the same tables regardless of batching, order, restarts and crashes."""

import random
import threading
from datetime import datetime, timedelta
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from registrail.elt.hops import curate
from registrail.elt.warehouse import Warehouse
from registrail.operators.changes import is_delete, is_insert, drop_retracted
from registrail.operators.documents import with_key
from registrail.plans.sql import load_sql
from registrail.schemas import CURATED, RAW, UPLOADS
from registrail.sources.datasets import load, get_table_path
from registrail.sources.tables import Table
from registrail.streaming import boards
from registrail.streaming.curate import CurateHop
from registrail.streaming.ingest import IngestHop
from registrail.streaming.refresh import ContinuousRefresh, start_hop
from registrail.streaming.replicate import ReplicateHop
from registrail.streaming.sink import drain
from tests.support import (
    TableStreamSource,
    assert_same_rows,
    to_multiset,
    document,
    create_df,
    pieces,
    run_sql,
    side_by_side,
    read_table_rows,
)

# Each job's source table and the timestamp column that defines its normal arrival order.
STREAM_INPUTS = {
    "continuous_refresh": ("stage_files", "landed_at"),
    "periodic_ingest": ("stage_files", "landed_at"),
    "stream_raw_to_curated": ("raw_changes", "committed_at"),
    "stream_curated_to_analysis": ("business_changes", "committed_at"),
    "stream_upload_windows": ("stage_files", "landed_at"),
    "stream_status_counts": ("business_changes", "committed_at"),
    "stream_task_health": ("task_runs", "scheduled_time"),
    "stream_session_memory": ("query_log", "logged_at"),
    "stream_repair_pairs": ("query_log", "logged_at"),
}
DASHBOARDS = {
    "stream_upload_windows": boards.UploadWindows,
    "stream_status_counts": boards.StatusCounts,
    "stream_task_health": boards.TaskHealth,
    "stream_session_memory": boards.SessionMemory,
    "stream_repair_pairs": boards.RepairPairs,
}
NOON = datetime(2024, 3, 1, 12)


def run_once(spark, job_name, data_dir, root, source):
    """Start a job from its checkpoint, process all available input, and return its output table."""
    warehouse = Warehouse(spark, root)
    if job_name in DASHBOARDS:
        dashboard = DASHBOARDS[job_name](spark, root)
        static_dfs = (
            [load(spark, data_dir, "agent_sessions")] if "memory" in job_name else []
        )
        drain(dashboard.start(source.stream(), *static_dfs))
        return dashboard.read()
    if job_name == "continuous_refresh":
        with ContinuousRefresh(warehouse, source.stream()) as pipeline:
            pipeline.catch_up()
        return warehouse.analysis.read()
    if job_name == "periodic_ingest":
        hop = IngestHop(warehouse, usual_lateness=timedelta(minutes=5))
        drain(start_hop(hop, source.stream()))
        return with_key(hop.table.read())
    if job_name == "stream_raw_to_curated":
        hop = CurateHop(warehouse, usual_lateness=timedelta(days=1))
        table = warehouse.curated
        seed_table_name = "businesses"
    else:
        hop = ReplicateHop(warehouse)
        table = warehouse.analysis
        seed_table_name = "analysis_businesses"
    if not table.latest().version:
        table.adopt(get_table_path(data_dir, seed_table_name))
    drain(start_hop(hop, source.stream()))
    return table.read()


@pytest.fixture(scope="class")
def replays(request, spark, odd_dir, tmp_path_factory):
    """Replay three in-order batches, then two of late rows, restarting the job for each batch."""

    def assert_matches_batch(job_name):
        table_name, timestamp_col = STREAM_INPUTS[job_name]
        job_dir = tmp_path_factory.mktemp(job_name)
        rows = read_table_rows(odd_dir, table_name)
        random.Random(1).shuffle(rows)
        on_time_rows = rows[: len(rows) * 2 // 3]
        late_rows = rows[len(rows) * 2 // 3 :]
        late_batches = pieces(
            sorted(late_rows, key=itemgetter(timestamp_col), reverse=True), 2
        )
        source = TableStreamSource(spark, job_dir / "inbox", table_name)
        for batch in (
            pieces(sorted(on_time_rows, key=itemgetter(timestamp_col)), 3)
            + late_batches
        ):
            source.deliver(batch)
            actual_df = run_once(
                spark, job_name, odd_dir, str(job_dir / "tables"), source
            )
        assert_same_rows(actual_df, run_sql(odd_dir, load_sql(job_name)))

    with side_by_side(request, assert_matches_batch) as futures:
        yield futures


@pytest.mark.parametrize("name", STREAM_INPUTS)
class TestLateRowsAndRestarts:
    def test_result_equals_the_batch_result(self, replays, name):
        replays[name].result()


def upload(upload_id, offset_minutes, file_text, last_modified=None):
    landed_at = NOON + timedelta(minutes=offset_minutes)
    return {
        "upload_id": upload_id,
        "country": "KE",
        "file_name": "a.json",
        "landed_at": landed_at,
        "last_modified": last_modified or landed_at,
        "file_text": file_text,
    }


def change(change_id, registration_number, status="active"):
    return {
        "change_id": change_id,
        "committed_at": NOON + timedelta(minutes=change_id),
        "change_action": "INSERT",
        "is_update": False,
        "country": "KE",
        "registration_number": registration_number,
        "status": status,
    }


def test_restore_point_recomputes_only_files_with_later_uploads(spark, tmp_path):
    hop = IngestHop(Warehouse(spark, str(tmp_path)))
    original_fold = hop.journal.fold
    replayed_upload_ids = []

    def fold_spy(state_df, events_df):
        replayed_upload_ids.extend(event.upload_id for event in events_df.collect())
        return original_fold(state_df, events_df)

    def apply_uploads(*uploads):
        rows = [
            {**upload(n, minute, document("A")), "file_name": f}
            for n, minute, f in uploads
        ]
        hop.apply(create_df(spark, rows, UPLOADS), {})

    hop.journal.fold = fold_spy
    apply_uploads((1, 0, "quiet"), (2, 0, "busy"), (3, 600, "busy"), (4, 600, "new"))
    apply_uploads((5, 700, "busy"))
    assert replayed_upload_ids == [2]
    apply_uploads((6, 590, "quiet"), (7, 590, "busy"), (8, 590, "new"))
    load_counts = {row.file_name: row.loads for row in hop.table.read().collect()}
    assert load_counts == {"quiet": 2, "busy": 4, "new": 2}


def test_load_is_retracted_when_upload_is_superseded_before_the_run(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    source = TableStreamSource(spark, tmp_path / "inbox", "stage_files")
    with ContinuousRefresh(warehouse, source.stream()) as pipeline:
        source.deliver([upload(1, 1, document("OLD"))])
        pipeline.catch_up()
        assert [
            row.registration_number for row in warehouse.analysis.read().collect()
        ] == ["OLD"]
        source.deliver(
            [upload(2, 2, document("NEW")), upload(3, 7, document("BAD", id="n/a"))]
        )
        pipeline.catch_up()
    assert [row.registration_number for row in warehouse.analysis.read().collect()] == [
        "NEW"
    ]
    assert_same_rows(warehouse.analysis.read(), warehouse.curated.read())
    assert warehouse.quarantine().count() == 1
    feed_df = drop_retracted(warehouse.raw_feed.read())
    net_rows = to_multiset(feed_df.filter(is_insert()), RAW.names) - to_multiset(
        feed_df.filter(is_delete()), RAW.names
    )
    assert net_rows == to_multiset(warehouse.raw.read(), RAW.names)
    task_states = {
        (run.task_name, run.run_state) for run in warehouse.runs.read().collect()
    }
    assert {state for _, state in task_states} == {"SUCCEEDED"} and len(
        task_states
    ) == 3


def test_suspending_one_hop_does_not_block_other_hops(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    source = TableStreamSource(spark, tmp_path / "inbox", "stage_files")
    with ContinuousRefresh(warehouse, source.stream()) as pipeline:
        pipeline.suspend("curated_to_analysis")
        source.deliver([upload(1, 1, document("A"))])
        pipeline.catch_up()
        assert (
            warehouse.curated.read().count() == 1
            and warehouse.analysis.read().isEmpty()
        )
        for _ in range(2):
            pipeline.resume("curated_to_analysis")
            pipeline.catch_up()
        with pytest.raises(ValueError, match="no hop"):
            pipeline.resume("analysis")
    assert_same_rows(warehouse.analysis.read(), warehouse.curated.read())
    assert warehouse.analysis.latest().version == 1


def test_batch_hop_skips_loads_retracted_by_the_stream(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for upload_row in (upload(1, 1, document("OLD")), upload(2, 2, "<html>")):
        IngestHop(warehouse).apply(create_df(spark, [upload_row], UPLOADS), {})
    curate(warehouse)
    assert warehouse.raw.read().isEmpty() and warehouse.curated.read().isEmpty()


def test_retracting_the_only_change_restores_original_business(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    original_df = create_df(
        spark, [{"country": "KE", "registration_number": "A"}], CURATED
    )
    warehouse.curated.replace(original_df)
    raw_change = {**change(1, "A"), "file_name": "a.json", "raw_data": document("A")}
    for action in ("INSERT", "RETRACT"):
        batch_df = create_df(
            spark, [{**raw_change, "change_action": action}], warehouse.raw_feed.schema
        )
        assert CurateHop(warehouse).apply(batch_df, {}).counts["updated"] == 1
    assert_same_rows(warehouse.curated.read(), original_df)


@pytest.fixture
def crash_after_publishing(monkeypatch):
    """Fail the next job once, after its table commit but before Spark checkpoints the batch."""
    original_publish = Table.publish

    def publish_and_crash(*args, **kwargs):
        monkeypatch.undo()
        original_publish(*args, **kwargs)
        raise RuntimeError("lost after publishing")

    monkeypatch.setattr(Table, "publish", publish_and_crash)


def test_batch_committed_before_crash_is_not_reapplied(
    spark, tmp_path, crash_after_publishing
):
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    source = TableStreamSource(spark, tmp_path / "inbox", "business_changes")
    source.deliver([change(1, "A"), change(2, "A")])
    with pytest.raises(StreamingQueryException, match="lost after publishing"):
        drain(start_hop(ReplicateHop(warehouse, run=1), source.stream()))
    source.deliver([change(3, "A", "dormant"), change(4, "B")])
    resumed_hop = ReplicateHop(warehouse, run=2)
    drain(start_hop(resumed_hop, source.stream()))
    audit_cols = [
        "registration_number",
        "status",
        "applied_before",
        "applied_after",
        "first_run",
    ]
    assert set(to_multiset(resumed_hop.resumption_audit(), audit_cols)) == {
        ("A", "dormant", 2, 1, 1),
        ("B", "active", 0, 1, 2),
    }


def test_status_counts_recover_state_after_crash(
    spark, tmp_path, crash_after_publishing
):
    dashboard = boards.StatusCounts(spark, str(tmp_path / "board"))
    source = TableStreamSource(spark, tmp_path / "inbox", "business_changes")
    source.deliver([change(1, "A"), change(2, "B")])
    with pytest.raises(StreamingQueryException, match="lost after publishing"):
        drain(dashboard.start(source.stream()))
    source.deliver([change(3, "C")])
    drain(dashboard.start(source.stream()))
    assert [row.entered for row in dashboard.read().collect()] == [3]


def test_hop_suspended_mid_batch_applies_the_batch_on_resume(spark, tmp_path):
    def block_until_cancelled(*_):
        publish_started.set()
        spark.range(0, 10**15, numPartitions=1).selectExpr("max(hash(id))").first()

    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    publish_started = threading.Event()
    source = TableStreamSource(spark, tmp_path / "inbox", "business_changes")
    source.deliver([change(1, "A")])
    blocked_hop = ReplicateHop(warehouse)
    blocked_hop.table.publish = block_until_cancelled
    query = start_hop(blocked_hop, source.stream())
    assert publish_started.wait(300)
    query.stop()
    assert warehouse.analysis.read().isEmpty()
    drain(start_hop(ReplicateHop(warehouse), source.stream()))
    assert warehouse.analysis.read().count() == 1
    assert to_multiset(warehouse.runs.read(), ["run_state"]) == {
        ("CANCELLED",): 1,
        ("SUCCEEDED",): 1,
    }


def test_resume_without_new_data_does_not_commit(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    source = TableStreamSource(spark, tmp_path / "inbox", "business_changes")
    source.deliver([change(1, "A")])
    for run_number in (1, 2):
        drain(start_hop(ReplicateHop(warehouse, run_number), source.stream()))
    assert warehouse.analysis.latest().version == 1
    assert warehouse.runs.read().count() == 1
