"""Tests for loads and incremental pipeline steps against a stage directory of synthetic files."""

import time
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from registrail.elt import hops, loads
from registrail.elt.merges import EXACT_TRACKING
from registrail.elt.warehouse import Warehouse
from registrail.functions.times import now
from registrail.operators.changes import is_delete, is_insert
from registrail.reports.stage import list_staged_files
from registrail.sources import folder_tree
from registrail.sources.datasets import load
from registrail.sources.scratch import materialize
from registrail.sources.stage import StageFolder, UploadLog
from registrail.streaming.refresh import ContinuousRefresh
from tests.support import StagedFiles, assert_same_rows, to_multiset, document

DAY = timedelta(days=1)
LOAD_TIME = datetime(2024, 3, 1)
NEXT_LOAD_TIME = LOAD_TIME + DAY


@pytest.fixture
def stage(tmp_path):
    return StagedFiles(tmp_path / "stage")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "tables"), str(tmp_path / "elsewhere"))


def values(table, *column_names):
    return sorted(to_multiset(table.read(), column_names).elements(), key=repr)


def versions(warehouse):
    return [
        t.latest().version
        for t in (warehouse.raw, warehouse.curated, warehouse.analysis)
    ]


@pytest.mark.parametrize("is_mounted", [True, False])
def test_stage_folder_matches_upload_log(spark, stage, odd_dir, is_mounted):
    uploads = UploadLog(load(spark, odd_dir, "stage_files"))
    for file in uploads.contents().collect():
        stage.put(
            f"{file.country}/{file.file_name}", file.file_text, file.last_modified
        )
    folder = StageFolder(spark, stage.path)
    folder.tree.is_mounted = is_mounted
    assert_same_rows(folder.contents(), uploads.contents())
    assert_same_rows(
        list_staged_files(folder.only("UG"), LOAD_TIME),
        list_staged_files(uploads.only("UG"), LOAD_TIME),
    )


def test_skips_missing_files_and_files_outside_country_folders(
    spark, stage, monkeypatch
):
    monkeypatch.setattr(folder_tree, "CONTENT_BATCH_BYTES", 5)
    names = [f"KE/{n}.json" for n in range(40)]
    for name in (*names, "KE/gone.json", "notes.txt"):
        stage.put(name, name, LOAD_TIME)
    Path(stage.path, "KE/dangling.json").symlink_to("nowhere")
    Path(stage.path, "KE/binary.json").write_bytes(b"\xff")
    folder = StageFolder(spark, stage.path)
    listing_df = materialize(folder.listing())
    Path(stage.path, "KE/gone.json").unlink()
    texts = [file.file_text for file in folder.contents(listing_df).collect()]
    assert sorted(texts) == sorted([*names, "\N{REPLACEMENT CHARACTER}"])
    assert folder.only("UG").contents().isEmpty()


def test_bulk_load_raises_on_missing_stage(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        loads.bulk_load(warehouse, str(tmp_path / "misspelled"))
    assert versions(warehouse) == [0, 0, 0]


def test_first_load_accounts_for_every_line_and_leaves_no_pending_changes(
    warehouse, stage
):
    lines = [
        document("A"),
        "{broken",
        document("A"),
        document(None),
        document("B", id="n/a"),
    ]
    stage.put("KE/many.json", "\r\n".join(lines), LOAD_TIME - 400 * DAY)
    stage.put("UG/empty.json", "", LOAD_TIME)
    for _ in range(2):
        loads.first_load(warehouse, stage.path, LOAD_TIME, NEXT_LOAD_TIME)
    assert warehouse.raw.latest().counts == {"inserted": 4, "malformed": 1}
    assert warehouse.curated.latest().counts == {
        "inserted": 2,
        "keyless": 1,
        "unreadable": 1,
    }
    assert warehouse.raw.read().count() == 4
    audit_columns = (
        "registration_number",
        "raw_load_timestamp",
        "inserted_at",
        "updated_at",
    )
    assert (
        values(warehouse.curated, *audit_columns)
        == [("A", LOAD_TIME, NEXT_LOAD_TIME, None)] * 2
    )
    assert to_multiset(warehouse.malformed_lines(), ["line_number", "line_text"]) == {
        (2, "{broken"): 1
    }
    assert to_multiset(warehouse.quarantine(), ["unreadable"]) == {
        ((("business_id", "n/a"),),): 1
    }
    assert warehouse.analysis.read().isEmpty()
    assert hops.curate(warehouse) is None and hops.replicate(warehouse) is None


def test_strict_backfill_does_not_publish_on_invalid_document(warehouse, stage):
    stage.put("KE/a.json", document("A", registration_date="2021-02-30"), LOAD_TIME)
    with pytest.raises(loads.UnreadableDocuments):
        loads.first_load(warehouse, stage.path, strict=True)
    assert versions(warehouse) == [1, 0, 0]


def test_strict_refresh_leaves_invalid_document_in_raw_changes_view(
    spark, stage, tmp_path
):
    warehouse = Warehouse(spark.newSession(), str(tmp_path / "tables"))
    stage.put("KE/a.json", document("A", entity={"id": "B7"}), LOAD_TIME)
    stage.put("UG/a.json", document("A"), LOAD_TIME)
    with pytest.raises(loads.UnreadableDocuments):
        hops.refresh(warehouse, stage.path, LOAD_TIME, strict=True)
    assert versions(warehouse) == [1, 0, 0]
    warehouse.register_country_views(" ke")
    pending_df = warehouse.spark.sql(
        "SELECT raw_data:entity:id::string FROM KE_RAW_CHANGES"
    )
    assert to_multiset(pending_df) == {("B7",): 1}


def test_refresh_propagates_only_changed_rows(warehouse, stage):
    for registration_number in "ABCD":
        stage.put(
            f"KE/{registration_number}.json", document(registration_number), LOAD_TIME
        )
    loads.first_load(warehouse, stage.path, LOAD_TIME, LOAD_TIME)
    snapshots = {
        feed: to_multiset(feed.table.read())
        for feed in (warehouse.raw_feed, warehouse.curated_feed)
    }
    stage.put("KE/A.json", document("A", status="dormant"), LOAD_TIME - DAY)
    stage.put(
        "KE/B.json", document("B", verified=False, notes="untracked"), NEXT_LOAD_TIME
    )
    stage.put("KE/C.json", document("C", status="hidden by its time"), LOAD_TIME)
    stage.put(
        "KE/edge.json",
        f"oops\n{document('E')}\n{document('F')}",
        NEXT_LOAD_TIME - 7 * DAY,
    )
    stage.put(
        "KE/old.json", document("G"), NEXT_LOAD_TIME - 7 * DAY - timedelta(seconds=1)
    )
    stage.put("KE/bad.json", document("H", verified="maybe"), NEXT_LOAD_TIME)
    stage.put("KE/page.json", "<html>", NEXT_LOAD_TIME)

    hops.refresh(warehouse, stage.path, NEXT_LOAD_TIME)

    assert values(
        warehouse.analysis, "registration_number", "status", "updated_at"
    ) == [
        ("A", "dormant", NEXT_LOAD_TIME),
        ("E", "active", None),
    ]
    for feed, old in snapshots.items():
        changes = feed.read()
        names = feed.table.schema.names
        new = (
            old
            - to_multiset(changes.filter(is_delete()), names)
            + to_multiset(changes.filter(is_insert()), names)
        )
        assert new == to_multiset(feed.table.read())
    metric_columns = ["task_name", "rows_inserted", "rows_updated", "rows_rejected"]
    assert set(to_multiset(warehouse.runs.read(), metric_columns)) == {
        ("stage_to_raw", 2, 2, 1),
        ("raw_to_curated", 1, 1, 1),
        ("curated_to_analysis", 2, 0, 0),
    }
    assert not any(hops.refresh(warehouse, stage.path, NEXT_LOAD_TIME).values())
    assert versions(warehouse) == [2, 2, 2]
    assert warehouse.runs.read().filter("run_state = 'SKIPPED'").count() == 3


def test_refresh_resumes_after_failure_between_steps(warehouse, stage, monkeypatch):
    def fail_publish(*_, **__):
        raise ConnectionError("lost before publishing")

    stage.put("KE/a.json", document("A"), LOAD_TIME)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse.curated, "publish", fail_publish)
        hops.refresh(warehouse, stage.path, LOAD_TIME)
    assert versions(warehouse) == [1, 0, 0]
    assert (
        warehouse.curated.read().isEmpty() and warehouse.curated_feed.read().isEmpty()
    )
    assert warehouse.peek_raw().count() == warehouse.peek_raw().count() == 1

    hops.refresh(warehouse, stage.path, NEXT_LOAD_TIME)

    assert versions(warehouse) == [1, 1, 1]
    assert values(warehouse.analysis, "registration_number", "inserted_at") == [
        ("A", NEXT_LOAD_TIME)
    ]
    failed_runs_df = warehouse.runs.read().filter("run_state = 'FAILED'")
    assert to_multiset(failed_runs_df, ["error_message"]) == {
        ("lost before publishing",): 1
    }


def test_noop_merge_emits_no_change_records(warehouse, stage):
    stage.put("KE/a.json", document("A"), LOAD_TIME)
    loads.first_load(warehouse, stage.path, LOAD_TIME, LOAD_TIME)
    stage.put("KE/a.json", document("A", verified=False), NEXT_LOAD_TIME)
    commits = hops.refresh(warehouse, stage.path, NEXT_LOAD_TIME)
    assert (
        warehouse.curated_feed.read().isEmpty()
        and commits["curated_to_analysis"] is None
    )
    assert warehouse.curated.latest().content.changes is None

    stage.put("KE/a.json", document("A", verified=False), NEXT_LOAD_TIME + DAY)
    hops.refresh(warehouse, stage.path, NEXT_LOAD_TIME, tracking=EXACT_TRACKING)
    assert values(warehouse.analysis, "verified") == [(False,)]


def test_noop_ingest_reports_all_rows_unchanged(warehouse, stage):
    stage.put("KE/a.json", document("A"), NEXT_LOAD_TIME)
    for outcome in ("inserted", "unchanged"):
        outcomes_df = warehouse.raw.read_outcomes(
            hops.ingest(warehouse, stage.path, NEXT_LOAD_TIME)
        )
        assert to_multiset(outcomes_df, ["outcome"]) == {(outcome,): 1}


def test_files_outside_ingest_lookback_are_appended_once(warehouse, stage):
    stage.put("KE/a.json", document("A"), LOAD_TIME)
    loads.first_load(warehouse, stage.path, LOAD_TIME, LOAD_TIME)
    stage.put("KE/a.json", document("changed since"), NEXT_LOAD_TIME)
    stage.put("KE/old.json", f"{document('B')}\n{document('C')}", LOAD_TIME - 90 * DAY)
    assert (
        loads.load_new_files(warehouse, stage.path, NEXT_LOAD_TIME).counts["inserted"]
        == 2
    )
    assert loads.load_new_files(warehouse, stage.path, NEXT_LOAD_TIME) is None
    hops.curate(warehouse, NEXT_LOAD_TIME)
    hops.replicate(warehouse)
    assert values(warehouse.analysis, "registration_number") == [("B",), ("C",)]
    assert loads.seed_analysis(warehouse).counts["inserted"] == 1
    assert_same_rows(warehouse.analysis.read(), warehouse.curated.read())


def test_continuous_refresh_detects_overwritten_file(warehouse, stage):
    def await_analysis_version(version):
        deadline = time.monotonic() + 300
        while warehouse.analysis.latest().version < version:
            jobs.check()
            assert time.monotonic() < deadline
            time.sleep(0.2)

    stage.put("KE/a.json", document("A"), now() - DAY)
    with ContinuousRefresh(
        warehouse, stage.path, interval=timedelta(seconds=2)
    ) as jobs:
        await_analysis_version(1)
        stage.put("KE/a.json", document("A", status="dormant"), now())
        await_analysis_version(2)
    assert values(warehouse.analysis, "status") == [("dormant",)]
    assert not warehouse.spark.streams.active
