"""Bulk loads: the initial load and related backfill jobs."""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from registrail.elt.merges import build_seed_revision, with_load_times
from registrail.elt.warehouse import Warehouse
from registrail.functions.statements import TABLE_SUFFIX
from registrail.functions.text import strip
from registrail.functions.times import timestamp_ntz_literal, now
from registrail.operators.documents import VERDICTS, flatten
from registrail.operators.keyed import absent_from, broadcast_size
from registrail.operators.records import malformed_reason, split_lines
from registrail.operators.upsert import with_outcome
from registrail.reports.register import registered_after
from registrail.schemas import FIELDS, FILE_KEY, TEXT, columns
from registrail.sources.countries import list_country_tables, resolve_code
from registrail.sources.files import Part, read_folders, write_partitioned
from registrail.sources.scratch import materialize, scratch_scope
from registrail.sources.stage import Stage, open_stage
from registrail.sources.tables import Commit, TableContent, StagedRevision


class UnreadableDocuments(ValueError):
    """Raised when a strict load finds documents with an unparseable field."""


class ValidationResult(NamedTuple):
    """The loadable documents, plus commit metadata for the rejected ones."""

    loadable: DataFrame
    part: Part
    outputs: dict[str, list[str]]
    counts: dict[str, int]


def validate_documents(
    flattened_df: DataFrame, folder: str, strict: bool = False
) -> ValidationResult:
    """Write flattened documents partitioned by verdict in one pass, so each is parsed only once."""
    rejected_text = when(col("verdict") != "loadable", col("raw_data"))
    typed_df = flattened_df.withColumn("raw_data", rejected_text)
    partitions = write_partitioned(typed_df, folder, "verdict", VERDICTS)
    unreadable = partitions["unreadable"]
    if strict and unreadable.rows:
        raise UnreadableDocuments(
            f"{unreadable.rows} documents have an unreadable field; see {unreadable.folders[0]}"
        )
    schema = typed_df.drop("verdict", "unreadable", "raw_data").schema
    return ValidationResult(
        read_folders(typed_df.sparkSession, partitions["loadable"].folders, schema),
        partitions["loadable"],
        {"quarantine": unreadable.folders},
        {"keyless": partitions["keyless"].rows, "unreadable": unreadable.rows},
    )


def first_load(
    warehouse: Warehouse,
    stage: Stage | str,
    load_time: datetime | None = None,
    backfill_time: datetime | None = None,
    strict: bool = False,
) -> None:
    """Initialize the warehouse: load the raw and curated tables and create an empty analysis table.

    Both change feeds start after the loads, so nothing is pending afterwards.
    """
    bulk_load(warehouse, stage, load_time)
    curated_commit = backfill(warehouse, backfill_time, strict)
    analysis = warehouse.analysis
    analysis.publish(
        analysis.latest(), TableContent(), progress={"consumed": curated_commit.version}
    )


def load_and_list_registered_after(
    warehouse: Warehouse,
    stage: Stage | str,
    catalog: DataFrame,
    country: str,
    cutoff_date: date | str,
) -> DataFrame:
    """Load one country and return businesses registered after the cutoff, with their file names.

    ``country`` is user input, and is rejected before loading if invalid or not in the catalog.
    """
    code = resolve_code(country, list_country_tables(catalog)).removesuffix(
        TABLE_SUFFIX
    )
    first_load(warehouse, open_stage(warehouse.spark, stage).only(code))
    curated = warehouse.curated.widened(columns(file_name=TEXT)).read()
    return registered_after(curated, cutoff_date).select(
        *[field.name for field in FIELDS], "file_name"
    )


def bulk_load(
    warehouse: Warehouse, stage: Stage | str, run_time: datetime | None = None
) -> Commit:
    """Create or replace the raw table from every record in the stage, regardless of age."""
    raw = warehouse.raw
    parent = warehouse.raw.latest()
    with scratch_scope(warehouse.spark):
        files = open_stage(warehouse.spark, stage).contents()
        loaded, malformed = _write_raw_records(
            files, run_time or now(), raw.new_folder()
        )
    counts = {"inserted": loaded.rows, "malformed": malformed.rows}
    outputs = {"malformed": malformed.folders}
    return raw.publish(
        parent, TableContent.of(loaded), outputs, counts, {"replaced": parent.version}
    )


def load_new_files(
    warehouse: Warehouse, stage: Stage | str, run_time: datetime | None = None
) -> Commit | None:
    """Append all records from files not yet in raw, and emit them as change feed inserts.

    Use this for late-arriving files that fall outside the incremental ingest's lookback window.
    """
    raw = warehouse.raw
    parent = warehouse.raw.latest()
    run_time = run_time or now()
    stage = open_stage(warehouse.spark, stage)
    with scratch_scope(warehouse.spark):
        new_files = materialize(
            absent_from(stage.listing().drop("size_bytes"), raw.read(), FILE_KEY)
        )
        loaded, malformed = _write_raw_records(
            stage.contents(new_files), run_time, raw.new_folder()
        )
    if not loaded.rows:
        return None
    (folder,) = loaded.folders
    change_folders, progress = warehouse.raw_feed.write_revision(
        parent, folder, run_time
    )
    key_bytes = raw.read_revision(folder).agg(broadcast_size(FILE_KEY)).first()[0]
    return raw.publish(
        parent,
        raw.revised(
            parent.content, StagedRevision(folder, {"inserted": loaded.rows}, key_bytes)
        ),
        {"changes": change_folders, "malformed": malformed.folders},
        {"inserted": loaded.rows, "malformed": malformed.rows},
        progress,
    )


def backfill(
    warehouse: Warehouse, run_time: datetime | None = None, strict: bool = False
) -> Commit:
    """Create or replace the curated table from every loadable document in the raw table.

    There is no deduplication or shuffle, and each row keeps its source file name. Documents without
    a key are counted. Unparseable documents are quarantined; with ``strict`` they fail the run
    instead, and nothing is committed.
    """
    curated = warehouse.curated
    parent = warehouse.curated.latest()
    raw_commit = warehouse.raw.latest()
    documents = warehouse.raw.read(raw_commit.content).withColumns(
        {
            "inserted_at": timestamp_ntz_literal(run_time or now()),
            "raw_load_timestamp": col("load_timestamp"),
        }
    )
    validation = validate_documents(flatten(documents), curated.new_folder(), strict)
    return curated.publish(
        parent,
        TableContent.of(validation.part),
        validation.outputs,
        {"inserted": validation.part.rows, **validation.counts},
        {"consumed": raw_commit.version, "replaced": parent.version},
    )


def seed_analysis(warehouse: Warehouse) -> Commit:
    """Insert businesses missing from the analysis table; the feed only carries changed ones."""
    analysis = warehouse.analysis
    return analysis.revise(
        build_seed_revision(analysis.read(), warehouse.curated.read())
    )


def _write_raw_records(
    files: DataFrame, run_time: datetime, folder: str
) -> tuple[Part, Part]:
    """Write the files' records as raw rows, with malformed lines in a separate partition."""
    is_record = col("line_kind") == "record"
    line = col("line_text")
    lines = split_lines(with_load_times(files, run_time)).filter(
        col("line_kind") != "blank"
    )
    output_df = with_outcome(lines, "inserted").withColumns(
        {
            "raw_data": when(is_record, strip(line)),
            "reason": when(~is_record, malformed_reason(line)),
            "line_text": when(~is_record, line),
        }
    )
    partitions = write_partitioned(
        output_df, folder, "line_kind", ("record", "malformed")
    )
    return partitions["record"], partitions["malformed"]
