"""Streaming job for the first hop: ingest uploads into the raw table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from registrail.elt.merges import INGEST_INTERVAL, LOOKBACK_DAYS
from registrail.elt.warehouse import Warehouse
from registrail.functions.times import (
    ceil_to_interval,
    timestamp_ntz_literal,
    within_lookback,
)
from registrail.operators.changes import drop_retracted
from registrail.operators.keyed import latest_per_key, null_safe_anti_join, stack
from registrail.operators.ordered import (
    next_non_null,
    previous_non_null,
    scan,
    running_sum,
)
from registrail.operators.records import extract_first_record
from registrail.operators.upsert import OUTCOME
from registrail.schemas import (
    BIGINT,
    FILE_KEY,
    RAW,
    STAGE_TO_RAW,
    TIME,
    UPLOAD_ORDER,
    columns,
    combine_schemas,
)
from registrail.sources.files import HIGH_COMPRESSION_CODEC, write_part
from registrail.sources.scratch import materialize
from registrail.sources.tables import Commit
from registrail.streaming.replay import Journal, ReplayPlan
from registrail.streaming.sink import Position

# Schema of an upload as a candidate raw row; raw_data is null if its ingest run would skip it.
LOAD_CANDIDATES = combine_schemas(RAW, columns(landed_at=TIME, upload_id=BIGINT))


class IngestHop:
    """Maintains the raw table as if a batch ingest ran at every ``interval`` boundary.

    Each run considers the latest upload of each file that landed by its scheduled time. It loads
    the upload's first record if the file was modified within the lookback window and is either new
    or has a different modification time from the stored row. Each loaded file has one row, and
    ``loads`` counts how many times it has been loaded.

    The table is up to date after every micro-batch, even one that ends mid-interval. If a later
    upload invalidates a load, that load is rolled back and retracted in the change feed.
    """

    task_name = STAGE_TO_RAW

    def __init__(
        self,
        warehouse: Warehouse,
        interval: timedelta = INGEST_INTERVAL,
        lookback_days: int = LOOKBACK_DAYS,
        usual_lateness: timedelta = timedelta(hours=1),
    ):
        self.warehouse = warehouse
        self.table = warehouse.raw.widened(columns(loads=BIGINT))
        self.interval = interval
        self.lookback_days = lookback_days
        self.journal = Journal(
            self.table, LOAD_CANDIDATES, "load_timestamp", after_runs, usual_lateness
        )

    def apply(self, uploads_df: DataFrame, position: Position) -> Commit | None:
        """Process and commit one micro-batch of uploads. Return None if it is empty."""
        table, parent = self.table, self.table.latest()
        candidates = write_part(self._offers(uploads_df), table.new_folder())
        if not candidates.rows:
            return None
        replay_plan = self.journal.rewind(parent, candidates.folders)
        versions_df = materialize(
            build_file_versions(replay_plan.rows, replay_plan.events),
            HIGH_COMPRESSION_CODEC,
        )
        change_folders, feed_progress = self.warehouse.raw_feed.write(
            parent, self._news(versions_df, replay_plan)
        )
        revision_df = versions_df.filter(isnull("replaced_at"))
        staged = table.write_revision(
            self.journal.correction(parent, replay_plan, revision_df)
        )
        return table.publish(
            parent,
            table.revised(parent.content, staged),
            {"journal": candidates.folders, "changes": change_folders},
            staged.counts,
            {**position, **replay_plan.progress, **feed_progress},
        )

    def _offers(self, uploads_df: DataFrame) -> DataFrame:
        load_timestamp = ceil_to_interval(col("landed_at"), self.interval)
        is_recent = within_lookback(
            col("last_modified"), load_timestamp, self.lookback_days
        )
        return uploads_df.select(
            *FILE_KEY,
            col("last_modified").alias("s3_last_modified"),
            load_timestamp.alias("load_timestamp"),
            when(is_recent, extract_first_record(col("file_text"))).alias("raw_data"),
            *UPLOAD_ORDER,
        )

    def _news(self, versions_df: DataFrame, replay_plan: ReplayPlan) -> DataFrame:
        """Return changes missing from the feed, plus retractions for those no longer valid."""
        expected_df = _build_change_images(versions_df)
        if replay_plan.from_current_rows:
            return expected_df
        published_df = drop_retracted(
            self.warehouse.raw_feed.read(after=replay_plan.after_version)
            .filter(col("committed_at") >= timestamp_ntz_literal(replay_plan.since))
            .join(replay_plan.keys, FILE_KEY, "left_semi")
        )
        obsolete_df = null_safe_anti_join(
            published_df, expected_df.distinct(), expected_df.columns
        )
        missing_df = null_safe_anti_join(
            expected_df, published_df.drop("change_id").distinct(), expected_df.columns
        )
        return materialize(
            stack([missing_df, obsolete_df.withColumn("change_action", lit("RETRACT"))])
        )


def after_runs(stored: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the revision produced by the ingest runs: the latest load of each file they load."""
    latest_df = latest_per_key(
        _select_stored_and_loaded(stored, offers),
        FILE_KEY,
        ["is_load", "load_timestamp"],
        loads=count_if("is_load") + zeroifnull(F.max("stored_loads")),
        was_stored=bool_or(~col("is_load")),
    )
    outcome = when(col("was_stored"), "updated").otherwise("inserted")
    return _with_documents(latest_df.filter("is_load"), offers).withColumn(
        OUTCOME, outcome
    )


def build_file_versions(stored: DataFrame, offers: DataFrame) -> DataFrame:
    """Return every version of each file's row across the runs, with its ``replaced_at`` time."""
    is_load = col("is_load")
    versions_df = scan(
        _select_stored_and_loaded(stored, offers),
        FILE_KEY,
        ["is_load", "load_timestamp"],
        like=_mark_as_loads(offers),
        new_loads=running_sum(is_load.cast("bigint")),
        old_loads=previous_non_null(col("stored_loads")),
        replaced_at=next_non_null(when(is_load, col("load_timestamp"))),
    )
    outcome = (
        when(~is_load, "unchanged")
        .when(isnull("old_loads"), "inserted")
        .otherwise("updated")
    )
    load_count = col("new_loads") + coalesce("stored_loads", "old_loads", lit(0))
    return _with_documents(versions_df, offers).withColumns(
        {"loads": load_count, OUTCOME: outcome}
    )


def _select_stored_and_loaded(stored: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the stored rows and the candidates to load, omitting the candidates' payloads."""
    metadata_df = offers.withColumn("is_load", isnotnull("raw_data")).drop("raw_data")
    eligible_df = latest_per_key(
        metadata_df, [*FILE_KEY, "load_timestamp"], UPLOAD_ORDER
    ).filter("is_load")
    existing_df = stored.withColumns(
        {"is_load": lit(False), "stored_loads": coalesce("loads", lit(1))}
    ).drop("loads")
    # Skipped candidates match the stored modification time, so the previous row always provides it.
    history_df = scan(
        stack([existing_df, eligible_df]),
        FILE_KEY,
        ["is_load", "load_timestamp", "s3_last_modified"],
        like=_mark_as_loads(offers),
        stored_time=previous_non_null(col("s3_last_modified")),
    )
    is_unmodified = col("s3_last_modified").eqNullSafe(col("stored_time"))
    return history_df.filter(~(col("is_load") & is_unmodified)).drop("stored_time")


def _mark_as_loads(offers: DataFrame) -> DataFrame:
    return offers.withColumn("is_load", lit(True))


def _with_documents(versions_df: DataFrame, offers: DataFrame) -> DataFrame:
    """Join the ``raw_data`` payload back onto the newly loaded rows in ``versions_df``."""
    documents_df = (
        offers.filter(isnotnull("raw_data"))
        .groupBy("upload_id")
        .agg(any_value("raw_data").alias("offered"))
    )
    payload = when(col("is_load"), col("offered")).otherwise(col("raw_data"))
    # Stored rows have no upload_id. Salt the null join keys with an arbitrary value to avoid skew.
    return (
        versions_df.withColumn("upload_id", coalesce("upload_id", xxhash64(*RAW.names)))
        .join(documents_df, "upload_id", "left")
        .withColumn("raw_data", payload)
        .drop("offered", "upload_id")
    )


def _build_change_images(versions_df: DataFrame) -> DataFrame:
    """Build CDC rows: a post-image when a row is loaded and a pre-image when it is replaced."""
    inserts_df = versions_df.filter("is_load").select(
        col("load_timestamp").alias("committed_at"),
        lit("INSERT").alias("change_action"),
        (col("loads") > 1).alias("is_update"),
        *RAW.names,
    )
    deletes_df = versions_df.filter(isnotnull("replaced_at")).select(
        col("replaced_at").alias("committed_at"),
        lit("DELETE").alias("change_action"),
        lit(True).alias("is_update"),
        *RAW.names,
    )
    return inserts_df.unionByName(deletes_df)
