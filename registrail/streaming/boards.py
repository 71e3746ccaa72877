"""Streaming dashboard tables over the uploads, change feed, run history and query log.

None of them sets a watermark, so every row is counted exactly once, however late it arrives. Each
class exposes its output ``table`` and a ``start`` method that starts or resumes its query.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, octet_length, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from registrail.elt.merges import INGEST_INTERVAL, LOOKBACK_DAYS
from registrail.functions.times import floor_to_interval, within_lookback
from registrail.operators.changes import is_delete, is_insert
from registrail.operators.keyed import stack
from registrail.questions.memory import extract_entries, get_latest_entries
from registrail.questions.prompts import needs_repair
from registrail.reports.runs import HOP_KEY, summarize_health, filter_health_runs
from registrail.schemas import BIGINT, INT, TASK_RUNS, TEXT, TIME, TURN_KEY, columns
from registrail.sources.scratch import materialize
from registrail.sources.tables import Table
from registrail.streaming.sink import Position, deduplicate_stream, start_foreach_batch


class _Dashboard:
    schema: StructType
    keys: list[str]

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, self.schema, self.keys)

    def read(self) -> DataFrame:
        """Read the dashboard table as of the last committed micro-batch."""
        return self.table.read()


class UploadWindows(_Dashboard):
    """Upload counts (total, stale and future-dated) and bytes per country and ingest window."""

    keys = ["country", "window_start"]
    schema = columns(
        country=TEXT,
        window_start=TIME,
        uploads=BIGINT,
        total_bytes=BIGINT,
        stale_uploads=BIGINT,
        future_uploads=BIGINT,
    )

    def start(
        self,
        uploads_df: DataFrame,
        interval: timedelta = INGEST_INTERVAL,
        lookback_days: int = LOOKBACK_DAYS,
    ) -> StreamingQuery:
        landed_at = col("landed_at")
        modified_at = col("last_modified")
        metrics_df = uploads_df.select(
            "upload_id",
            "country",
            floor_to_interval(landed_at, interval).alias("window_start"),
            lit(1).alias("uploads"),
            octet_length("file_text").alias("total_bytes"),
            (~within_lookback(modified_at, landed_at, lookback_days))
            .cast("int")
            .alias("stale_uploads"),
            (modified_at > landed_at).cast("int").alias("future_uploads"),
        )
        return start_foreach_batch(
            deduplicate_stream(metrics_df), self.table, self._add
        )

    def _add(self, metrics_df: DataFrame, position: Position) -> None:
        sums = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        increments_df = materialize(metrics_df.groupBy(*self.keys).agg(*sums))
        totals_df = (
            stack([self.table.read(keys_in=increments_df), increments_df])
            .groupBy(*self.keys)
            .agg(*sums)
        )
        self.table.revise(totals_df, position)


class StatusCounts(_Dashboard):
    """Net change in business count per country and status, derived only from the change feed."""

    keys = ["country", "status"]
    schema = columns(
        country=TEXT,
        status=TEXT,
        entered=BIGINT,
        exited=BIGINT,
        net_change=BIGINT,
        last_change_at=TIME,
    )

    def start(self, changes_df: DataFrame) -> StreamingQuery:
        entered = count_if(is_insert())
        exited = count_if(is_delete())
        counts_df = changes_df.groupBy(*self.keys).agg(
            entered.alias("entered"),
            exited.alias("exited"),
            (entered - exited).alias("net_change"),
            F.max("committed_at").alias("last_change_at"),
        )
        return start_foreach_batch(counts_df, self.table, self.table.revise)


class RepairPairs(_Dashboard):
    """Failed SQL statements paired with any repair attempt logged within the allowed delay.

    A failure is emitted immediately with outcome "missing" and updated when its repair arrives. A
    stream-stream outer join would require a watermark, which would delay the most recent failures
    and drop late repairs.
    """

    keys = TURN_KEY
    schema = columns(
        session_id=BIGINT,
        turn=BIGINT,
        failed_at=TIME,
        outcome=TEXT,
        repair_sql=TEXT,
        repair_at=TIME,
    )

    def start(
        self, log_df: DataFrame, max_delay: timedelta = timedelta(minutes=10)
    ) -> StreamingQuery:
        is_repair = col("attempt") == 2
        failed_at = col("failed_at")
        turns_df = (
            log_df.filter(needs_repair() | is_repair)
            .groupBy(*self.keys)
            .agg(
                F.max(when(~is_repair, col("logged_at"))).alias("failed_at"),
                F.max(when(is_repair, struct("logged_at", "ok", "sql_text"))).alias(
                    "second"
                ),
            )
        )
        is_in_window = col("second.logged_at").between(
            failed_at, failed_at + lit(max_delay)
        )
        repair = when(is_in_window, col("second"))
        outcome = (
            when(repair.isNull(), "missing")
            .when(repair.ok, "repaired")
            .when(repair.sql_text.isNull(), "no_fix")
            .otherwise("failed_again")
        )
        pairs_df = turns_df.filter(failed_at.isNotNull()).withColumns(
            {
                "outcome": outcome,
                "repair_sql": repair.sql_text,
                "repair_at": repair.logged_at,
            }
        )
        return start_foreach_batch(pairs_df, self.table, self.table.revise)


class TaskHealth(_Dashboard):
    """Latest state, last success and subsequent failure count per deployment and hop.

    A late-arriving success can fall between known failures, so runs that can still affect the
    result are stored in a separate state table. Reprocessing a run is idempotent.
    """

    keys = HOP_KEY
    schema = columns(
        deployment_id=BIGINT,
        task_name=TEXT,
        last_run_id=BIGINT,
        last_state=TEXT,
        last_success_at=TIME,
        failures_since=BIGINT,
        last_error=TEXT,
    )

    def start(self, runs_df: DataFrame) -> StreamingQuery:
        state_table = Table(
            self.table.spark, f"{self.table.path}/kept_runs", TASK_RUNS, HOP_KEY
        )

        def process_batch(batch_df: DataFrame, position: Position) -> None:
            existing_df = state_table.read(keys_in=batch_df.select(*HOP_KEY).distinct())
            state_df = materialize(
                filter_health_runs(
                    stack([existing_df, batch_df.select(*TASK_RUNS.names)])
                )
            )
            state_table.revise(state_df)
            self.table.revise(summarize_health(state_df), position)

        return start_foreach_batch(runs_df, self.table, process_batch)


class SessionMemory(_Dashboard):
    """Conversation history for each session's next question. The table is the only state."""

    keys = ["session_id"]
    schema = columns(
        session_id=BIGINT,
        slot=INT,
        turn=BIGINT,
        attempt=INT,
        question=TEXT,
        sql_text=TEXT,
        preview=TEXT,
    )

    def start(self, log_df: DataFrame, sessions_df: DataFrame) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, position: Position) -> None:
            existing_df = self.table.read(
                keys_in=batch_df.select(*self.keys).distinct()
            ).drop("slot")
            entries_df = stack([existing_df, extract_entries(batch_df)])
            self.table.revise(get_latest_entries(entries_df, sessions_df), position)

        return start_foreach_batch(log_df, self.table, process_batch)
