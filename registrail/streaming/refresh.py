"""Run the streaming hops individually on any stream, or all three as a pipeline."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from registrail.elt.hops import ingest
from registrail.elt.merges import (
    DEFAULT_TRACKING,
    INGEST_INTERVAL,
    LOOKBACK_DAYS,
    ChangeTrackingConfig,
)
from registrail.elt.warehouse import Warehouse
from registrail.functions.times import now
from registrail.operators.keyed import stack
from registrail.schemas import CURATED_TO_ANALYSIS, RAW_TO_CURATED, STAGE_TO_RAW
from registrail.sources.feeds import ChangeFeed
from registrail.sources.stage import Stage
from registrail.streaming.curate import CurateHop
from registrail.streaming.ingest import IngestHop
from registrail.streaming.replicate import ReplicateHop
from registrail.streaming.sink import POLL, Position, start_foreach_batch

Hop = IngestHop | CurateHop | ReplicateHop


def start_hop(
    hop: Hop, stream_df: DataFrame, trigger_interval: timedelta = POLL
) -> StreamingQuery:
    """Start or resume a hop on its input stream. Stop the query to suspend it."""
    return start_foreach_batch(
        stream_df,
        hop.table,
        lambda batch_df, position: _apply_and_log(hop, batch_df, position),
        trigger_interval,
    )


def follow_feed(
    hop: Hop, feed: ChangeFeed, trigger_interval: timedelta = POLL
) -> StreamingQuery:
    """Start or resume a hop that runs whenever the upstream table publishes changes."""

    def consume_changes(_: DataFrame, position: Position) -> None:
        changes_df, feed_progress = feed.pending(hop.table)
        if changes_df is not None:
            _apply_and_log(hop, changes_df, {**position, **feed_progress})

    return start_foreach_batch(
        feed.table.versions(), hop.table, consume_changes, trigger_interval, name="feed"
    )


def poll_stage(
    warehouse: Warehouse,
    stage: Stage | str,
    interval: timedelta = INGEST_INTERVAL,
    lookback_days: int = LOOKBACK_DAYS,
) -> StreamingQuery:
    """Run the batch ingest on a timer, since a file stream source would miss overwritten files."""

    def run_ingest(_: DataFrame, __: Position) -> None:
        run_time = now()
        warehouse.runs.track(
            STAGE_TO_RAW,
            run_time,
            lambda: ingest(warehouse, stage, run_time, lookback_days),
        )

    timer_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_foreach_batch(
        timer_df, warehouse.raw, run_ingest, interval, name="timer"
    )


class ContinuousRefresh:
    """Runs the three hops as streaming queries, linked only by the stored change feeds.

    ``source`` is a stream of uploads, or a stage to scan every ``interval``. An idle hop checks for
    new input every ``poll``; set this to several seconds on an object store.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        source: DataFrame | Stage | str,
        interval: timedelta = INGEST_INTERVAL,
        lookback_days: int = LOOKBACK_DAYS,
        tracking: ChangeTrackingConfig = DEFAULT_TRACKING,
        poll: timedelta = POLL,
    ):
        self.warehouse = warehouse
        self.source = source
        self.poll = poll
        self.ingest = IngestHop(warehouse, interval, lookback_days)
        # One run's loads can span several micro-batches, so change_id alone cannot order them.
        commit_order = [*warehouse.raw_feed.order, "change_id"]
        self.curate = CurateHop(
            warehouse, tracking, commit_order, self.ingest.journal.usual_lateness
        )
        # A business is deleted from the curated table only when its sole load is retracted.
        self.replicate = ReplicateHop(warehouse, follow_deletes=True)
        self._starters = {
            STAGE_TO_RAW: self._start_ingest,
            RAW_TO_CURATED: lambda: follow_feed(self.curate, warehouse.raw_feed, poll),
            CURATED_TO_ANALYSIS: lambda: follow_feed(
                self.replicate, warehouse.curated_feed, poll
            ),
        }
        self.running: dict[str, StreamingQuery] = {}

    def start(self) -> ContinuousRefresh:
        """Start any hops that are not running, each from its own checkpoint."""
        with ExitStack() as on_failure:
            on_failure.callback(self.stop)
            for hop_name in self._starters:
                self.resume(hop_name)
            on_failure.pop_all()
        return self

    def suspend(self, hop_name: str) -> None:
        """Stop only the named hop, such as "curated_to_analysis". Its input remains pending."""
        if hop_name not in self._starters:
            raise ValueError(
                f"There is no hop {hop_name!r}; choose from {', '.join(self._starters)}"
            )
        if hop_name in self.running:
            self.running.pop(hop_name).stop()

    def resume(self, hop_name: str) -> None:
        """Restart a suspended or failed hop, which processes its backlog exactly once."""
        if hop_name not in self.running or not self.running[hop_name].isActive:
            self.suspend(hop_name)
            self.running[hop_name] = self._starters[hop_name]()

    def run_all_but(self, excluded_hop: str | None) -> None:
        """Suspend ``excluded_hop``, if given, and resume any other hops that are not running."""
        if excluded_hop is not None:
            self.suspend(excluded_hop)
        for hop_name in self._starters:
            if hop_name != excluded_hop:
                self.resume(hop_name)

    def figures(self) -> DataFrame:
        """Return row_count, rewritten_rows and last_written metrics per table and country.

        Raw rows count as rewritten only with a streaming source, which tracks their load counts.
        """
        is_updated = isnotnull("updated_at")
        table_specs = {
            "raw": (self.ingest.table, col("loads") > 1, "load_timestamp"),
            "curated": (self.warehouse.curated, is_updated, "raw_load_timestamp"),
            "analysis": (self.warehouse.analysis, is_updated, "raw_load_timestamp"),
        }
        return stack(
            table.read()
            .groupBy(lit(name).alias("table_name"), "country")
            .agg(
                count("*").alias("row_count"),
                count_if(is_rewritten).alias("rewritten_rows"),
                F.max(timestamp_col).alias("last_written"),
            )
            for name, (table, is_rewritten, timestamp_col) in table_specs.items()
        )

    def catch_up(self) -> None:
        """Block until running hops have processed all available input. Skips timer-based ingest."""
        for hop_name in self._starters:
            is_timer = hop_name == STAGE_TO_RAW and not isinstance(
                self.source, DataFrame
            )
            if hop_name in self.running and not is_timer:
                self.running[hop_name].processAllAvailable()

    def check(self) -> None:
        """Raise the exception of a failed hop, if any. Other hops keep running until stopped."""
        for query in self.running.values():
            if (error := query.exception()) is not None:
                raise error

    def stop(self) -> None:
        """Suspend all hops. Pending input is processed after the next ``start``."""
        for hop_name in self._starters:
            self.suspend(hop_name)

    def __enter__(self) -> ContinuousRefresh:
        return self.start()

    def __exit__(self, *_: object) -> None:
        self.stop()

    def _start_ingest(self) -> StreamingQuery:
        hop = self.ingest
        if isinstance(self.source, DataFrame):
            return start_hop(hop, self.source, self.poll)
        return poll_stage(self.warehouse, self.source, hop.interval, hop.lookback_days)


def _apply_and_log(hop: Hop, batch_df: DataFrame, position: Position) -> None:
    hop.warehouse.runs.track(
        hop.task_name, now(), lambda: hop.apply(batch_df, position)
    )
