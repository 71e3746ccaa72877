"""Write a stream to a published table, applying each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from registrail.sources.scratch import scratch_scope
from registrail.sources.tables import Table

Position = dict[str, Any]

# Default trigger interval: how often an idle query polls for new rows.
POLL = timedelta(milliseconds=100)


def start_foreach_batch(
    stream: DataFrame,
    table: Table,
    apply_batch: Callable[[DataFrame, Position], object],
    trigger_interval: timedelta = POLL,
    name: str = "stream",
) -> StreamingQuery:
    """Start or resume a query that calls ``apply_batch(batch, position)`` on each micro-batch.

    ``apply_batch`` must commit the position together with its rows. If the job stops between that
    commit and Spark's checkpoint, Spark replays the batch and the position is used to skip it.
    The returned query can be stopped and resumed. Its checkpoint is stored under the table path,
    keyed by ``name``.
    """

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= table.latest().progress.get(f"{name}_batch", -1):
            # Upstream stateful operators only commit their state if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(table.spark):
            apply_batch(batch, {f"{name}_batch": batch_id})

    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(apply_once)
        .option("checkpointLocation", f"{table.path}/checkpoints/{name}")
        .trigger(
            processingTime=f"{trigger_interval // timedelta(milliseconds=1)} milliseconds"
        )
        .start()
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all copies of a row to one task, whereas an aggregation
    combines them map-side. In a stream, ``current_timestamp`` is the batch timestamp, which stays
    the same on replay.
    """
    return (
        stream.withColumn("_batch", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def drain(query: StreamingQuery) -> None:
    """Process all available data, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
