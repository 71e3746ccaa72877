"""Run history for pipeline tasks, in the schema used by the monitoring reports."""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from registrail.functions.times import now
from registrail.schemas import BIGINT, TASK_RUNS, columns, combine_schemas
from registrail.session import format_error
from registrail.sources.files import Location, empty, unique_path
from registrail.sources.tables import Commit

RUNS = combine_schemas(TASK_RUNS, columns(rows_rejected=BIGINT))
REJECTION_REASONS = ("malformed", "recordless", "keyless", "unreadable")
# Stopping a streaming query interrupts its thread and cancels its Spark jobs.
INTERRUPTION_PATTERN = re.compile(
    r"Interrupted\w*Exception|ClosedByInterruptException|SPARK_JOB_CANCELLED"
)


class RunLog:
    """A log stored as one small JSON file per run, so concurrent tasks never contend for it."""

    def __init__(self, spark: SparkSession, path: str, deployment_id: int = 1):
        self.spark = spark
        self.path = path
        self.deployment_id = deployment_id

    def track(
        self,
        task_name: str,
        scheduled_time: datetime,
        task_fn: Callable[[], Commit | None],
    ) -> Commit | None:
        """Run a task and log its outcome.

        The run is SKIPPED if it had nothing to publish, CANCELLED if its job was suspended mid-run,
        and FAILED if it raised for any other reason.
        """
        run = {
            "run_id": time.time_ns(),
            "deployment_id": self.deployment_id,
            "task_name": task_name,
            "scheduled_time": scheduled_time,
        }
        started_run = {**run, "started_at": now()}
        try:
            commit = task_fn()
        except Exception as error:
            message = format_error(error)
            state = "CANCELLED" if INTERRUPTION_PATTERN.search(message) else "FAILED"
            self._add(
                **started_run,
                completed_at=now(),
                run_state=state,
                error_message=message,
            )
            raise
        if commit is None:
            self._add(**run, run_state="SKIPPED")
        else:
            self._add(
                **started_run,
                completed_at=now(),
                run_state="SUCCEEDED",
                rows_inserted=commit.counts.get("inserted", 0),
                rows_updated=commit.counts.get("updated", 0),
                rows_rejected=sum(
                    commit.counts.get(reason, 0) for reason in REJECTION_REASONS
                ),
            )
        return commit

    def read(self) -> DataFrame:
        """Read all logged runs."""
        if not Location(self.spark, self.path).exists():
            return empty(self.spark, RUNS)
        return self.spark.read.schema(RUNS).json(self.path)

    def _add(self, **run: object) -> None:
        run_json = json.dumps(run, default=datetime.isoformat)
        Location(self.spark, f"{unique_path(self.path)}.json").publish_text(run_json)
