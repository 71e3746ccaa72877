"""Apply events in event-time order, regardless of arrival order.

Whether an event changes a row depends on the preceding event, so a late event can alter the effect
of events already applied. Each batch's events are therefore stored in a journal. A batch newer than
all journaled events is applied directly. Otherwise, the affected keys are recomputed from a
*restore point*: a snapshot of the table with all events before a given time applied.

The restore point lags the stream by the expected lateness, which bounds the work per batch no
matter how long the job has run. Events that exceed the expected lateness cost more but are not
dropped: they are replayed from an older restore point.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict
from datetime import datetime, timedelta
from itertools import takewhile
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from registrail.functions.times import timestamp_ntz_literal
from registrail.operators.keyed import absent_from, hint_build_side, stack
from registrail.operators.upsert import (
    OUTCOME,
    current_rows,
    diff_snapshots,
    with_outcome,
)
from registrail.sources.files import read_folders
from registrail.sources.scratch import materialize
from registrail.sources.tables import Commit, TableContent, Table

RECENT_RESTORE_POINTS = 3


class RestorePoint(NamedTuple):
    """A table snapshot with exactly the events before ``time`` applied."""

    time: datetime
    content: TableContent


class JournalState(NamedTuple):
    """The restore points, oldest first, and the maximum event time seen so far."""

    points: list[RestorePoint]
    through: datetime


class ReplayPlan(NamedTuple):
    """The recomputation for a batch: apply ``events`` to ``rows`` for the affected ``keys``.

    Event times range from ``since`` to ``through``. Only table versions later than
    ``after_version`` have ingested events in that range.
    """

    keys: DataFrame
    rows: DataFrame
    events: DataFrame
    since: datetime
    through: datetime
    after_version: int
    from_current_rows: bool
    progress: dict[str, Any]


class Journal:
    """A table's event log. Each commit publishes its batch's events as the ``journal`` output.

    ``fold(rows, events)`` returns the revision produced by applying the events to the rows.
    """

    def __init__(
        self,
        table: Table,
        schema: StructType,
        time_column: str,
        fold: Callable[[DataFrame, DataFrame], DataFrame],
        usual_lateness: timedelta,
    ):
        self.table = table
        self.schema = schema
        self.time_column = time_column
        self.fold = fold
        self.usual_lateness = usual_lateness

    def rewind(self, parent: Commit, folders: list[str]) -> ReplayPlan:
        """Build the replay plan for the events that were just written to ``folders``."""
        new_events = read_folders(self.table.spark, folders, self.schema)
        earliest, latest = new_events.agg(
            F.min(self.time_column), F.max(self.time_column)
        ).first()
        keys = new_events.select(*self.table.keys).distinct()
        prev_state = _deserialize_state(parent)
        if prev_state is None:
            state = JournalState([RestorePoint(datetime.min, parent.content)], latest)
        else:
            state = JournalState(
                self._restore_points(parent, earliest), max(prev_state.through, latest)
            )
        in_order_plan = ReplayPlan(
            keys=keys,
            rows=self.table.read(parent.content, keys_in=keys),
            events=new_events,
            since=earliest,
            through=state.through,
            after_version=parent.version,
            from_current_rows=True,
            progress=_serialize_state(state),
        )
        if prev_state is None or earliest > prev_state.through:
            return in_order_plan
        since, content = state.points[-1]
        commits = self._commits_reaching(parent, since)
        keys = materialize(keys)
        prior_events = self._events(commits, since).join(
            keys, self.table.keys, "left_semi"
        )
        return in_order_plan._replace(
            keys=keys,
            rows=materialize(self.table.read(content, keys_in=keys)),
            events=new_events.unionByName(prior_events),
            since=since,
            after_version=parent.version - len(commits),
            from_current_rows=False,
        )

    def correction(
        self, parent: Commit, plan: ReplayPlan, revision: DataFrame
    ) -> DataFrame:
        """Rebase a revision of the plan's rows onto the current table."""
        if plan.from_current_rows:
            return revision
        table = self.table
        recomputed_df = self._applied(plan.rows, revision)
        current_df = materialize(table.read(parent.content, keys_in=plan.keys))
        return diff_snapshots(current_df, recomputed_df, table.keys)

    def unchanged(self, parent: Commit) -> dict[str, Any]:
        """Return the progress metadata to publish for an empty batch."""
        return _serialize_state(_deserialize_state(parent))

    def _restore_points(self, parent: Commit, earliest: datetime) -> list[RestorePoint]:
        """Return the restore points still valid for an event at ``earliest``, adding one if due."""
        points, max_event_time = _deserialize_state(parent)
        initial, *recent = [point for point in points if point.time <= earliest]
        last_point = recent[-1] if recent else initial
        cutoff = min(max_event_time - self.usual_lateness, earliest)
        if cutoff - last_point.time > self.usual_lateness:
            recent.append(
                RestorePoint(cutoff, self._content_before(cutoff, parent, last_point))
            )
        return [initial, *recent[-RECENT_RESTORE_POINTS:]]

    def _content_before(
        self, cutoff: datetime, parent: Commit, last_point: RestorePoint
    ) -> TableContent:
        """Build a table snapshot with only the events before ``cutoff`` applied.

        Keys with no events at or after the cutoff keep their current rows. Only the remaining keys
        are recomputed, starting from ``last_point``.
        """
        table = self.table
        later_events = self._events(self._commits_reaching(parent, cutoff), cutoff)
        keys = materialize(later_events.select(*table.keys).distinct())
        events = (
            self._events(
                self._commits_reaching(parent, last_point.time), last_point.time
            )
            .filter(col(self.time_column) < timestamp_ntz_literal(cutoff))
            .join(hint_build_side(keys), table.keys, "left_semi")
        )
        base_df = materialize(table.read(last_point.content, keys_in=keys))
        restored_df = with_outcome(
            self._applied(base_df, self.fold(base_df, events)), "unchanged"
        )
        deleted_df = with_outcome(table.read(parent.content, keys_in=keys), "deleted")
        return table.revised(
            parent.content, table.write_revision(stack([deleted_df, restored_df]))
        )

    def _applied(self, base_df: DataFrame, revision: DataFrame) -> DataFrame:
        revision = materialize(revision.select(*self.table.schema.names, OUTCOME))
        return stack(
            [current_rows(revision), absent_from(base_df, revision, self.table.keys)]
        )

    def _commits_reaching(self, parent: Commit, since: datetime) -> list[Commit]:
        """Return the recent commits that may contain events at or after ``since``."""

        def may_contain_events(commit: Commit) -> bool:
            state = _deserialize_state(commit)
            return state is not None and state.through >= since

        return list(
            takewhile(may_contain_events, self.table.commits(through=parent.version))
        )

    def _events(self, commits: list[Commit], since: datetime) -> DataFrame:
        folders = [folder for commit in commits for folder in commit.outputs["journal"]]
        events = read_folders(self.table.spark, folders, self.schema)
        return events.filter(col(self.time_column) >= timestamp_ntz_literal(since))


def _serialize_state(state: JournalState | None) -> dict[str, Any]:
    if state is None:
        return {"journal": None}
    points = [(point.time.isoformat(), asdict(point.content)) for point in state.points]
    return {"journal": {"points": points, "through": state.through.isoformat()}}


def _deserialize_state(commit: Commit) -> JournalState | None:
    """Return a commit's journal state, if any. A commit by any other job resets the journal."""
    serialized = commit.progress.get("journal") if "journal" in commit.outputs else None
    if serialized is None:
        return None
    points = [
        RestorePoint(datetime.fromisoformat(timestamp), TableContent(**content))
        for timestamp, content in serialized["points"]
    ]
    return JournalState(points, datetime.fromisoformat(serialized["through"]))
