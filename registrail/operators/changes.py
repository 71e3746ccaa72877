"""Change feeds: row images with ``change_id``, ``committed_at``, ``change_action``, ``is_update``.

Rows with the same ``committed_at`` form a commit. An update is a DELETE of the old image and an
INSERT of the new one. Every operator here aggregates to one row per key before joining back, so
the cost of a hot key stays linear in its row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from registrail.functions.times import timestamp_ntz_literal
from registrail.operators.keyed import latest_per_key, join_lookup, stack
from registrail.operators.ordered import next_non_null, scan, running_sum
from registrail.operators.upsert import OUTCOME
from registrail.schemas import CHANGE


def is_insert() -> Column:
    """Return whether a change is a new row image."""
    return col("change_action") == "INSERT"


def is_delete() -> Column:
    """Return whether a change is an old row image."""
    return col("change_action") == "DELETE"


def is_retraction() -> Column:
    """Return whether a row retracts the earlier change with the same ``change_id``."""
    return col("change_action") == "RETRACT"


def committed_after(changes: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the changes committed strictly after ``timestamp``."""
    return changes.filter(col("committed_at") > timestamp_ntz_literal(timestamp))


def revision_to_changes(revision: DataFrame, committed_at: datetime) -> DataFrame:
    """Convert a revision to a single commit of old and new images, without change ids."""
    outcome = col(OUTCOME)
    action = when(outcome.isin("inserted", "updated"), "INSERT").otherwise("DELETE")
    return (
        revision.filter(outcome != "unchanged")
        .select(
            timestamp_ntz_literal(committed_at).alias("committed_at"),
            action.alias("change_action"),
            outcome.isin("replaced", "updated").alias("is_update"),
            "*",
        )
        .drop(OUTCOME)
    )


def assign_change_ids(
    changes: DataFrame, order: Sequence[str], after: int
) -> DataFrame:
    """Fill in missing ``change_id`` values above ``after``, increasing by commit and ``order``.

    Ids are not consecutive, so each sorted partition can number its rows independently. Ties are
    broken by input position; otherwise all tied rows would go to one task. The changes must
    therefore be read directly from storage, so that a retried task sees the same row order.
    """
    new_id = monotonically_increasing_id() + (after + 1)
    change_id = (
        coalesce("change_id", new_id) if "change_id" in changes.columns else new_id
    )
    return (
        changes.withColumn("_place", monotonically_increasing_id())
        .orderBy("committed_at", "change_action", *order, "_place")
        .withColumn("change_id", change_id)
        .drop("_place")
    )


def drop_retracted(changes: DataFrame) -> DataFrame:
    """Drop retractions and the changes they retract."""
    retracted = changes.filter(is_retraction()).select("change_id")
    return changes.filter(~is_retraction()).join(retracted, "change_id", "left_anti")


def get_last_commit_inserts(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all new images in each key's last commit, or none if that commit only deletes."""
    last_commits = changes.groupBy(*keys).agg(
        F.max("committed_at").alias("committed_at")
    )
    return changes.filter(is_insert()).join(
        last_commits, [*keys, "committed_at"], "left_semi"
    )


def get_latest_change_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change in each key's last commit, preferring new images to old ones."""
    return latest_per_key(changes, keys, ["committed_at", is_insert(), "change_id"])


def pair_update_images(
    changes: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per updated key and commit, with ``columns`` in ``old`` and ``new`` structs."""
    image = struct("change_id", *columns)
    return (
        changes.filter("is_update")
        .groupBy(*keys, "committed_at")
        .agg(
            F.min(when(is_delete(), image)).alias("old"),
            F.max(when(is_insert(), image)).alias("new"),
        )
        .filter(isnotnull("old") & isnotnull("new"))
    )


def compute_net_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's old images from its first commit and new images from its last.

    ``is_update`` is set to whether the key has both. An insert followed by an update collapses to
    a single insert, and an insert followed by a delete produces no rows.
    """
    commit_ts = col("committed_at")
    starts_with_delete = F.min(when(is_delete(), commit_ts)).eqNullSafe(
        F.min(commit_ts)
    )
    ends_with_insert = F.max(when(is_insert(), commit_ts)).eqNullSafe(F.max(commit_ts))
    commit_bounds = changes.groupBy(*keys).agg(
        F.min(commit_ts).alias("_first"),
        F.max(commit_ts).alias("_last"),
        (starts_with_delete & ends_with_insert).alias("_both"),
    )
    is_net_change = (is_delete() & (commit_ts == col("_first"))) | (
        is_insert() & (commit_ts == col("_last"))
    )
    return (
        join_lookup(changes, commit_bounds, keys)
        .filter(is_net_change)
        .withColumn("is_update", col("_both"))
        .select(*changes.columns)
    )


def as_of(
    table: DataFrame, changes: DataFrame, keys: Sequence[str], timestamp: datetime
) -> DataFrame:
    """Reconstruct the table as of ``timestamp``; ``restored`` flags rows taken from old images."""
    later_changes = committed_after(changes, timestamp)
    first_commits = later_changes.groupBy(*keys).agg(
        F.min("committed_at").alias("committed_at")
    )
    unchanged = join_lookup(table, first_commits, keys, "left_anti")
    restored = later_changes.filter(is_delete()).join(
        first_commits, [*keys, "committed_at"], "left_semi"
    )
    return stack(
        rows.select(*table.columns, lit(is_restored).alias("restored"))
        for rows, is_restored in ((unchanged, False), (restored, True))
    )


def build_version_history(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build SCD Type 2 history: every version of each key, its validity period and end reason."""
    data_columns = [name for name in changes.columns if name not in CHANGE.names]
    commits = latest_per_key(
        changes, [*keys, "committed_at"], [is_insert(), "change_id"]
    )
    versions = scan(
        commits,
        keys,
        ["committed_at"],
        like=changes,
        version=running_sum(is_insert().cast("int")),
        valid_to=next_non_null(col("committed_at")),
        ended_by=next_non_null(when(is_insert(), "update").otherwise("delete")),
    )
    return versions.filter(is_insert()).select(
        *data_columns,
        col("version").cast("int"),
        col("committed_at").alias("valid_from"),
        "valid_to",
        "ended_by",
    )
