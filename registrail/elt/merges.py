"""Merge logic for the raw, curated and analysis tables, as functions that return a revision."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from registrail.functions.comparison import coalesce_with_sentinel
from registrail.functions.times import timestamp_ntz_literal, within_lookback
from registrail.operators.changes import is_insert
from registrail.operators.keyed import absent_from, latest_per_key, join_lookup
from registrail.operators.upsert import (
    OUTCOME,
    incoming,
    overwrite,
    upsert,
    with_outcome,
)
from registrail.schemas import (
    BUSINESS_KEY,
    CHANGE_ORDER,
    CURATED,
    FILE_KEY,
    TRACKED_COLUMNS,
    VALUE_COLUMNS,
)

# Default ingest interval, and lookback window on file modification time.
INGEST_INTERVAL = timedelta(minutes=5)
LOOKBACK_DAYS = 7


@dataclass(frozen=True)
class ChangeTrackingConfig:
    """Controls which columns the curated merge compares and writes, and how it compares nulls.

    By default nulls are coalesced to a sentinel, so ``verified`` going from null to false is not
    detected, and ``entity_uuid`` is never written. ``EXACT_TRACKING`` corrects both.
    """

    columns: Sequence[str] = TRACKED_COLUMNS
    null_safe: bool = False

    def comparable(self, get_column: Callable[[str], Column] = col) -> Column:
        """Return the struct of tracked columns that the merge uses to compare rows."""

        def comparison_value(name: str) -> Column:
            value = get_column(name)
            return (
                value
                if self.null_safe
                else coalesce_with_sentinel(value, CURATED[name].dataType)
            )

        return struct(*[comparison_value(name).alias(name) for name in self.columns])

    def differs(self) -> Column:
        """Return the upsert condition that is true when the target and source rows differ."""
        return self.comparable() != self.comparable(incoming)

    def update(self, timestamp: Column) -> dict[str, Column]:
        """Return the column assignments for an update at ``timestamp``."""
        assignments = {name: incoming(name) for name in self.columns}
        return {**assignments, "updated_at": timestamp, "raw_load_timestamp": timestamp}

    def insert(self, timestamp: Column) -> dict[str, Column]:
        """Return the column assignments for an insert at ``timestamp``."""
        assignments = {name: incoming(name) for name in self.columns}
        return {
            **assignments,
            "inserted_at": timestamp,
            "raw_load_timestamp": timestamp,
        }


DEFAULT_TRACKING = ChangeTrackingConfig()
EXACT_TRACKING = ChangeTrackingConfig(VALUE_COLUMNS, null_safe=True)


def recent_files(
    listing: DataFrame, run_time: datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the files modified within the lookback window. Older files require a bulk load."""
    return listing.filter(
        within_lookback(
            col("last_modified"), timestamp_ntz_literal(run_time), lookback_days
        )
    )


def find_files_to_load(listing: DataFrame, raw: DataFrame) -> DataFrame:
    """Return files that are new or have at least one raw row with a different modification time.

    Only metadata is compared, so files that were already ingested are never reopened.
    Only the raw rows of listed files are aggregated.
    """
    matched_df = raw.join(listing.select(*FILE_KEY), FILE_KEY, "left_semi")
    loaded_files = matched_df.groupBy(*FILE_KEY).agg(
        F.min("s3_last_modified").alias("oldest"),
        F.max("s3_last_modified").alias("newest"),
        lit(True).alias("is_stored"),
    )
    modified = col("last_modified")
    needs_load = (
        isnull("is_stored") | (col("oldest") != modified) | (col("newest") != modified)
    )
    return (
        listing.join(loaded_files, FILE_KEY, "left")
        .filter(needs_load)
        .select(*listing.columns)
    )


def with_load_times(files: DataFrame, run_time: datetime) -> DataFrame:
    """Rename ``last_modified`` to ``s3_last_modified`` and add ``load_timestamp``."""
    renamed_df = files.withColumnRenamed("last_modified", "s3_last_modified")
    return renamed_df.withColumn("load_timestamp", timestamp_ntz_literal(run_time))


def build_raw_revision(raw: DataFrame, source_df: DataFrame) -> DataFrame:
    """Insert new files, and overwrite rows whose modification time differs in either direction."""
    mtime_changed = col("s3_last_modified") != incoming("s3_last_modified")
    return overwrite(raw, source_df, FILE_KEY, when=mtime_changed)


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest parsed document per business key in a batch of raw changes."""
    projected_df = documents.select(*BUSINESS_KEY, *CHANGE_ORDER, *VALUE_COLUMNS)
    return latest_per_key(projected_df, BUSINESS_KEY, CHANGE_ORDER)


def build_curated_revision(
    curated: DataFrame,
    source_df: DataFrame,
    run_time: datetime,
    tracking: ChangeTrackingConfig = DEFAULT_TRACKING,
) -> DataFrame:
    """Insert new businesses and update rows with tracked changes, setting the audit timestamps."""
    return upsert(
        curated,
        source_df,
        BUSINESS_KEY,
        when=tracking.differs(),
        update=tracking.update(timestamp_ntz_literal(run_time)),
        insert=tracking.insert(timestamp_ntz_literal(run_time)),
    )


def analysis_revision(analysis: DataFrame, final_changes: DataFrame) -> DataFrame:
    """Upsert each post-image, overwriting all rows with its business key. Deletes are ignored."""
    return overwrite(analysis, final_changes.filter(is_insert()), BUSINESS_KEY)


def mirror_revision(analysis: DataFrame, final_changes: DataFrame) -> DataFrame:
    """Keep exactly one row per changed business, and remove deleted businesses."""
    existing_keys = (
        analysis.select(*BUSINESS_KEY).distinct().withColumn("is_stored", lit(True))
    )
    outcome = (
        when(is_insert() & col("is_stored"), "updated")
        .when(is_insert(), "inserted")
        .when(col("is_stored"), "deleted")
    )
    return (
        final_changes.join(existing_keys, BUSINESS_KEY, "left")
        .select(*analysis.columns, outcome.alias(OUTCOME))
        .filter(col(OUTCOME).isNotNull())
    )


def deduplicate_businesses(curated: DataFrame) -> DataFrame:
    """Return the last written row per business key, with the key's row count as ``copies``."""
    non_key_columns = [name for name in CURATED.names if name not in BUSINESS_KEY]
    # Break ties by the greatest value in each column in turn, so the sort key holds the whole row.
    sort_key = struct(
        coalesce("updated_at", "inserted_at").alias("written_at"), *non_key_columns
    )
    return (
        curated.groupBy(*BUSINESS_KEY)
        .agg(F.max(sort_key).alias("kept"), count("*").alias("copies"))
        .select(*BUSINESS_KEY, "kept.*", "copies")
        .drop("written_at")
    )


def build_seed_revision(analysis: DataFrame, curated: DataFrame) -> DataFrame:
    """Insert one row for each curated business missing from the analysis table."""
    missing_df = absent_from(deduplicate_businesses(curated), analysis, BUSINESS_KEY)
    return with_outcome(missing_df.drop("copies"), "inserted")


def find_column_differences(
    curated: DataFrame,
    source_df: DataFrame,
    tracking: ChangeTrackingConfig = DEFAULT_TRACKING,
) -> DataFrame:
    """Count differing target rows per business and column, and how many the merge would detect."""
    new_values = source_df.select(*BUSINESS_KEY, struct(*VALUE_COLUMNS).alias("new"))
    target_struct = tracking.comparable()
    source_struct = tracking.comparable(col("new").getField)

    def compare_column(name: str) -> Column:
        is_tracked = name in tracking.columns
        is_detected = (
            ~target_struct[name].eqNullSafe(source_struct[name])
            if is_tracked
            else lit(False)
        )
        return struct(
            lit(name).alias("column_name"),
            (~col(name).eqNullSafe(col("new")[name])).alias("differs"),
            is_detected.alias("noticed"),
        )

    return (
        join_lookup(curated, new_values, BUSINESS_KEY)
        .select(
            *BUSINESS_KEY,
            inline(array(*[compare_column(name) for name in VALUE_COLUMNS])),
        )
        .filter("differs")
        .groupBy(*BUSINESS_KEY, "column_name")
        .agg(
            count("*").alias("differing_rows"),
            count_if("noticed").alias("detected_rows"),
        )
    )
