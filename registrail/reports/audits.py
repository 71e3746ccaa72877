"""Data quality checks and reconciliation across the stage and the pipeline tables.

Each side of a comparison is reduced to one row per key before joining, so duplicate keys never
cause fan-out and hot keys are mostly aggregated map-side.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    getbit,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from registrail.elt.merges import LOOKBACK_DAYS
from registrail.functions.comparison import stand_in
from registrail.functions.sketches import distinct_sketch
from registrail.functions.times import timestamp_ntz_literal, within_lookback
from registrail.operators.changes import get_last_commit_inserts
from registrail.operators.documents import loadable
from registrail.operators.keyed import latest_per_key, stack
from registrail.operators.records import extract_first_record
from registrail.schemas import (
    AUDIT_TIMES,
    BUSINESS_KEY,
    CURATED,
    FILE_KEY,
    TRACKED_COLUMNS,
    UPLOAD_ORDER,
)
from registrail.sources.scratch import materialize


def find_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find null or duplicate business keys in each named table. No constraint enforces the key."""
    keys = stack(
        df.select(lit(name).alias("table_name"), *BUSINESS_KEY)
        for name, df in tables.items()
    )
    violation = when(isnull("registration_number"), "null_key").when(
        count("*") > 1, "duplicate_key"
    )
    return (
        keys.groupBy(*keys.columns)
        .agg(violation.alias("violation"), count("*").alias("row_count"))
        .filter(isnotnull("violation"))
    )


def find_audit_stamp_violations(curated: DataFrame) -> DataFrame:
    """Find audit timestamps that no load or merge could produce, returning one row per violation."""
    inserted_at, updated_at, loaded_at = (col(name) for name in AUDIT_TIMES.names)
    rules = {
        "missing_inserted_at": inserted_at.isNull(),
        "missing_load_time": loaded_at.isNull(),
        "updated_before_inserted": updated_at < inserted_at,
        "load_differs_from_update": updated_at != loaded_at,
        "loaded_after_insert": updated_at.isNull() & (loaded_at > inserted_at),
    }
    violation = explode(
        array(*[when(is_violated, name) for name, is_violated in rules.items()])
    )
    return curated.select(
        *BUSINESS_KEY, violation.alias("violation"), *AUDIT_TIMES.names
    ).filter(isnotnull("violation"))


def find_unlogged_edits(curated: DataFrame, changes: DataFrame) -> DataFrame:
    """Find businesses with no curated row matching any row written by their last commit.

    These updates or deletes bypassed the change feed, so they will never reach the analysis table.
    Only businesses whose last commit in the feed wrote a row can be checked.
    """
    post_images = get_last_commit_inserts(changes, BUSINESS_KEY).select(
        *CURATED.names, "committed_at"
    )
    versions = (
        stack([post_images, curated])
        .groupBy(*CURATED.names)
        .agg(
            count("committed_at").alias("written"),
            count_if(isnull("committed_at")).alias("stored"),
            F.max("committed_at").alias("committed_at"),
        )
    )
    return (
        versions.groupBy(*BUSINESS_KEY)
        .agg(
            F.max("committed_at").alias("last_committed_at"),
            F.sum("stored").alias("curated_rows"),
            bool_or((col("written") > 0) & (col("stored") > 0)).alias("agrees"),
        )
        .filter(isnotnull("last_committed_at") & ~col("agrees"))
        .withColumn(
            "edit", when(col("curated_rows") > 0, "changed").otherwise("removed")
        )
        .drop("agrees")
    )


def reconcile_stage_with_raw(
    uploads: DataFrame,
    raw: DataFrame,
    run_time: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return each file's sync state between the stage and the raw table.

    An out-of-sync file is pending if the next ingest run will load it, and missed if it is outside
    the lookback window. Files with a null stored modified time, or overwritten with the same
    modified time, will never be reloaded either.
    """
    staged_files = latest_per_key(uploads, FILE_KEY, UPLOAD_ORDER).select(
        *FILE_KEY,
        "landed_at",
        "last_modified",
        extract_first_record(col("file_text")).isNotNull().alias("has_record"),
    )
    raw_files = raw.groupBy(*FILE_KEY).agg(
        count("*").alias("raw_rows"),
        bool_or(isnull("s3_last_modified")).alias("has_null_time"),
        F.min("s3_last_modified").alias("oldest"),
        F.max("s3_last_modified").alias("newest"),
        F.max("load_timestamp").alias("loaded_at"),
    )
    modified_at = col("last_modified")
    is_out_of_sync = (
        isnull("raw_rows")
        | (col("oldest") != modified_at)
        | (col("newest") != modified_at)
    )
    state = (
        when(isnull("has_record"), "not_staged")
        .when(~col("has_record"), "no_record")
        .when(col("has_null_time"), "null_time")
        .when(
            is_out_of_sync
            & within_lookback(
                modified_at, timestamp_ntz_literal(run_time), lookback_days
            ),
            "pending",
        )
        .when(is_out_of_sync, "missed")
        .when(col("landed_at") > col("loaded_at"), "same_time_overwrite")
        .otherwise("in_sync")
    )
    return staged_files.join(raw_files, FILE_KEY, "full").select(
        *FILE_KEY,
        modified_at,
        zeroifnull("raw_rows").alias("raw_rows"),
        state.alias("sync_state"),
    )


def reconcile_raw_with_curated(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Summarize each business's source files and its sync state between raw and curated."""
    version = struct(*TRACKED_COLUMNS).alias("version")
    combined = stack(
        [
            loadable(raw).select(*BUSINESS_KEY, version, "file_name", "load_timestamp"),
            curated.select(*BUSINESS_KEY, version),
        ]
    )
    # Grouping sets aggregate each business by version and by source file in a single pass.
    groups = combined.groupingSets(
        [[*BUSINESS_KEY, "version"], [*BUSINESS_KEY, "file_name"]],
        *BUSINESS_KEY,
        "version",
        "file_name",
    ).agg(
        count("load_timestamp").alias("in_raw"),
        count_if(isnull("load_timestamp")).alias("in_curated"),
        F.max("load_timestamp").alias("loaded_at"),
    )
    is_version = isnotnull("version")
    raw_count = col("in_raw")
    curated_count = col("in_curated")
    raw_rows = F.sum(when(is_version, raw_count))
    curated_rows = F.sum(when(is_version, curated_count))
    state = (
        when(curated_rows == 0, "only_raw")
        .when(raw_rows == 0, "only_curated")
        .when(
            bool_or(is_version & ((raw_count == 0) | (curated_count == 0))), "different"
        )
        .otherwise("equal")
    )
    return groups.groupBy(*BUSINESS_KEY).agg(
        raw_rows.alias("raw_rows"),
        curated_rows.alias("curated_rows"),
        count("file_name").alias("source_files"),
        F.max(struct("loaded_at", "file_name"))["file_name"].alias("newest_file"),
        state.alias("sync_state"),
    )


def detect_analysis_drift(curated: DataFrame, analysis: DataFrame) -> DataFrame:
    """Find missing, extra or stale businesses and row count mismatches in the analysis table."""
    compare_columns = [name for name in CURATED.names if name not in BUSINESS_KEY]
    is_copy = col("is_copy")
    combined = stack(
        [
            curated.withColumn("is_copy", lit(False)),
            analysis.withColumn("is_copy", lit(True)),
        ]
    )
    curated_rows = count_if(~is_copy)
    analysis_rows = count_if(is_copy)
    rows_differ = F.min(struct(*compare_columns)) != F.max(struct(*compare_columns))
    candidates = materialize(
        combined.groupBy(*BUSINESS_KEY)
        .agg(
            curated_rows.alias("curated_rows"),
            analysis_rows.alias("analysis_rows"),
            (rows_differ & (curated_rows > 0) & (analysis_rows > 0)).alias(
                "is_suspect"
            ),
        )
        .filter(col("is_suspect") | (col("curated_rows") != col("analysis_rows")))
    )
    # Limit the column-level comparison to businesses whose rows are not all identical.
    unpivoted = posexplode(
        array(*[col(name).cast("string") for name in compare_columns])
    )
    column_diffs = (
        combined.join(candidates.filter("is_suspect"), BUSINESS_KEY, "left_semi")
        .select(*BUSINESS_KEY, is_copy, unpivoted.alias("place", "value"))
        .groupBy(*BUSINESS_KEY, "place", "value")
        .agg((F.min(is_copy) == F.max(is_copy)).alias("on_one_side"))
        .filter("on_one_side")
        .groupBy(*BUSINESS_KEY)
        .agg(bit_or(expr("shiftleft(1, place)")).alias("places"))
    )
    diff_names = [
        when(getbit("places", lit(i)) == 1, name)
        for i, name in enumerate(compare_columns)
    ]
    drift = (
        when(col("analysis_rows") == 0, "missing")
        .when(col("curated_rows") == 0, "extra")
        .when(isnotnull("places"), "stale")
        .when(col("curated_rows") != col("analysis_rows"), "row_count")
    )
    return (
        candidates.join(column_diffs, BUSINESS_KEY, "left")
        .select(
            *BUSINESS_KEY,
            drift.alias("drift"),
            "curated_rows",
            "analysis_rows",
            when(isnotnull("places"), concat_ws(",", *diff_names)).alias(
                "differing_columns"
            ),
        )
        .filter(isnotnull("drift"))
    )


def profile_columns(curated: DataFrame) -> DataFrame:
    """Count nulls, merge null sentinels and approximate distinct values per country and column."""
    profiles = []
    for column in CURATED:
        if column.name == "country":
            continue
        value = col(column.name)
        is_tracked = lit(column.name in TRACKED_COLUMNS)
        profiles.append(
            struct(
                lit(column.name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(value.isNull()).alias("null_count"),
                count_if(is_tracked & (value == stand_in(column.dataType))).alias(
                    "stand_in_count"
                ),
                hll_sketch_estimate(distinct_sketch(value)).alias("distinct_values"),
            )
        )
    by_country = curated.groupBy("country").agg(array(*profiles).alias("profiles"))
    return by_country.select("country", inline("profiles"))
