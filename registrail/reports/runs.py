"""Pipeline task monitoring based on run history and backlog. Duplicate runs are counted once."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    left,
    lit,
    max_by,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from registrail.elt.merges import INGEST_INTERVAL
from registrail.functions.statements import is_country_table
from registrail.functions.times import (
    millis_between,
    timestamp_ntz_literal,
    seconds_between,
)
from registrail.operators.changes import is_insert
from registrail.operators.keyed import join_lookup, stack
from registrail.operators.ordered import next_non_null, scan, reverse_running_sum
from registrail.schemas import (
    CURATED_TO_ANALYSIS,
    RAW_TO_CURATED,
    RUN_ORDER,
    STAGE_TO_RAW,
)

HOP_KEY = ["deployment_id", "task_name"]

_RUN_EVENT_TYPE = "struct<hop: string, time: timestamp_ntz, is_start: boolean>"


def build_run_history(runs: DataFrame) -> DataFrame:
    """Return all runs with their duration, ranked newest first without a single-partition sort."""
    ranked = scan(
        runs.distinct(), [], RUN_ORDER, like=runs, run_rank=reverse_running_sum(lit(1))
    )
    return ranked.select(
        "run_id",
        "run_rank",
        *HOP_KEY,
        "scheduled_time",
        "run_state",
        _duration_ms().alias("duration_ms"),
        "rows_inserted",
        "rows_updated",
        "error_message",
    )


def summarize_daily_runs(runs: DataFrame) -> DataFrame:
    """Summarize run outcomes, rows written, failure rate and maximum duration per task and day."""
    success_count = count_if(_has_run_state("SUCCEEDED"))
    failure_count = count_if(_has_run_state("FAILED"))
    row_totals = [
        zeroifnull(F.sum(when(_has_run_state("SUCCEEDED"), col(name)))).alias(name)
        for name in ("rows_inserted", "rows_updated")
    ]
    return (
        runs.drop("deployment_id", "error_message")
        .distinct()
        .groupBy("task_name", to_date("scheduled_time").alias("run_day"))
        .agg(
            count("*").alias("runs"),
            success_count.alias("succeeded"),
            failure_count.alias("failed"),
            count_if(_has_run_state("SKIPPED")).alias("skipped"),
            *row_totals,
            try_divide(failure_count, success_count + failure_count).alias(
                "failure_rate"
            ),
            F.max(_duration_ms()).alias("max_duration_ms"),
        )
    )


def find_outages(runs: DataFrame, interval: timedelta = INGEST_INTERVAL) -> DataFrame:
    """Find streaks of two or more failures, and gaps in the ingest schedule."""
    sort_key = struct(*RUN_ORDER)
    timeline = scan(
        runs.select(*HOP_KEY, *RUN_ORDER, "run_state").distinct(),
        HOP_KEY,
        RUN_ORDER,
        like=runs,
        next_success=next_non_null(when(_has_run_state("SUCCEEDED"), sort_key)),
        next_time=next_non_null(col("scheduled_time")),
    )
    failure_streaks = (
        timeline.filter(_has_run_state("FAILED"))
        .groupBy(*HOP_KEY, "next_success")
        .agg(F.min(sort_key).alias("first"), count("*").alias("failed_runs"))
        .filter(col("failed_runs") >= 2)
        .withColumns(
            {"kind": lit("failing"), "ended_at": col("next_success.scheduled_time")}
        )
    )
    is_overdue = col("next_time") > col("scheduled_time") + lit(interval)
    schedule_gaps = timeline.filter(
        (col("task_name") == STAGE_TO_RAW) & is_overdue
    ).withColumns(
        {"kind": lit("idle"), "first": sort_key, "ended_at": col("next_time")}
    )
    return stack([failure_streaks, schedule_gaps]).select(
        "kind",
        col("first.run_id").alias("first_run_id"),
        *HOP_KEY,
        col("first.scheduled_time").alias("began_at"),
        "ended_at",
        zeroifnull("failed_runs").alias("failed_runs"),
    )


def compute_refresh_latency(runs: DataFrame) -> DataFrame:
    """Return each ingested batch's latency to the analysis table and the runs that processed it.

    Each run is matched to the first successful downstream run that starts at or after its
    completion. Start and end events are scanned on a single timeline to avoid a range join.
    """
    successful_runs = runs.filter(_has_run_state("SUCCEEDED")).dropna(
        subset=["started_at", "completed_at"]
    )
    task = col("task_name")
    has_changes = zeroifnull("rows_inserted") + zeroifnull("rows_updated") > 0
    downstream_task = when((task == STAGE_TO_RAW) & has_changes, RAW_TO_CURATED).when(
        task == RAW_TO_CURATED, CURATED_TO_ANALYSIS
    )
    events = array(
        struct(downstream_task, "completed_at", lit(False)).cast(_RUN_EVENT_TYPE),
        struct(task, "started_at", lit(True)).cast(_RUN_EVENT_TYPE),
    )
    timeline = successful_runs.select(
        *HOP_KEY, *RUN_ORDER, "completed_at", inline(events)
    ).filter(col("hop").isin(RAW_TO_CURATED, CURATED_TO_ANALYSIS))
    end_events = scan(
        timeline.distinct(),
        ["deployment_id", "hop"],
        ["time", "is_start", "run_id"],
        like=timeline,
        follower=next_non_null(when(col("is_start"), struct("run_id", "completed_at"))),
    ).filter(~col("is_start"))
    ingest_runs = end_events.filter(col("hop") == RAW_TO_CURATED).select(
        "run_id",
        "deployment_id",
        "scheduled_time",
        col("follower.run_id").alias("curated_run_id"),
    )
    merge_runs = end_events.filter(col("hop") == CURATED_TO_ANALYSIS).select(
        col("run_id").alias("curated_run_id"), "follower"
    )
    return ingest_runs.join(merge_runs, "curated_run_id", "left").select(
        *ingest_runs.columns,
        col("follower.run_id").alias("analysis_run_id"),
        millis_between(col("scheduled_time"), col("follower.completed_at")).alias(
            "latency_ms"
        ),
    )


def summarize_health(runs: DataFrame) -> DataFrame:
    """Summarize health per deployment and task from the output of ``filter_health_runs``."""
    sort_key = struct(*RUN_ORDER)
    return runs.groupBy(*HOP_KEY).agg(
        max_by("run_id", sort_key).alias("last_run_id"),
        max_by("run_state", sort_key).alias("last_state"),
        F.max(when(_has_run_state("SUCCEEDED"), col("scheduled_time"))).alias(
            "last_success_at"
        ),
        count_if(_has_run_state("FAILED")).alias("failures_since"),
        max_by("error_message", when(_has_run_state("FAILED"), sort_key)).alias(
            "last_error"
        ),
    )


def filter_health_runs(runs: DataFrame) -> DataFrame:
    """Return each task's latest run, its latest success, and any failures since that success."""
    sort_key = struct(*RUN_ORDER)
    latest_runs = runs.groupBy(*HOP_KEY).agg(
        F.max(sort_key).alias("last_run"),
        F.max(when(_has_run_state("SUCCEEDED"), sort_key)).alias("last_success"),
    )
    is_unresolved = _has_run_state("FAILED") & (
        isnull("last_success") | (sort_key > col("last_success"))
    )
    is_health_run = (
        is_unresolved
        | (sort_key == col("last_run"))
        | (sort_key == col("last_success"))
    )
    return (
        join_lookup(runs, latest_runs, HOP_KEY)
        .filter(is_health_run)
        .select(*runs.columns)
        .distinct()
    )


def compute_backlog(
    feeds: Mapping[str, tuple[DataFrame, datetime]], catalog: DataFrame
) -> DataFrame:
    """Count pending changes per task and country, and flag whether the task should run.

    ``feeds`` maps each task to its change feed and the watermark through which it has been consumed.
    """
    committed_at = col("committed_at")
    changes = stack(
        feed.select(
            lit(task).alias("task_name"),
            "country",
            when(committed_at > timestamp_ntz_literal(watermark), committed_at).alias(
                "pending"
            ),
            is_insert().alias("is_insert"),
        )
        for task, (feed, watermark) in feeds.items()
    )
    commits = changes.groupBy("task_name", "country", "pending").agg(
        count("*").alias("rows"), count_if("is_insert").alias("inserts")
    )
    catalog_countries = catalog.filter(is_country_table(col("table_name"))).select(
        left("table_name", lit(2)).alias("country")
    )

    def build_backlog_metrics(task: str) -> Column:
        is_pending = (col("task_name") == task) & isnotnull("pending")
        return struct(
            lit(task).alias("task_name"),
            "country",
            (count_if(is_pending) > 0).alias("should_run"),
            zeroifnull(F.sum(when(is_pending, col("rows")))).alias("pending_rows"),
            zeroifnull(F.sum(when(is_pending, col("inserts")))).alias(
                "pending_inserts"
            ),
            count_if(is_pending).alias("pending_commits"),
            F.min(when(is_pending, col("pending"))).alias("oldest_pending"),
        )

    task_backlogs = array(*[build_backlog_metrics(task) for task in feeds]).alias(
        "hops"
    )
    return (
        stack([commits, catalog_countries])
        .groupBy("country")
        .agg(task_backlogs)
        .select(inline("hops"))
    )


def fit_duration_model(runs: DataFrame) -> DataFrame:
    """Fit each task's duration as a fixed cost plus a cost per changed row, using least squares."""
    samples = (
        runs.filter(_has_run_state("SUCCEEDED"))
        .select(
            "run_id",
            "task_name",
            (col("rows_inserted") + col("rows_updated")).alias("rows"),
            (seconds_between(col("started_at"), col("completed_at")) * 1000).alias(
                "ms"
            ),
        )
        .dropna()
        .distinct()
    )
    row_counts_vary = F.min("rows") < F.max("rows")
    durations_vary = F.min("ms") < F.max("ms")
    return samples.groupBy("task_name").agg(
        count("*").alias("runs"),
        when(row_counts_vary, regr_intercept("ms", "rows")).alias("fixed_ms"),
        when(row_counts_vary, regr_slope("ms", "rows")).alias("ms_per_row"),
        when(row_counts_vary & durations_vary, regr_r2("ms", "rows")).alias(
            "r_squared"
        ),
    )


def _has_run_state(state: str) -> Column:
    return col("run_state") == state


def _duration_ms() -> Column:
    return millis_between(col("started_at"), col("completed_at"))
