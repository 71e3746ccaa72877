"""Queries that audit data quality and monitor pipeline runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from registrail.elt.merges import DEFAULT_TRACKING
from registrail.operators.documents import with_key
from registrail.plans.common import RUN_TIME
from registrail.reports import audits, runs
from registrail.schemas import BUSINESS_KEY
from registrail.sources.datasets import load


def check_key_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate business keys in the raw, curated and analysis tables."""
    tables = {
        name: load(spark, data_dir, name)
        for name in ("businesses", "analysis_businesses")
    }
    raw = with_key(load(spark, data_dir, "raw_documents"))
    return audits.find_key_violations({"raw_documents": raw, **tables})


def audit_stamp_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find curated rows with audit timestamps that no load or merge could have written."""
    return audits.find_audit_stamp_violations(load(spark, data_dir, "businesses"))


def unlogged_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find curated businesses that were updated or deleted without a change feed entry."""
    curated = load(spark, data_dir, "businesses")
    feed = load(spark, data_dir, "business_changes")
    return audits.find_unlogged_edits(curated, feed)


def stage_raw_reconcile(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find the staged files that are pending ingest and those that will never be loaded."""
    uploads = load(spark, data_dir, "stage_files")
    raw = load(spark, data_dir, "raw_documents")
    return audits.reconcile_stage_with_raw(uploads, raw, run_time)


def raw_curated_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile businesses with raw files to find missing, orphaned, stale or multi-source rows."""
    raw = load(spark, data_dir, "raw_documents")
    curated = load(spark, data_dir, "businesses")
    return audits.reconcile_raw_with_curated(raw, curated)


def analysis_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the businesses and columns that differ between the analysis and curated tables."""
    analysis = load(spark, data_dir, "analysis_businesses")
    return audits.detect_analysis_drift(load(spark, data_dir, "businesses"), analysis)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, sentinel values and distinct counts per column of each country's table."""
    return audits.profile_columns(load(spark, data_dir, "businesses"))


def values_as_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each curated row's tracked fields as the merge compares them, with null sentinels."""
    comparison_struct = DEFAULT_TRACKING.comparable().alias("compared")
    curated = load(spark, data_dir, "businesses")
    return curated.select(*BUSINESS_KEY, comparison_struct).select(
        *BUSINESS_KEY, "compared.*"
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all runs of the three hops, ranked newest first, with outcome and duration."""
    return runs.build_run_history(load(spark, data_dir, "task_runs"))


def task_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each hop per day: runs by outcome, rows changed, failure rate and slowest run."""
    return runs.summarize_daily_runs(load(spark, data_dir, "task_runs"))


def task_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a hop failed repeatedly or ingest did not run."""
    return runs.find_outages(load(spark, data_dir, "task_runs"))


def refresh_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each ingested batch took to reach the analysis table."""
    return runs.compute_refresh_latency(load(spark, data_dir, "task_runs"))


def task_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hop's fixed overhead and cost per changed row, for capacity planning."""
    return runs.fit_duration_model(load(spark, data_dir, "task_runs"))
