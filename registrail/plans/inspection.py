"""Read-only queries that inspect the staged files and raw documents."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, octet_length

from registrail.elt import merges
from registrail.elt.merges import LOOKBACK_DAYS
from registrail.functions.json_values import record_kind
from registrail.functions.times import timestamp_ntz_literal, within_lookback
from registrail.operators.documents import with_key
from registrail.operators.keyed import join_lookup
from registrail.operators.records import records
from registrail.plans.common import RUN_TIME, load_stage
from registrail.reports import documents, stage
from registrail.schemas import BIGINT, BOOLEAN, DATE, FIELDS, FILE_KEY, TEXT, TIME
from registrail.sources.datasets import load


def stage_list(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """List the staged files and whether the next ingest run would consider each one."""
    return stage.list_staged_files(load_stage(spark, data_dir), run_time)


def filter_recent_files(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the staged files modified within the ingest lookback window."""
    recent_df = merges.recent_files(load_stage(spark, data_dir).listing(), run_time)
    return recent_df.select(*FILE_KEY, "last_modified")


def load_deadlines(
    spark: SparkSession, data_dir: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute the latest time at which each staged file is still in the lookback window."""
    deadline = col("last_modified") + lit(timedelta(days=lookback_days))
    listing_df = load_stage(spark, data_dir).listing()
    return listing_df.select(*FILE_KEY, "last_modified", deadline.alias("load_by"))


def load_preview(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Preview the files the next ingest run would read, with their modified and load timestamps."""
    recent_df = filter_recent_files(spark, data_dir, run_time)
    pending_df = merges.find_files_to_load(
        recent_df, load(spark, data_dir, "raw_documents")
    )
    return merges.with_load_times(pending_df, run_time)


def reload_conditions(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Evaluate the reload predicate for each raw row of a staged file.

    A null timestamp can make the predicate null.
    """
    staged_df = load_stage(spark, data_dir).listing().select(*FILE_KEY, "last_modified")
    is_modified = col("s3_last_modified") != col("last_modified")
    recent = within_lookback(
        col("last_modified"), timestamp_ntz_literal(run_time), LOOKBACK_DAYS
    )
    return join_lookup(
        load(spark, data_dir, "raw_documents"), staged_df, FILE_KEY
    ).select(
        *FILE_KEY,
        is_modified.alias("other_time"),
        recent.alias("in_lookback"),
        (is_modified & recent).alias("is_due"),
    )


def json_variant_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged record as schemaless JSON, with its JSON value type."""
    value_kind = record_kind(col("raw_data")).alias("value_kind")
    records_df = records(load_stage(spark, data_dir).contents())
    return records_df.select(*FILE_KEY, "line_number", value_kind, "raw_data")


def file_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage of every staged record: source file, line number and modified time."""
    records_df = with_key(records(load_stage(spark, data_dir).contents()))
    return records_df.select(
        "registration_number", *FILE_KEY, "line_number", "last_modified"
    )


def count_records_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that would be loaded and the lines that would be skipped, per file."""
    return stage.count_file_records(load_stage(spark, data_dir))


def multi_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged files with multiple records. Incremental ingest keeps only one per file."""
    return stage.find_multi_record_files(load_stage(spark, data_dir))


def upload_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each file's uploads newest first and flag the version currently staged."""
    return stage.upload_versions(load(spark, data_dir, "stage_files"))


def redundant_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate uploads, and uploads with changes that ingest cannot detect, per day."""
    return stage.count_redundant_uploads(load(spark, data_dir, "stage_files"))


def resolve_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each superseded registration number to the current one."""
    return stage.find_key_changes(load(spark, data_dir, "stage_files"))


def superseded_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find curated businesses still stored under a superseded registration number."""
    uploads = load(spark, data_dir, "stage_files")
    curated = load(spark, data_dir, "businesses")
    return stage.find_superseded_businesses(uploads, curated)


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the uploads that ingest would miss with a shorter or longer lookback window."""
    return stage.compute_lookback_coverage(load(spark, data_dir, "stage_files"))


def approx_active_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct files uploaded per day and per trailing seven-day window."""
    return stage.estimate_active_files(load(spark, data_dir, "stage_files"))


def approx_hot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files that account for at least 1% of all uploads."""
    return stage.find_hot_files(load(spark, data_dir, "stage_files"))


def raw_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table with simpler column names and document sizes instead of contents."""
    return load(spark, data_dir, "raw_documents").select(
        *FILE_KEY,
        col("s3_last_modified").alias("modified_at"),
        col("load_timestamp").alias("loaded_at"),
        octet_length("raw_data").cast("bigint").alias("size_bytes"),
    )


def filter_key_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows whose document has a registration number."""
    keyed_df = with_key(load(spark, data_dir, "raw_documents"))
    return keyed_df.filter(isnotnull("registration_number")).drop("raw_data")


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each raw document into typed columns and flag whether it is loadable."""
    return documents.parse_typed_documents(load(spark, data_dir, "raw_documents"))


def unreadable_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw values that cannot be parsed as their target column's type."""
    return documents.find_unparseable_values(load(spark, data_dir, "raw_documents"))


def top_level_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top-level business fields from each raw document as strings."""
    fields = [field for field in FIELDS if len(field.steps) == 1]
    return documents.extract_field_texts(load(spark, data_dir, "raw_documents"), fields)


def nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nested registry metadata fields from each raw document as strings."""
    fields = [field for field in FIELDS if len(field.steps) > 1]
    return documents.extract_field_texts(load(spark, data_dir, "raw_documents"), fields)


def text_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how each value in the text fields is parsed."""
    return documents.profile_conversions(load(spark, data_dir, "raw_documents"), TEXT)


def number_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how each value in the numeric identifier fields is parsed."""
    return documents.profile_conversions(load(spark, data_dir, "raw_documents"), BIGINT)


def date_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how each registration date is parsed."""
    return documents.profile_conversions(load(spark, data_dir, "raw_documents"), DATE)


def boolean_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how each value of ``verified`` is parsed."""
    return documents.profile_conversions(
        load(spark, data_dir, "raw_documents"), BOOLEAN
    )


def time_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how each value in the timestamp fields is parsed."""
    return documents.profile_conversions(load(spark, data_dir, "raw_documents"), TIME)


def document_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw JSON paths and value types to detect schema drift and unmapped fields."""
    return documents.profile_json_paths(load(spark, data_dir, "raw_documents"))


def approx_load_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency between a file's modified time and its load time."""
    return documents.estimate_load_lag_quantiles(load(spark, data_dir, "raw_documents"))
