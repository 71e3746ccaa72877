"""Queries that run initial loads and backfills."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from registrail.elt import loads
from registrail.functions.statements import TABLE_SUFFIX
from registrail.functions.times import timestamp_ntz_literal
from registrail.operators.documents import with_key
from registrail.operators.records import malformed_lines
from registrail.plans.common import RUN_TIME, create_warehouse, load_stage
from registrail.schemas import BUSINESS_KEY, CURATED, FILE_KEY, MALFORMED_LINES, RAW
from registrail.sources.countries import (
    CountryTables,
    list_country_tables,
    resolve_code,
)
from registrail.sources.datasets import load, get_table_path
from registrail.sources.scratch import new_folder
from registrail.sources.tables import Table, with_defaults


def copy_into_raw(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Bulk load every staged record and return the raw table."""
    warehouse = create_warehouse(spark)
    loads.bulk_load(warehouse, load_stage(spark, data_dir), run_time)
    return with_key(warehouse.raw.read())


def bulk_load_new_files(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Bulk load the files missing from an existing raw table and return the appended rows."""
    warehouse = create_warehouse(spark)
    warehouse.raw.adopt(get_table_path(data_dir, "raw_documents"))
    loads.load_new_files(warehouse, load_stage(spark, data_dir), run_time)
    return with_key(warehouse.raw_feed.read().select(*RAW.names))


def skip_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed lines that a load skips, so they can be fixed and resubmitted."""
    quarantine = Table(spark, new_folder(spark), MALFORMED_LINES, FILE_KEY)
    quarantine.replace(malformed_lines(load_stage(spark, data_dir).contents()))
    return quarantine.read()


def backfill_curated(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Backfill the curated table from every loadable raw document and return it."""
    warehouse = create_warehouse(spark)
    warehouse.raw.adopt(get_table_path(data_dir, "raw_documents"))
    loads.backfill(warehouse, run_time, strict)
    return warehouse.curated.read()


def first_load(
    spark: SparkSession,
    data_dir: str,
    load_time: datetime = RUN_TIME,
    backfill_time: datetime = RUN_TIME + timedelta(hours=1),
) -> DataFrame:
    """Run the initial load from stage to raw to curated and return the curated table."""
    warehouse = create_warehouse(spark)
    loads.first_load(warehouse, load_stage(spark, data_dir), load_time, backfill_time)
    return warehouse.curated.read()


def registered_after_from_files(
    spark: SparkSession, data_dir: str, country: str = "ke", day: str = "2020-01-01"
) -> DataFrame:
    """Load the staged files and return one country's businesses registered after ``day``."""
    stage = load_stage(spark, data_dir)
    catalog = load(spark, data_dir, "table_columns")
    return loads.load_and_list_registered_after(
        create_warehouse(spark), stage, catalog, country, day
    )


def country_table_scan(
    spark: SparkSession, data_dir: str, country: str = " ug "
) -> DataFrame:
    """Publish one table per country in the catalog and read the one for a user-entered code."""
    table_names = list_country_tables(load(spark, data_dir, "table_columns"))
    resolve_code(country, table_names)
    country_codes = [name.removesuffix(TABLE_SUFFIX) for name in table_names]
    businesses = load(spark, data_dir, "businesses").filter(
        col("country").isin(country_codes)
    )
    tables = CountryTables(
        Table(spark, new_folder(spark), CURATED, BUSINESS_KEY), table_names
    )
    return tables.publish(businesses).select(country)


def write_with_defaults(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write four columns to a typed table, defaulting ``inserted_at`` to the run time."""
    source_df = load(spark, data_dir, "analysis_businesses").select(
        *BUSINESS_KEY, "name", "status"
    )
    table = Table(spark, new_folder(spark), CURATED, BUSINESS_KEY)
    table.replace(
        with_defaults(
            source_df, CURATED, {"inserted_at": timestamp_ntz_literal(run_time)}
        )
    )
    return table.read()


def seed_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the missing curated businesses into the analysis table and return it."""
    warehouse = create_warehouse(spark)
    warehouse.curated.adopt(get_table_path(data_dir, "businesses"))
    warehouse.analysis.adopt(get_table_path(data_dir, "analysis_businesses"))
    return warehouse.analysis.read_outcomes(loads.seed_analysis(warehouse))
