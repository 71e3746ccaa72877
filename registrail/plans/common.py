"""Shared helpers for the built-in queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from registrail.elt.warehouse import Warehouse
from registrail.sources.datasets import load, get_table_path
from registrail.sources.scratch import new_folder
from registrail.sources.stage import UploadLog

# A data directory is a point-in-time export. Queries run as of this timestamp by default.
RUN_TIME = datetime(2024, 3, 1)


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_folder(spark), analysis_path=new_folder(spark))


def load_exported_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Initialize a warehouse from exported tables and pending changes, without copying the data."""
    warehouse = create_warehouse(spark)
    warehouse.raw.adopt(get_table_path(data_dir, "raw_documents"))
    warehouse.raw_feed.adopt(get_table_path(data_dir, "raw_changes"))
    warehouse.curated.adopt(get_table_path(data_dir, "businesses"))
    warehouse.curated_feed.adopt(get_table_path(data_dir, "business_changes"))
    warehouse.analysis.adopt(get_table_path(data_dir, "analysis_businesses"))
    return warehouse


def load_stage(spark: SparkSession, data_dir: str) -> UploadLog:
    """Load the stage from a data directory's upload log."""
    return UploadLog(load(spark, data_dir, "stage_files"))
