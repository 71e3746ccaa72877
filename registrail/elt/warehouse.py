"""The warehouse tables of a single deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from registrail.functions.json_values import parse_value
from registrail.operators.changes import compute_net_changes, drop_retracted
from registrail.schemas import (
    BUSINESS_KEY,
    CURATED,
    FILE_KEY,
    MALFORMED_LINES,
    RAW,
    TIME,
    PARSE_ERRORS,
    columns,
    combine_schemas,
)
from registrail.sources.countries import CountryTables, parse_code
from registrail.sources.feeds import ChangeFeed
from registrail.sources.files import empty
from registrail.sources.run_log import RunLog
from registrail.sources.tables import Table

QUARANTINE = combine_schemas(RAW, columns(unreadable=PARSE_ERRORS))


class Warehouse:
    """The raw, curated and analysis tables, their change feeds and their run log, under ``root``.

    The analysis table is a replica for downstream consumers, and may be stored elsewhere.
    ``countries`` holds the per-country views of the curated table used for question answering.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        analysis_path: str | None = None,
        deployment_id: int = 1,
    ):
        self.spark = spark
        self.root = root
        self.raw = Table(spark, f"{root}/raw", RAW, FILE_KEY)
        self.curated = Table(spark, f"{root}/curated", CURATED, BUSINESS_KEY)
        self.analysis = Table(
            spark, analysis_path or f"{root}/analysis", CURATED, BUSINESS_KEY
        )
        self.raw_feed = ChangeFeed(self.raw, order=["s3_last_modified", "file_name"])
        self.curated_feed = ChangeFeed(
            self.curated, order=["inserted_at", "entity_uuid"]
        )
        self.countries = CountryTables(self.curated)
        self.runs = RunLog(spark, f"{root}/runs", deployment_id)

    def register_views(self, prefix: str = "register") -> dict[str, str]:
        """Register a snapshot of each table as a global temp view; return the qualified names."""
        database = self.spark.conf.get("spark.sql.globalTempDatabase")
        tables = {"raw": self.raw, "curated": self.curated, "analysis": self.analysis}
        for name, table in tables.items():
            table.read().createOrReplaceGlobalTempView(f"{prefix}_{name}")
        return {name: f"{database}.{prefix}_{name}" for name in tables}

    def register_country_views(self, country_code: str) -> list[str]:
        """Register snapshots of one country's tables and pending changes as session temp views.

        Documents are exposed as variants, so ``raw_data:entity:id::bigint`` reads a field. Returns
        the view names, such as ``KE_RAW_JSON``.
        """
        code = parse_code(country_code)
        document = parse_value(col("raw_data"))
        views = {
            f"{code}_RAW_JSON": self.raw.read().withColumn("raw_data", document),
            f"{code}_RAW_CHANGES": self.peek_raw().withColumn("raw_data", document),
            f"{code}_DATA": self.curated.read(),
            f"{code}_DATA_CHANGES": self.peek_curated(),
            f"{code}_ANALYSIS": self.analysis.read(),
        }
        for name, df in views.items():
            df.filter(col("country") == code).drop("country").createOrReplaceTempView(
                name
            )
        return list(views)

    def malformed_lines(self) -> DataFrame:
        """Return the malformed lines skipped by bulk loads, with their load timestamps."""
        schema = combine_schemas(MALFORMED_LINES, columns(load_timestamp=TIME))
        return _read_output_since_replace(self.raw, "malformed", schema)

    def quarantine(self) -> DataFrame:
        """Return the keyed documents rejected from the curated table, with their invalid values."""
        return _read_output_since_replace(self.curated, "quarantine", QUARANTINE)

    def peek_raw(self) -> DataFrame:
        """Return the net raw changes pending for the curated table, without consuming them."""
        return self._peek(self.raw_feed, self.curated)

    def peek_curated(self) -> DataFrame:
        """Return the net curated changes pending for the analysis table, without consuming them."""
        return self._peek(self.curated_feed, self.analysis)

    def _peek(self, feed: ChangeFeed, consumer: Table) -> DataFrame:
        changes, _ = feed.pending(consumer)
        if changes is None:
            return empty(self.spark, feed.schema)
        return compute_net_changes(drop_retracted(changes), feed.table.keys)


def _read_output_since_replace(
    table: Table, name: str, schema: StructType
) -> DataFrame:
    return table.output(name, schema, after=table.latest().progress.get("replaced", 0))
