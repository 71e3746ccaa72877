"""Expose the curated data as one named table per country, such as ``KE_DATA``."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, explode, inline, lit, struct
from pyspark.sql.types import StructType

from registrail.functions.statements import (
    COUNTRY_CODE,
    TABLE_SUFFIX,
    is_country_table,
    country_table_name,
)
from registrail.functions.text import WHITE_SPACE
from registrail.sources.tables import TableContent, Table


class InvalidCountryCode(ValueError):
    """Raised when a country code is not two letters from A to Z."""


class UnknownTable(LookupError):
    """Raised when a valid country code has no table. An empty table counts as existing."""


def list_country_tables(catalog: DataFrame) -> list[str]:
    """Return a catalog's sorted country table names. Two-letter codes limit these to 676."""
    country_tables = catalog.filter(is_country_table(col("table_name")))
    return sorted(country_tables.agg(collect_set("table_name")).first()[0])


def parse_code(raw_code: str) -> str:
    """Normalize and validate a country code, ignoring case and surrounding whitespace."""
    code = raw_code.strip(WHITE_SPACE).upper()
    if not re.fullmatch(COUNTRY_CODE, code):
        raise InvalidCountryCode(
            f"{raw_code!r} is no country code: give two letters, such as KE"
        )
    return code


def resolve_code(raw_code: str, table_names: Iterable[str]) -> str:
    """Resolve a user-supplied country code to one of ``table_names``."""
    name = parse_code(raw_code) + TABLE_SUFFIX
    if name not in table_names:
        raise UnknownTable(f"There is no table {name}")
    return name


class CountryTables:
    """Per-country views over the current rows of a base table, without the country column.

    No data is copied, so the views reflect every refresh. ``names`` lists the tables that exist,
    including empty ones, and defaults to those that have rows.
    """

    def __init__(self, table: Table, names: Iterable[str] | None = None):
        self.spark = table.spark
        self.table = table
        self._names = None if names is None else sorted(names)

    @property
    def schema(self) -> StructType:
        """The base table's current schema, excluding the country column."""
        self.table.latest()
        return StructType(
            [field for field in self.table.schema if field.name != "country"]
        )

    def publish(self, businesses: DataFrame) -> CountryTables:
        """Overwrite the base table, partitioning by country to enable partition pruning."""
        folder = self.table.new_folder()
        businesses.select(*self.table.schema.names).write.partitionBy(
            "country"
        ).parquet(folder)
        self.table.adopt(folder)
        return self

    def content(self) -> TableContent:
        """Return the latest snapshot of the base table."""
        return self.table.latest().content

    def names(self) -> list[str]:
        """Return the names of the existing country tables."""
        return (
            list_country_tables(self._named()) if self._names is None else self._names
        )

    def rows(
        self,
        table_name: str,
        spark: SparkSession | None = None,
        snapshot: TableContent | None = None,
    ) -> DataFrame:
        """Read a country table, optionally in another session or from a given ``snapshot``."""
        base_table = Table(
            spark or self.spark, self.table.path, self.table.schema, self.table.keys
        )
        country = table_name.removesuffix(TABLE_SUFFIX)
        return (
            base_table.read(snapshot).filter(col("country") == country).drop("country")
        )

    def register(self) -> None:
        """Register each country table as a temporary view."""
        for name in self.names():
            self.rows(name).createOrReplaceTempView(name)

    def select(self, raw_code: str) -> DataFrame:
        """Read the table for a user-supplied country code, with its name as the first column."""
        name = resolve_code(raw_code, self.names())
        return self.rows(name).select(lit(name).alias("table_name"), "*")

    def catalog(self) -> DataFrame:
        """Return one row per column of each table, in the schema used by routing and prompts."""
        column_metadata = [
            struct(
                lit(ordinal).alias("ordinal"),
                lit(field.name).alias("column_name"),
                lit(field.dataType.simpleString().upper()).alias("data_type"),
            )
            for ordinal, field in enumerate(self.schema, start=1)
        ]
        return self._named().select("*", inline(array(*column_metadata)))

    def _named(self) -> DataFrame:
        if self._names is None:
            return (
                self.table.read()
                .select(country_table_name("country").alias("table_name"))
                .distinct()
            )
        names = explode(lit(self._names).cast("array<string>"))
        return self.spark.range(1).select(names.alias("table_name"))
