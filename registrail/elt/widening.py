"""Schema evolution: add curated columns for document fields that were not previously extracted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from registrail.elt.warehouse import Warehouse
from registrail.functions.json_values import field_value
from registrail.operators.documents import DOCUMENT_COLUMN, loadable, with_document
from registrail.operators.keyed import latest_per_key, join_lookup
from registrail.schemas import BUSINESS_KEY, CURATED, Field, columns
from registrail.sources.tables import Commit


def add_columns(warehouse: Warehouse, fields: Sequence[Field]) -> Commit | None:
    """Add a column per field to the curated table and backfill it from raw, in a single commit.

    All rows are preserved, including duplicates. Values come from each business's most recently
    loaded valid document, and are null if there is none or the value is unparseable. The columns
    are immediately available for question answering.

    The hops preserve these values but do not refresh them, so call this again to recompute them.
    Repeating a call when neither table has changed is a no-op and returns None.
    """
    names = [
        name.lower() for name in (*CURATED.names, *[field.name for field in fields])
    ]
    if not fields or len(set(names)) < len(names):
        raise ValueError(
            "Give one or more fields, each with a name that no other column has"
        )
    curated = warehouse.curated
    parent = warehouse.curated.latest()
    raw_commit = warehouse.raw.latest()
    request = {
        "fields": [
            [field.name, field.path, field.type.simpleString()] for field in fields
        ],
        "raw_version": raw_commit.version,
    }
    if parent.progress.get("filled") == {**request, "version": parent.version}:
        return None
    added_schema = columns(**{field.name: field.type for field in fields})
    values_df = get_latest_values(warehouse.raw.read(raw_commit.content), fields)
    backfilled_df = join_lookup(
        curated.read(parent.content).drop(*added_schema.names),
        values_df,
        BUSINESS_KEY,
        "left",
    )
    progress = {"filled": {**request, "version": parent.version + 1}}
    return curated.add_columns(parent, added_schema, backfilled_df, progress)


def get_latest_values(raw: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Extract fields from each business's last loaded document, without shuffling document text.

    Ties are broken by the greatest file name, then by the greatest values.
    """
    order_by = ["load_timestamp", "file_name"]
    documents = with_document(
        loadable(raw).select(*BUSINESS_KEY, *order_by, "raw_data"), fields
    )
    values = struct(
        *[field_value(DOCUMENT_COLUMN, field).alias(field.name) for field in fields]
    )
    candidates = documents.select(*BUSINESS_KEY, *order_by, values.alias("values"))
    latest_df = latest_per_key(candidates, BUSINESS_KEY, [*order_by, "values"])
    return latest_df.select(*BUSINESS_KEY, "values.*")
