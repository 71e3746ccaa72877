"""Tests for adding document fields as columns of the curated table, using synthetic documents."""

from datetime import datetime

import pytest

from registrail.cli import main
from registrail.elt import hops
from registrail.elt.warehouse import Warehouse
from registrail.elt.widening import add_columns
from registrail.schemas import BIGINT, CURATED, RAW, TEXT, Field
from registrail.sources.tables import Table
from tests.support import StagedFiles, to_multiset, document, create_df

FIELDS = [Field("town", "$.address.town", TEXT), Field("staff", "$.employees", BIGINT)]
SELECTED_COLUMNS = ["registration_number", "town", "staff"]
EXPECTED_BACKFILLED_ROWS = {
    ("A", "Voi", 3): 2,
    ("B", None, None): 1,
    ("C", None, None): 1,
}


def loaded(day, file_name, registration_number, town, **fields):
    return {
        "country": "KE",
        "file_name": file_name,
        "load_timestamp": datetime(2024, 1, day),
        "raw_data": document(registration_number, address={"town": town}, **fields),
    }


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    raw_rows = [
        loaded(1, "z.json", "A", "Wajir", employees=9),
        loaded(2, "a.json", "A", "Voi", employees="3"),
        loaded(2, "a.json", "A", None, employees=8),
        loaded(3, "unreadable.json", "A", "Lamu", id="n/a"),
        loaded(1, "b.json", "B", None, employees="many"),
    ]
    warehouse.raw.replace(create_df(spark, raw_rows, RAW))
    businesses = [{"country": "KE", "registration_number": number} for number in "AABC"]
    warehouse.curated.replace(create_df(spark, businesses, CURATED))
    return warehouse


def test_add_columns_is_visible_to_all_readers_and_idempotent(spark, warehouse):
    existing_reader = Warehouse(spark, warehouse.root)
    assert add_columns(warehouse, FIELDS) is not None
    assert existing_reader.countries.schema.names[-2:] == ["town", "staff"]
    assert (
        to_multiset(Warehouse(spark, warehouse.root).curated.read(), SELECTED_COLUMNS)
        == EXPECTED_BACKFILLED_ROWS
    )
    assert add_columns(existing_reader, FIELDS) is None


def test_refresh_preserves_added_columns_and_rerun_backfills_them(
    spark, warehouse, tmp_path
):
    command = ["add-columns", "--warehouse", warehouse.root]
    command += ["town=address.town", "staff=employees:bigint"]
    assert main(command) == 0
    stage = StagedFiles(tmp_path / "stage")
    for number in "AD":
        stage.put(
            f"KE/new-{number}.json",
            document(number, employees=4),
            datetime(2024, 2, 28),
        )
    hops.refresh(Warehouse(spark, warehouse.root), stage.path, datetime(2024, 3, 1))
    assert to_multiset(warehouse.curated.read(), SELECTED_COLUMNS) == {
        **EXPECTED_BACKFILLED_ROWS,
        ("D", None, None): 1,
    }
    assert main(command) == 0
    assert warehouse.curated.read().filter("staff = 4").count() == 3


def test_failed_add_columns_leaves_schema_unchanged(warehouse, monkeypatch):
    def raise_storage_error(*_, **__):
        raise OSError("The store is gone")

    with pytest.raises(ValueError, match="name"):
        add_columns(warehouse, [Field("Status", "$.tax_status", TEXT)])
    monkeypatch.setattr(Table, "publish", raise_storage_error)
    with pytest.raises(OSError):
        add_columns(warehouse, FIELDS)
    assert warehouse.curated.read().columns == CURATED.names
