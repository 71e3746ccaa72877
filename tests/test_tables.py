"""Tests for table commits, revisions, and the shared scratch directory for intermediate results."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from registrail.operators import keyed
from registrail.operators.upsert import OUTCOME
from registrail.schemas import (
    BIGINT,
    BUSINESS_KEY,
    CURATED,
    TEXT,
    columns,
    combine_schemas,
)
from registrail.sources.countries import CountryTables, InvalidCountryCode, UnknownTable
from registrail.sources.scratch import materialize, scratch_scope, get_shared_folder
from registrail.sources.tables import TableContent, Table, with_defaults
from tests.support import assert_same_rows, create_df, get_physical_plan

KEY_VALUE_SCHEMA = columns(key=TEXT, value=BIGINT)
SINGLE_ROW = [{"key": "a", "value": 1}]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "it's 100% a table"), KEY_VALUE_SCHEMA, ["key"])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(create_df(spark, SINGLE_ROW, KEY_VALUE_SCHEMA))
    failing_df = spark.range(100).selectExpr("'b' AS key", "100 DIV (id - 99) AS value")
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert_same_rows(table.read(), SINGLE_ROW)


def test_reads_have_snapshot_isolation(spark, table):
    table.replace(create_df(spark, SINGLE_ROW, KEY_VALUE_SCHEMA))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", lit(2)))
    assert_same_rows(snapshot_df, SINGLE_ROW)


def test_conflicting_commit_is_rejected(table):
    parent = table.latest()
    table.publish(parent, TableContent(), progress={"writer": 1})
    with pytest.raises(FileExistsError):
        table.publish(parent, TableContent(), progress={"writer": 2})
    assert table.latest().progress == {"writer": 1}


def test_latest_version_ignores_non_commit_files(table, tmp_path):
    for version in range(1, 10):
        assert (
            table.publish(table.latest(), TableContent()).version
            == table.latest().version
            == version
        )
        (next(tmp_path.glob("*/commits")) / f"_SUCCESS{version}").touch()


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_compaction_preserves_updates_and_deletes(
    spark, table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", broadcast_bytes)
    keys = [None, "", *"abcdefgh"]
    rng = random.Random(3)
    expected = [{"key": key, "value": -1} for key in keys * 2]
    table.replace(create_df(spark, expected, KEY_VALUE_SCHEMA))
    for step in range(6):
        updated_key, deleted_key = rng.sample(keys, 2)
        updated_rows = [{"key": updated_key, "value": step, OUTCOME: "updated"}] * 2
        revision = [*updated_rows, {"key": deleted_key, OUTCOME: "deleted"}]
        table.revise(
            create_df(
                spark,
                revision,
                combine_schemas(KEY_VALUE_SCHEMA, columns(**{OUTCOME: TEXT})),
            )
        )
        expected = [
            row for row in expected if row["key"] not in (updated_key, deleted_key)
        ] + updated_rows
        assert_same_rows(table.read(), expected)
    assert 1 < len({commit.content.base for commit in table.commits()}) < 5
    assert not spark.catalog.listTables(pattern="registrail_*")


@pytest.mark.parametrize("wanted", [["3", "absent"], [None, "3", "3"], []])
def test_read_with_key_filter_returns_only_matching_rows(
    spark, table, tmp_path, wanted
):
    path = str(tmp_path / "100% old")
    keys_df = create_df(spark, [{"key": k} for k in wanted], KEY_VALUE_SCHEMA)
    source_df = spark.range(0, 80, numPartitions=8)
    source_df.selectExpr(
        "nullif(string(id), '79') AS key", "id AS value"
    ).write.parquet(path)
    table.adopt(path)
    stored_rows = [{"key": "3", "value": 3}, {"key": None, "value": 79}]
    assert_same_rows(
        table.read(keys_in=keys_df),
        [row for row in stored_rows if row["key"] in wanted],
    )


def test_initial_inserts_are_written_once_with_zstd_compression(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", 0)
    commit = table.revise(
        create_df(spark, SINGLE_ROW, KEY_VALUE_SCHEMA).withColumn(
            OUTCOME, lit("inserted")
        )
    )
    assert commit.content == TableContent(*commit.outputs["revision"])
    assert all(".zstd." in file for file in table.read().inputFiles())
    assert_same_rows(table.read(), SINGLE_ROW)


def test_unknown_columns_and_missing_required_values_are_rejected(spark, tmp_path):
    curated = Table(spark, str(tmp_path), CURATED, ["registration_number"])
    partial_df = spark.range(1).select(
        lit("Acme").alias("name"), lit("KE").alias("country")
    )
    with pytest.raises(ValueError, match="no column revenue"):
        with_defaults(partial_df.withColumn("revenue", lit(1)), CURATED, {})
    with pytest.raises(ValueError, match="registration_number is required"):
        curated.replace(with_defaults(partial_df, CURATED, {}))
    assert curated.latest().version == 0


def test_country_partitions_are_exposed_as_separate_tables(spark, tmp_path):
    rows = [
        {"country": country, "registration_number": "A"}
        for country in ("KE", "KE", "UG")
    ]
    backing_table = Table(spark.newSession(), str(tmp_path), CURATED, BUSINESS_KEY)
    countries = CountryTables(backing_table, ["KE_DATA", "UG_DATA", "ZM_DATA"])
    countries.publish(create_df(spark, rows, CURATED)).register()
    assert (
        countries.spark.table("KE_DATA").count()
        == countries.select("\tke\n").count()
        == 2
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*= KE", get_physical_plan(countries.select("KE"))
    )
    assert countries.select("zm").isEmpty()
    with pytest.raises(UnknownTable):
        countries.select("TZ")
    for code in ("", "K", "KEN", "K E", "ké", "K1"):
        with pytest.raises(InvalidCountryCode):
            countries.select(code)


def test_scratch_scope_deletes_only_files_created_inside_it(spark):
    def input_file_exists(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_df = materialize(outer_df)
        assert input_file_exists(scoped_df)
    assert input_file_exists(outer_df) and not input_file_exists(scoped_df)


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in file for file in materialize(session.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
