"""Tests for the physical plan properties that jobs rely on to scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from registrail.elt import merges
from registrail.operators import keyed
from registrail.operators.changes import assign_change_ids
from registrail.operators.keyed import join_lookup
from registrail.plans.catalog import all_queries
from registrail.plans.common import RUN_TIME, create_warehouse, load_stage
from registrail.plans.merging import merge_curated
from registrail.plans.sql import load_sql
from registrail.session import configure
from registrail.sources.datasets import load, get_table_path
from registrail.sources.scratch import materialize
from tests.support import assert_same_rows, get_physical_plan, run_sql


def get_query_plan(spark, data_dir, name):
    return get_physical_plan(all_queries()[name](spark, data_dir))


@pytest.mark.parametrize(
    "name", ["flatten_documents", "unreadable_fields", "filter_key_present"]
)
def test_documents_are_parsed_once_and_not_shuffled(spark, small_dir, name):
    plan = get_query_plan(spark, small_dir, name)
    assert plan.count("parseJson") == 1 and not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("filter_registered_after", "GreaterThan(registration_date,2020-01-01)"),
        ("filter_updated_rows", "IsNotNull(updated_at)"),
        ("filter_change_inserts", "EqualTo(change_action,INSERT)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_dir, name, pushed):
    assert pushed in get_query_plan(spark, small_dir, name)


@pytest.mark.parametrize(
    "name", ["load_preview", "upload_versions", "approx_active_files"]
)
def test_metadata_queries_prune_content_columns(spark, small_dir, name):
    assert not re.search("file_text|raw_data", get_query_plan(spark, small_dir, name))


def test_hot_keys_are_reduced_before_shuffle(spark, small_dir):
    uploads_plan = get_physical_plan(load_stage(spark, small_dir).contents())
    assert "partial_max_by" in uploads_plan.partition("Exchange")[2]
    default_limit_plan = get_query_plan(spark, small_dir, "newest_registrations")
    assert re.search(
        r"WindowGroupLimit .* 50, Partial", default_limit_plan.partition("Exchange")[2]
    )
    large_limit_plan = get_physical_plan(
        all_queries()["newest_registrations"](spark, small_dir, limit=10**6)
    )
    assert re.search(
        r"WindowGroupLimit .* 1000000, Partial",
        large_limit_plan.partition("Exchange")[2],
    )


@pytest.fixture
def hot_rows(spark):
    """Return a DataFrame where half the rows share a key, in a session with low skew thresholds."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(0, 40_000, numPartitions=8)
    return df.selectExpr("id % 2 * id AS key", "sha(string(id)) AS value")


def get_max_task_share(df):
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(F.count("*"), F.max("value")).collect()
    )
    return max(count for _, count, _ in partition_stats) / sum(
        count for _, count, _ in partition_stats
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_hot_key_is_split_when_joined_to_own_aggregate(hot_rows, how):
    min_values_df = hot_rows.groupBy("key").agg(F.min("value").alias("least"))
    joined_df = join_lookup(hot_rows, min_values_df, ["key"], how)
    assert (
        get_max_task_share(joined_df.withColumn("value", F.hash(*joined_df.columns)))
        < 0.25
    )


def test_change_id_assignment_distributes_ties_across_tasks(hot_rows):
    changes = hot_rows.selectExpr("*", "0 AS committed_at", "'INSERT' AS change_action")
    feed = assign_change_ids(changes, ["key"], after=100)
    assert get_max_task_share(feed) < 0.25
    ids = feed.select("change_id", "key").toArrow().sort_by("change_id").to_pydict()
    assert len(set(ids["change_id"])) == 40_000 and ids["change_id"][0] > 100
    assert ids["key"] == sorted(ids["key"])


def split_plan_at_scan(df, folder):
    """Return the plan nodes from the single scan of `folder` up to the root, including the scan."""
    lines = get_physical_plan(df).splitlines()
    (scan_index,) = [index for index, line in enumerate(lines) if folder in line]
    path, depth = [], len(lines[scan_index])
    for line in reversed(lines[: scan_index + 1]):
        if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
            path, depth = [*path, line], indent
    return "\n".join(path)


@pytest.mark.parametrize(("bound", "is_broadcast"), [(2**20, True), (100, False)])
def test_reading_revised_table_does_not_shuffle_or_sort_base(
    spark, small_dir, monkeypatch, bound, is_broadcast
):
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", bound)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    merged_df = merge_curated(session, small_dir)
    assert_same_rows(merged_df, run_sql(small_dir, load_sql("merge_curated")))
    curated = create_warehouse(session).curated
    updates_df = load(session, small_dir, "analysis_businesses")
    curated.adopt(get_table_path(small_dir, "businesses"))
    curated.revise(updates_df)
    base = curated.revise(updates_df).content.base
    for df in (curated.read(), curated.read(keys_in=updates_df)):
        assert ("BroadcastExchange" in get_physical_plan(df)) == is_broadcast
        path = split_plan_at_scan(df, base)
        assert "Join" in path and not re.search("Exchange|Sort", path)


@pytest.mark.parametrize(("threshold", "is_broadcast"), [("10m", True), ("1k", False)])
def test_upsert_broadcasts_source_only_below_threshold(
    spark, small_dir, threshold, is_broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    curated_df, source_df = (load(session, small_dir, "businesses") for _ in range(2))
    plan = get_physical_plan(
        merges.build_curated_revision(curated_df, source_df, RUN_TIME)
    )
    assert ("BroadcastExchange" in plan) == is_broadcast
    assert ("SortMergeJoin" in plan) != is_broadcast and "FullOuter" not in plan


def test_ingest_aggregates_only_recent_files_and_does_not_shuffle_file_text(
    spark, small_dir
):
    stage = load_stage(spark, small_dir)
    raw_df = load(spark, small_dir, "raw_documents")
    recent_files_df = materialize(merges.recent_files(stage.listing(), RUN_TIME))
    files_to_load_plan = get_physical_plan(
        merges.find_files_to_load(recent_files_df, raw_df)
    )
    assert "LeftSemi" in files_to_load_plan.partition("partial_min")[2]
    first_records_plan = get_physical_plan(
        stage.first_records(recent_files_df, RUN_TIME)
    )
    post_shuffle, _, pre_shuffle = first_records_plan.partition(
        "Exchange hashpartitioning(upload_id"
    )
    assert "file_text" in pre_shuffle and "file_text" not in post_shuffle
