"""Property-based and idempotency tests for upserts."""

from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from registrail.elt import hops, loads
from registrail.elt.merges import EXACT_TRACKING
from registrail.elt.warehouse import Warehouse
from registrail.operators.changes import revision_to_changes
from registrail.operators.upsert import diff_snapshots, incoming, overwrite
from registrail.plans.common import RUN_TIME, load_stage
from registrail.schemas import BIGINT, TEXT, columns
from registrail.sources.datasets import get_table_path
from tests.support import to_multiset, create_df, side_by_side

KEY_VALUE_SCHEMA = columns(key=TEXT, value=BIGINT)
KEYS = st.sampled_from(["a", "A", "a ", ""])
VALUES = st.sampled_from([None, 1, 2])
ROWS_STRATEGY = st.lists(st.tuples(KEYS, VALUES), max_size=8)
HYPOTHESIS_SETTINGS = settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)

# Maps each job name to its target table and the function that runs it.
JOBS = {
    "ingest": (
        "raw",
        lambda warehouse, stage, run_time: hops.ingest(warehouse, stage, run_time),
    ),
    "curate": (
        "curated",
        lambda warehouse, _, run_time: hops.curate(warehouse, run_time),
    ),
    "exact": (
        "curated",
        lambda warehouse, _, run_time: hops.curate(warehouse, run_time, EXACT_TRACKING),
    ),
    "replicate": ("analysis", lambda warehouse, *_: hops.replicate(warehouse)),
    "mirror": (
        "analysis",
        lambda warehouse, *_: hops.replicate(warehouse, mirror=True),
    ),
    "seed": ("analysis", lambda warehouse, *_: loads.seed_analysis(warehouse)),
}


def create_key_value_df(spark, pairs):
    return create_df(
        spark, [{"key": key, "value": value} for key, value in pairs], KEY_VALUE_SCHEMA
    )


def apply_change_feed(pairs, revision):
    """Return row counts after applying the changes. Deleting an absent row gives a negative count."""
    row_counts = Counter(pairs)
    for change in revision_to_changes(revision, RUN_TIME).collect():
        row_counts[change.key, change.value] += (
            1 if change.change_action == "INSERT" else -1
        )
    return row_counts


@HYPOTHESIS_SETTINGS
@given(ROWS_STRATEGY, st.dictionaries(KEYS, VALUES))
@example([("a", 1), ("a", 1), ("a", 2), ("a", None), ("A", 1)], {"a": 2, "": None})
def test_upsert_changes_match_row_by_row_merge(spark, target, source):
    value_changed = col("value") != incoming("value")
    revision = overwrite(
        create_key_value_df(spark, target),
        create_key_value_df(spark, source.items()),
        ["key"],
        when=value_changed,
    )
    expected = [
        (key, old if None in (old, source.get(key)) else source[key])
        for key, old in target
    ]
    expected += [
        (key, value) for key, value in source.items() if key not in dict(target)
    ]
    assert apply_change_feed(target, revision) == Counter(expected)


@HYPOTHESIS_SETTINGS
@given(ROWS_STRATEGY, ROWS_STRATEGY)
@example([("a", 1), ("a", 1), ("A", None)], [("a", 1), ("A", None), ("", 2)])
def test_applying_snapshot_diff_produces_new_snapshot(spark, old, new):
    revision = diff_snapshots(
        create_key_value_df(spark, old), create_key_value_df(spark, new), ["key"]
    )
    assert apply_change_feed(old, revision) == Counter(new)


@pytest.fixture(scope="class")
def reruns(request, spark, odd_dir, tmp_path_factory):
    def run_job_twice(name):
        warehouse = Warehouse(spark, str(tmp_path_factory.mktemp(name)))
        warehouse.raw.adopt(get_table_path(odd_dir, "raw_documents"))
        warehouse.curated.adopt(get_table_path(odd_dir, "businesses"))
        warehouse.analysis.adopt(get_table_path(odd_dir, "analysis_businesses"))
        target_table, job = JOBS[name]
        snapshots = [to_multiset(getattr(warehouse, target_table).read())]
        for run_time in (RUN_TIME, RUN_TIME + timedelta(hours=1)):
            warehouse.raw_feed.adopt(get_table_path(odd_dir, "raw_changes"))
            warehouse.curated_feed.adopt(get_table_path(odd_dir, "business_changes"))
            job(warehouse, load_stage(spark, odd_dir), run_time)
            snapshots.append(to_multiset(getattr(warehouse, target_table).read()))
        return snapshots

    with side_by_side(request, run_job_twice) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
class TestReruns:
    def test_job_is_idempotent(self, reruns, name):
        initial, after_first_run, after_second_run = reruns[name].result()
        assert initial != after_first_run == after_second_run
