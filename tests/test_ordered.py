"""Test that ordered scans match a sequential per-key scan and split hot keys across tasks."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from registrail.operators.ordered import (
    next_non_null,
    previous_non_null,
    scan,
    reverse_running_sum,
    running_sum,
)
from registrail.schemas import BIGINT, TEXT, TIME, columns
from tests.support import assert_same_rows, create_df, get_physical_plan

EVENT_SCHEMA = columns(key=TEXT, time=TIME, id=BIGINT, value=BIGINT)


def events(seed):
    """Generate events where half share one key, most timestamps tie, and only id is never null."""
    choice = random.Random(seed).choice
    start = datetime(2024, 3, 10, 2, 30)
    timestamps = [
        None,
        start,
        start,
        start,
        *(start + timedelta(microseconds=n) for n in range(3)),
    ]
    return [
        {
            "key": choice(["hot"] * 5 + [None, None, "", "𝒳", f"rare {n}"]),
            "time": choice(timestamps),
            "id": n * 37 % 1009,
            "value": choice([None] * 12 + [n, -1]),
        }
        for n in range(400)
    ]


def compute_expected_scan(rows, keys):
    def nulls_first(column_names):
        return lambda row: [(row[name] is not None, row[name]) for name in column_names]

    sorted_rows = sorted(rows, key=nulls_first([*keys, "time", "id"]))
    for _, group in groupby(sorted_rows, nulls_first(keys)):
        group = list(group)
        for index, row in enumerate(group):
            preceding = [r["value"] for r in group[:index] if r["value"] is not None]
            following = [
                r["value"] for r in group[index + 1 :] if r["value"] is not None
            ]
            yield {
                **row,
                "so_far": sum(preceding) + (row["value"] or 0),
                "from_here": sum(following) + (row["value"] or 0),
                "before": preceding[-1] if preceding else None,
                "after": following[0] if following else None,
            }


def run_scan(df, keys, like=None):
    value = col("value")
    return scan(
        df,
        keys,
        ["time", "id"],
        like,
        so_far=running_sum(value),
        from_here=reverse_running_sum(value),
        before=previous_non_null(value),
        after=next_non_null(value),
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("seed", range(2))
def test_sliced_scan_matches_sequential_scan(spark, many_slices, keys, seed):
    result = run_scan(create_df(spark, events(seed), EVENT_SCHEMA), keys)
    assert "_carried" in get_physical_plan(result)
    assert_same_rows(result, list(compute_expected_scan(events(seed), keys)))


def test_unrepresentative_sample_does_not_change_result(spark, many_slices):
    sample_df = (
        create_df(spark, events(9), EVENT_SCHEMA)
        .withColumn("id", -col("id"))
        .filter("key IS NULL")
    )
    result = run_scan(
        create_df(spark, events(3), EVENT_SCHEMA), ["key"], like=sample_df
    )
    assert_same_rows(result, list(compute_expected_scan(events(3), ["key"])))


def test_small_key_groups_use_single_shuffle_window(spark):
    result = run_scan(create_df(spark, events(4), EVENT_SCHEMA), ["key"])
    assert get_physical_plan(result).count("Exchange") == 1
    assert_same_rows(result, list(compute_expected_scan(events(4), ["key"])))


def test_hot_key_is_split_across_tasks(spark, many_slices):
    skewed_df = spark.range(60_000).withColumn(
        "key", when(col("id") % 10 == 0, col("id"))
    )
    ranked_df = scan(skewed_df, ["key"], ["id"], rank=running_sum(lit(1)))
    partition_stats = (
        ranked_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max("rank"))
        .collect()
    )
    assert max(rank for _, _, rank in partition_stats) == 54_000
    assert max(count for _, count, _ in partition_stats) < 54_000 / 3
