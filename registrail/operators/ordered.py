"""Skew-tolerant window operations: ranks, running totals and previous/next non-null values.

A window sorts all rows of a key in one task, which becomes a straggler when one file, session or
deployment holds a third of the data. ``scan`` detects skewed keys by sampling and range-partitions
each into evenly sized slices. It evaluates the window per slice, then combines the result with the
carry-over from the key's other slices. The rows are shuffled once, as for a regular window. Keys
that are not skewed use a regular window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    from_json,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from registrail.functions.comparison import all_of
from registrail.session import get_shuffle_partitions

# Smaller slices are not worthwhile: a single task sorts this many rows quickly.
MIN_SLICE_ROWS = 20_000
# Slices are hash-partitioned across tasks, so each task needs several to balance the load.
SLICES_PER_TASK = 8
MAX_SLICES = 2**15
SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class _RunningSum:
    value: Column
    backwards: bool

    def of_slice(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def of_passed(self, value: Column, window: WindowSpec) -> Column:
        return F.sum(value).over(window)

    def result(self, slice_result: Column, carry: Column) -> Column:
        zero = lit(0)
        return sum(coalesce(part, zero) for part in (carry, slice_result, self.value))


@dataclass(frozen=True)
class _NearestNonNull:
    value: Column
    backwards: bool

    def of_slice(self, sort_key: Column) -> Column:
        agg_func = min_by if self.backwards else max_by
        return agg_func(self.value, when(self.value.isNotNull(), sort_key))

    def of_passed(self, value: Column, window: WindowSpec) -> Column:
        return last(value, ignorenulls=True).over(window)

    def result(self, slice_result: Column, carry: Column) -> Column:
        return coalesce(slice_result, carry)


ScanStep = _RunningSum | _NearestNonNull


def running_sum(value: Column) -> ScanStep:
    """Sum ``value`` over the current row and all preceding rows with the same key."""
    return _RunningSum(value, backwards=False)


def reverse_running_sum(value: Column) -> ScanStep:
    """Sum ``value`` over the current row and all following rows with the same key."""
    return _RunningSum(value, backwards=True)


def previous_non_null(value: Column) -> ScanStep:
    """Get the nearest preceding non-null ``value`` with the same key."""
    return _NearestNonNull(value, backwards=False)


def next_non_null(value: Column) -> ScanStep:
    """Get the nearest following non-null ``value`` with the same key."""
    return _NearestNonNull(value, backwards=True)


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    like: DataFrame | None = None,
    estimated_rows: int | None = None,
    **steps: ScanStep,
) -> DataFrame:
    """Add one column per step, partitioning by ``keys`` and sorting by ``order`` ascending.

    ``order`` should be unique within a key. Without keys, the whole table is one sequence.

    If given, ``like`` is sampled instead of ``rows``. It should have a similar distribution of keys
    and order values and be cheaper to read. ``estimated_rows`` avoids counting the sampled
    DataFrame. Both affect only partitioning, never the result.
    """
    like = rows if like is None else like
    slice_id = _build_slice_column(
        like, like.count() if estimated_rows is None else estimated_rows, keys, order
    )
    if slice_id is None:
        sliced_df, group, carry = rows, keys, dict.fromkeys(steps, lit(None))
    else:
        group, carry = ["_slice", *keys], col("_carried")
        sliced_df = _with_slice_carry(
            rows.withColumn("_slice", slice_id), keys, order, steps
        )
    result_cols = [
        step.result(
            step.of_passed(step.value, _exclusive_window(group, order, step.backwards)),
            carry[name],
        ).alias(name)
        for name, step in steps.items()
    ]
    return sliced_df.select(*rows.columns, *result_cols)


def _build_slice_column(
    rows: DataFrame, total: int, keys: Sequence[str], order: Sequence[str]
) -> Column | None:
    """Build the slice ID column, or return None if no key is skewed.

    The ID increases with ``order`` and is null for keys that are not skewed.
    """
    # Without keys the window would run in a single task, so the table is always sliced.
    min_rows = MIN_SLICE_ROWS if keys else SAMPLES_PER_SLICE
    num_slices = min(
        SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession), MAX_SLICES
    )
    rows_per_slice = max(min_rows, total // num_slices)
    if total <= rows_per_slice:
        return None
    key_hash = xxhash64(lit(0), *keys)
    sort_key = struct(key_hash.alias("_key"), *order)
    sample_df = (
        rows.select(sort_key.alias("position"))
        .sample(SAMPLES_PER_SLICE / rows_per_slice, seed=0)
        .agg(sort_array(collect_list("position")).alias("sample"))
    )

    def is_slice_boundary(point: Column, index: Column) -> Column:
        start = get("sample", index - SAMPLES_PER_SLICE)
        return (index % SAMPLES_PER_SLICE == 0) & (point["_key"] == start["_key"])

    # Embed the boundaries as a literal so that slicing is deterministic across task retries.
    sampled_bounds = F.filter("sample", is_slice_boundary)
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    skewed_keys, bounds_json = sample_df.select(
        sampled_bounds["_key"], to_json(sampled_bounds, json_options)
    ).first()
    if not skewed_keys:
        return None
    bounds = from_json(
        lit(bounds_json), sample_df.schema["sample"].dataType, json_options
    )
    return when(
        key_hash.isin(set(skewed_keys)),
        count_boundaries_at_or_before(sort_key, bounds, len(skewed_keys)),
    )


def count_boundaries_at_or_before(
    sort_key: Column, bounds: Column, count: int
) -> Column:
    """Count the sorted boundaries less than or equal to ``sort_key`` using binary search."""

    def search_step(offset: Column, stride: Column) -> Column:
        can_advance = get(bounds, offset + stride - 1) <= sort_key
        return when(can_advance, offset + stride).otherwise(offset)

    strides = [2**bit for bit in reversed(range(count.bit_length()))]
    return aggregate(lit(strides), lit(0), search_step)


def _with_slice_carry(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    steps: Mapping[str, ScanStep],
) -> DataFrame:
    """Add ``_carried``: each step's aggregate over the key's prior slices in scan direction."""
    group = ["_slice", *keys]
    slice_aggs_df = (
        sliced_df.filter(isnotnull("_slice"))
        .groupBy(*group)
        .agg(
            *[step.of_slice(struct(*order)).alias(name) for name, step in steps.items()]
        )
    )
    carry_cols = [
        step.of_passed(
            col(name), _exclusive_window(keys, ["_slice"], step.backwards)
        ).alias(name)
        for name, step in steps.items()
    ]
    # Safe to broadcast: one row per slice, so at most about MAX_SLICES regardless of table size.
    carry_df = broadcast(
        slice_aggs_df.select(struct(*group, *carry_cols).alias("_carried"))
    )
    join_condition = all_of(
        col(name).eqNullSafe(col("_carried")[name]) for name in group
    )
    return sliced_df.join(carry_df, join_condition, "left")


def _exclusive_window(
    group: Sequence[str], order: Sequence[str], backwards: bool
) -> WindowSpec:
    """Build a window over the group's prior rows in scan direction, excluding the current row."""
    direction = desc if backwards else asc
    return (
        Window.partitionBy(*group)
        .orderBy(*[direction(name) for name in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
