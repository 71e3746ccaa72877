"""Deduplicate, filter and join rows by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    inline,
    max_by,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from registrail.functions.comparison import all_of

BROADCAST_BYTES = 128 * 2**20
# Per-row broadcast overhead, excluding the row's text, which is stored twice.
BROADCAST_ROW_BYTES = 96


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the full row with the greatest ``order`` for each key; nulls sort lowest.

    ``aggregates`` are additional per-key aggregations. Using an aggregate instead of a window
    partially aggregates hot keys in each input partition before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    # This is a sort-based aggregate, which is only fast if its first column has high cardinality.
    return (
        rows.groupBy(xxhash64(*keys), *keys)
        .agg(
            max_by(struct(*value_columns), struct(*order)).alias("_latest"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .select(*keys, "_latest.*", *aggregates)
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to an aggregate with one row per key.

    Adaptive query execution only splits a skewed join if both sides come directly from a shuffle,
    but an aggregate on the join keys would reuse its partitioning. A single-row generator hides
    that partitioning from the optimizer, forcing another shuffle of the small side.
    """
    return rows.join(_hide_partitioning(lookup), list(keys), how)


def with_key_in(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``. Both sides may contain duplicate keys."""
    return join_lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def absent_from(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``."""
    return join_lookup(rows, other.select(*keys).distinct(), keys, "left_anti")


def null_safe_anti_join(
    rows: DataFrame, excluded: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Anti-join ``rows`` to ``excluded`` using null-safe equality on the ``on`` columns."""
    excluded_keys = excluded.select(*on).toDF(*[f"_other_{name}" for name in on])
    condition = all_of(col(name).eqNullSafe(col(f"_other_{name}")) for name in on)
    return rows.join(excluded_keys, condition, "left_anti")


def broadcast_size(keys: Sequence[str]) -> Column:
    """Return an aggregate expression estimating the broadcast size of the key columns in bytes."""
    text = concat_ws("", *[col(name).cast("string") for name in keys])
    return zeroifnull(F.sum(2 * octet_length(text) + BROADCAST_ROW_BYTES))


def can_broadcast(size: int) -> bool:
    """Return whether ``size`` bytes is within the broadcast threshold."""
    return size <= BROADCAST_BYTES


def hint_build_side(keys: DataFrame, size: int | None = None) -> DataFrame:
    """Hint ``keys`` as the build side of a hash join, to filter a large table without sorting it.

    The keys are broadcast if their ``broadcast_size``, given or computed here, is small enough.
    Spark's own estimate uses the source file size, which the documents greatly inflate. Otherwise
    this falls back to a shuffle hash join that supports skew splitting, like ``join_lookup``.
    """
    size = keys.agg(broadcast_size(keys.columns)).first()[0] if size is None else size
    if can_broadcast(size):
        return broadcast(keys)
    return _hide_partitioning(keys.distinct()).hint("shuffle_hash")


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def evaluate_once(rows: DataFrame, **expressions: Column) -> DataFrame:
    """Add columns that downstream filters will reuse instead of recomputing.

    Predicate pushdown inlines a projected expression everywhere the filter references it, which
    would parse the same document many times. The optimizer never inlines through a generator, so
    the columns are emitted from a single-row generator.
    """
    values = struct(*[expr.alias(name) for name, expr in expressions.items()])
    return rows.select("*", inline(array(values)))


def _hide_partitioning(rows: DataFrame) -> DataFrame:
    return rows.select(inline(array(struct("*"))))
