"""Join-based upserts. Each returns a *revision* containing only the rows of the affected keys.

A revision has the table's columns plus ``OUTCOME``. Inserted, updated and unchanged rows make up
the full new state of their key. Replaced and deleted rows are pre-images, kept for the change feed.
The cost of writing an upsert therefore scales with the size of the change, not of the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count_if, inline, lit, struct

from registrail.operators.keyed import absent_from, join_lookup, stack

OUTCOME = "_outcome"
CURRENT_OUTCOMES = ("inserted", "updated", "unchanged")


@cache
def incoming(name: str) -> Column:
    """Reference a source column in an ``upsert`` clause. Target columns use unprefixed names."""
    return col(f"_incoming_{name}")


def with_outcome(df: DataFrame, outcome: str) -> DataFrame:
    """Set the outcome column to ``outcome`` for every row."""
    return df.withColumn(OUTCOME, lit(outcome))


def current_rows(revision_df: DataFrame) -> DataFrame:
    """Return the inserted, updated and unchanged rows of a revision, without the outcome column."""
    return revision_df.filter(col(OUTCOME).isin(*CURRENT_OUTCOMES)).drop(OUTCOME)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    update: Mapping[str, Column],
    insert: Mapping[str, Column],
    when: Column | None = None,
) -> DataFrame:
    """Update matched target rows that satisfy ``when``, and insert unmatched source rows.

    The source must have one row per key. The target may have duplicate keys; each row is evaluated
    and updated independently. Columns omitted from ``update`` keep their values, and non-key
    columns omitted from ``insert`` are null.

    Uses an inner join and an anti join instead of a full outer join, which supports neither
    broadcasting a small source nor skew join optimization for hot keys.
    """
    source = source.toDF(
        *[n if n in keys else f"_incoming_{n}" for n in source.columns]
    )

    def build_row_image(outcome: str, values: Mapping[str, Column]) -> Column:
        cols = [
            values[name].alias(name) if name in values else name
            for name in target.columns
        ]
        return struct(*cols, lit(outcome).alias(OUTCOME))

    row_images = array(
        build_row_image("replaced", {}), build_row_image("updated", update)
    )
    if when is not None:
        row_images = F.when(when, row_images).otherwise(
            array(build_row_image("unchanged", {}))
        )
    matched_df = join_lookup(target, source, keys).select(inline(row_images))
    inserts_df = absent_from(source, target, keys).select(
        *keys, *[value.alias(name) for name, value in insert.items()]
    )
    return stack([matched_df, with_outcome(inserts_df, "inserted")])


def overwrite(
    target: DataFrame, source: DataFrame, keys: Sequence[str], **clauses
) -> DataFrame:
    """Run an ``upsert`` that copies every column from the source."""
    values = {name: incoming(name) for name in target.columns if name not in keys}
    return upsert(target, source, keys, update=values, insert=values, **clauses)


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the revision from ``old_df`` to ``new_df``, omitting keys with identical rows."""
    combined_df = stack(
        [
            old_df.withColumn("_is_new", lit(False)),
            new_df.withColumn("_is_new", lit(True)),
        ]
    )
    is_new = col("_is_new")
    changed_keys_df = (
        combined_df.groupBy(*old_df.columns)
        .agg(count_if(~is_new).alias("_old"), count_if(is_new).alias("_new"))
        .groupBy(*keys)
        .agg(
            bool_or(col("_old") != col("_new")).alias("_changed"),
            ((F.sum("_old") > 0) & (F.sum("_new") > 0)).alias("_in_both"),
        )
        .filter("_changed")
    )
    outcome = (
        F.when(col("_in_both") & is_new, "updated")
        .when(col("_in_both"), "replaced")
        .when(is_new, "inserted")
        .otherwise("deleted")
    )
    return join_lookup(combined_df, changed_keys_df, keys).select(
        *old_df.columns, outcome.alias(OUTCOME)
    )
