"""Sort-based exact deduplication.

The normalized bytes are range-partitioned using sampled boundaries. One task sorts each range,
spilling to disk if needed, so duplicates form runs of adjacent rows. Each text is compared in full
with the previous one; equality is never decided by a hash.

A boundary may fall within a duplicate group, which avoids skew: a text that makes up a third of the
corpus spans a third of the ranges. To merge such runs, only the first row of each is compared
again. Only built-in Spark functions are used, and the texts are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    isnotnull,
    lag,
    left,
    lit,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    sort_array,
    spark_partition_id,
    split,
    substring,
    when,
    xxhash64,
)

from registrail.llm.corpus import wrap_in_row_struct, sanitize_text
from registrail.operators.keyed import evaluate_once
from registrail.operators.ordered import count_boundaries_at_or_before
from registrail.session import get_shuffle_partitions
from registrail.sources.scratch import materialize

# Matches any whitespace sequence except a single space, which is already normalized.
IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
MAX_RANGES = 2**15
SAMPLES_PER_RANGE = 32
# Boundaries use a fixed-length text prefix and digest prefix, so they stay short for any text.
PREFIX_BYTES = 16
DIGEST_DIGITS = 16


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per document with doc_id, keep_id, group_size, kept and text_sha256.

    Texts are duplicates if they match after collapsing whitespace to single spaces; null text is
    treated as empty. Exactly one row per group is marked as kept: the one with the smallest ID,
    nulls last, with ties broken arbitrarily. Empty input returns no rows, and other columns are
    ignored.
    """
    run_window = Window.partitionBy("range", "run")
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    runs = materialize(
        _sort_and_flag_runs(docs.select("doc_id", "text"))
        .withColumn(
            "content", when(col("opens_run") & col("at_splitter"), col("content"))
        )
        .withColumn("run", count_if("opens_run").over(cumulative_window))
        .select(
            "range",
            "run",
            "doc_id",
            "opens_run",
            "content",
            "text_sha256",
            F.min("doc_id").over(run_window).alias("least_id"),
            count("*").over(run_window).alias("run_size"),
        )
    )
    content_window = Window.partitionBy("content")
    # At most two runs per range touch a boundary, so this has at most 2 * MAX_RANGES small rows.
    boundary_runs = runs.filter(isnotnull("content")).select(
        "range",
        "run",
        F.min("least_id").over(content_window).alias("joined_id"),
        F.sum("run_size").over(content_window).alias("joined_size"),
        _is_first_occurrence().alias("leads"),
    )
    return runs.join(broadcast(boundary_runs), ["range", "run"], "left").select(
        "doc_id",
        coalesce("joined_id", "least_id").alias("keep_id"),
        coalesce("joined_size", "run_size").alias("group_size"),
        (col("opens_run") & coalesce("leads", lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    run_starts = materialize(
        _sort_and_flag_runs(docs)
        .filter("opens_run")
        .select("row", "doc_id", "range", "at_splitter")
    )
    boundary_runs = (
        run_starts.filter("at_splitter")
        .withColumn("content", _normalized_content())
        .withColumn("leads", _is_first_occurrence())
        .filter("leads")
    )
    return (
        run_starts.filter(~col("at_splitter"))
        .select("row.*")
        .union(boundary_runs.select("row.*"))
    )


def _sort_and_flag_runs(docs: DataFrame) -> DataFrame:
    """Sort rows within each range, setting ``opens_run`` where content differs from the previous row."""
    rows = wrap_in_row_struct(docs, doc_id=col("doc_id"))
    boundaries = _sample_range_boundaries(rows)
    boundary_array = split(lit(" ".join(boundaries)), " ")
    content_key = left("position", lit(2 * PREFIX_BYTES + DIGEST_DIGITS))
    boundary_matches = [
        get(boundary_array, col("range") + offset).startswith(content_key)
        for offset in (-1, 0)
    ]
    partitioned = (
        _with_range_key(rows)
        .withColumn(
            "range",
            count_boundaries_at_or_before(
                col("position"), boundary_array, len(boundaries)
            ),
        )
        .withColumn(
            "at_splitter",
            coalesce(boundary_matches[0] | boundary_matches[1], lit(False)),
        )
        .drop("content", "position")
        .repartitionById(len(boundaries) + 1, "range")
    )
    range_window = Window.partitionBy("range").orderBy(
        "content", asc_nulls_last("doc_id")
    )
    # Normalizing again is cheaper than shuffling both the raw and the normalized text.
    return partitioned.withColumn("content", _normalized_content()).withColumns(
        {
            "opens_run": ~col("content").eqNullSafe(lag("content").over(range_window)),
            "place": row_number().over(range_window),
        }
    )


def _sample_range_boundaries(rows: DataFrame) -> list[str]:
    """Sample boundaries for evenly sized ranges. They affect load balancing only, not results."""
    num_ranges = min(get_shuffle_partitions(rows.sparkSession), MAX_RANGES)
    fraction = min(1.0, num_ranges * SAMPLES_PER_RANGE / max(rows.count(), 1))
    sorted_keys = sort_array(collect_list("position"))
    boundaries = F.filter(
        sorted_keys, lambda _, index: (index + 1) % SAMPLES_PER_RANGE == 0
    )
    return _with_range_key(rows.sample(fraction, seed=0)).agg(boundaries).first()[0]


def _with_range_key(rows: DataFrame) -> DataFrame:
    """Add a short, salted range key that sorts by leading bytes and keeps duplicates contiguous."""
    prefix = rpad(F.hex(substring("content", 1, PREFIX_BYTES)), 2 * PREFIX_BYTES, "0")
    salt = F.hex(xxhash64("doc_id", spark_partition_id()))
    return (
        evaluate_once(rows, content=_normalized_content())
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn(
            "position", concat(prefix, left("text_sha256", lit(DIGEST_DIGITS)), salt)
        )
    )


def _normalized_content() -> Column:
    return regexp_replace(
        sanitize_text("row.text"), IRREGULAR_WHITESPACE_PATTERN, " "
    ).cast("binary")


def _is_first_occurrence() -> Column:
    content_window = Window.partitionBy("content").orderBy(
        asc_nulls_last("doc_id"), "range"
    )
    return row_number().over(content_window) == 1
