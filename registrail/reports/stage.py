"""Reports on staged files and upload activity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    sequence,
    sha2,
    struct,
    to_date,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from registrail.elt.merges import LOOKBACK_DAYS
from registrail.functions.sketches import distinct_sketch
from registrail.functions.times import timestamp_ntz_literal, within_lookback
from registrail.operators.documents import with_key
from registrail.operators.graphs import find_chain_ends
from registrail.operators.keyed import latest_per_key, join_lookup
from registrail.operators.ordered import (
    next_non_null,
    previous_non_null,
    scan,
    reverse_running_sum,
)
from registrail.operators.records import records, split_lines, with_first_record_key
from registrail.schemas import BUSINESS_KEY, FILE_KEY, UPLOAD_ORDER
from registrail.sources.scratch import materialize, materialize_with_metrics
from registrail.sources.stage import Stage, UploadLog

LOOKBACK_CHOICES = (1, 3, 7, 14, 30, 60)


def list_staged_files(
    stage: Stage, run_time: datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """List all staged files and flag those within the ingest lookback window at ``run_time``."""
    in_lookback = within_lookback(
        col("last_modified"), timestamp_ntz_literal(run_time), lookback_days
    )
    return stage.listing().select(
        *FILE_KEY, "size_bytes", "last_modified", in_lookback.alias("in_lookback")
    )


def count_file_records(stage: Stage) -> DataFrame:
    """Count each file's loadable records and the malformed lines a load would skip."""
    has_records = col("record_count") > 0
    has_malformed = col("malformed_count") > 0
    state = (
        when(has_records & has_malformed, "partly_loaded")
        .when(has_records, "loaded")
        .when(has_malformed, "failed")
    )
    return (
        split_lines(stage.contents())
        .groupBy(*FILE_KEY)
        .agg(
            count_if(col("line_kind") == "record").alias("record_count"),
            count_if(col("line_kind") == "malformed").alias("malformed_count"),
        )
        .withColumn("load_state", state.otherwise("empty"))
    )


def find_multi_record_files(stage: Stage) -> DataFrame:
    """Find files with multiple records. Incremental ingestion keeps only the first record."""
    multiline_files = stage.contents().filter(col("file_text").rlike(r"\n[^\n]"))
    counts_by_key = (
        with_key(records(multiline_files))
        .groupBy(*FILE_KEY, "registration_number")
        .agg(count("*").alias("records"), F.min("line_number").alias("first_line"))
    )
    return (
        counts_by_key.groupBy(*FILE_KEY)
        .agg(
            F.sum("records").alias("record_count"),
            count("registration_number").alias("business_count"),
            min_by("registration_number", "first_line").alias("kept_number"),
        )
        .filter(col("record_count") > 1)
    )


def upload_versions(uploads: DataFrame) -> DataFrame:
    """Rank each file's uploads by modified time, newest first, and flag the staged version.

    The staged version may not rank first, since modified times can go backwards.
    """
    order_columns = ["last_modified", *UPLOAD_ORDER]
    distinct_uploads = uploads.select(*FILE_KEY, *order_columns).distinct()
    ranked = scan(
        distinct_uploads,
        FILE_KEY,
        order_columns,
        like=uploads,
        version_rank=reverse_running_sum(lit(1)),
    )
    current_uploads = UploadLog(uploads).listing().select("handle")
    return ranked.join(
        current_uploads, col("upload_id") == col("handle"), "left"
    ).select(
        "upload_id",
        *FILE_KEY,
        "last_modified",
        "version_rank",
        isnotnull("handle").alias("is_current"),
    )


def count_redundant_uploads(uploads: DataFrame) -> DataFrame:
    """Count new, resent, changed and hidden-change uploads per country and day.

    A hidden change has new content but the same modified time, so ingestion cannot detect it.
    File contents are compared by SHA-256 digest to avoid shuffling the full text.
    """
    digests = uploads.select(
        *FILE_KEY,
        *UPLOAD_ORDER,
        "last_modified",
        unhex(sha2("file_text", 256)).alias("digest"),
    ).distinct()
    previous_upload = previous_non_null(struct("digest", "last_modified"))
    upload_pairs = scan(
        digests, FILE_KEY, UPLOAD_ORDER, like=uploads, before=previous_upload
    )
    same_text = col("digest") == col("before.digest")
    same_time = col("last_modified") == col("before.last_modified")
    return upload_pairs.groupBy(
        "country", to_date("landed_at").alias("landed_day")
    ).agg(
        count("*").alias("uploads"),
        count_if(isnull("before")).alias("new_files"),
        count_if(same_text).alias("resent"),
        count_if(~same_text & ~same_time).alias("changed"),
        count_if(~same_text & same_time).alias("hidden"),
    )


def compute_lookback_coverage(
    uploads: DataFrame, lookbacks: Sequence[int] = LOOKBACK_CHOICES
) -> DataFrame:
    """Count uploads that would arrive too late to be loaded, per country and lookback window."""
    upload_times = uploads.select(
        "upload_id", "country", "landed_at", "last_modified"
    ).distinct()

    def build_coverage_metrics(days: int) -> Column:
        covered_count = count_if(
            within_lookback(col("last_modified"), col("landed_at"), days)
        )
        return struct(
            lit(days).alias("lookback_days"),
            count("*").alias("uploads"),
            (count("*") - covered_count).alias("missed_uploads"),
            (covered_count / count("*")).alias("covered_share"),
        )

    coverage = array(*[build_coverage_metrics(days) for days in lookbacks]).alias(
        "outcomes"
    )
    return (
        upload_times.groupBy("country")
        .agg(coverage)
        .select("country", inline("outcomes"))
    )


def find_key_changes(uploads: DataFrame) -> DataFrame:
    """Map each registration number replaced by a later upload to its current number.

    Upserts never delete, so replaced numbers leave stale rows in the curated table. A number's
    successor is taken from after its last upload; every edge moves forward in time, so the chains
    are acyclic.
    """
    keyed_uploads = materialize(
        with_first_record_key(uploads)
        .filter(isnotnull("registration_number"))
        .select(*FILE_KEY, *UPLOAD_ORDER, "registration_number")
    )
    next_number = next_non_null(col("registration_number"))
    transitions = scan(
        keyed_uploads.distinct(),
        FILE_KEY,
        UPLOAD_ORDER,
        like=keyed_uploads,
        next_number=next_number,
    )
    edges = (
        latest_per_key(transitions.drop("file_name"), BUSINESS_KEY, UPLOAD_ORDER)
        .filter(isnotnull("next_number"))
        .select(
            struct("country", col("registration_number").alias("number")).alias("node"),
            struct("country", col("next_number").alias("number")).alias("successor"),
        )
    )
    return find_chain_ends(edges).select(
        "node.country",
        col("node.number").alias("registration_number"),
        col("successor.number").alias("next_number"),
        col("end.number").alias("current_number"),
        "hops",
    )


def find_superseded_businesses(uploads: DataFrame, curated: DataFrame) -> DataFrame:
    """Find curated businesses stored under a superseded registration number.

    If the current number is also present, the business is flagged as ``counted_twice`` and its
    stale rows can be deleted.
    """
    curated_counts = curated.groupBy(*BUSINESS_KEY).agg(count("*").alias("stale_rows"))
    successor_counts = curated_counts.toDF("country", "current_number", "current_rows")
    superseded = find_key_changes(uploads).join(curated_counts, BUSINESS_KEY)
    return join_lookup(
        superseded, successor_counts, ["country", "current_number"], "left"
    ).select(
        *BUSINESS_KEY,
        "current_number",
        "stale_rows",
        isnotnull("current_rows").alias("counted_twice"),
    )


def estimate_active_files(
    uploads: DataFrame, window_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Estimate the distinct files uploaded each day and over the trailing ``window_days``.

    Uploads are scanned once to build daily HLL sketches, which are merged for each rolling window.
    """
    daily_sketches = uploads.groupBy("country", to_date("landed_at").alias("day")).agg(
        distinct_sketch(col("file_name")).alias("files")
    )
    window_end = explode(sequence("day", date_add("day", window_days - 1))).alias(
        "landed_day"
    )
    daily_estimate = when(col("day") == col("landed_day"), hll_sketch_estimate("files"))
    return (
        daily_sketches.select("*", window_end)
        .groupBy("country", "landed_day")
        .agg(
            F.max(daily_estimate).alias("day_files"),
            hll_sketch_estimate(hll_union_agg("files")).alias("week_files"),
        )
        .filter(isnotnull("day_files"))
    )


def find_hot_files(uploads: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find files that account for at least ``min_share`` of all deliveries, with exact counts.

    A frequent-items pass finds at most ``2 / min_share`` candidates, with no false negatives. A
    second pass counts each candidate and puts all other files in one group, so their names are
    never shuffled.
    """
    hashed = uploads.select(*FILE_KEY, xxhash64(*FILE_KEY).alias("file"))
    candidate_hashes = hashed.freqItems(["file"], min_share / 2).first()[0]
    candidate_key = when(col("file").isin(candidate_hashes), struct(*FILE_KEY)).alias(
        "candidate"
    )
    counts, metrics = materialize_with_metrics(
        hashed.groupBy(candidate_key).agg(count("*").alias("deliveries")),
        total=zeroifnull(F.sum("deliveries")),
    )
    total = lit(metrics["total"]).cast("bigint")
    return counts.filter(
        isnotnull("candidate") & (col("deliveries") / total >= min_share)
    ).select("candidate.*", "deliveries", total.alias("total_deliveries"))
