"""Analytical reports on registered businesses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    explode,
    grouping_id,
    isnotnull,
    length,
    lit,
    lower,
    month,
    regexp_replace,
    row_number,
    size,
    struct,
    to_date,
    trunc,
    when,
    year,
)

from registrail.functions.text import strip, normalize_label
from registrail.operators.changes import pair_update_images
from registrail.operators.graphs import find_connected_components
from registrail.operators.keyed import evaluate_once, join_lookup
from registrail.schemas import BUSINESS_KEY, VALUE_COLUMNS

PHONE_DIGITS = 7


def registered_after(businesses: DataFrame, cutoff_date: date | str) -> DataFrame:
    """Return rows registered strictly after ``cutoff_date``."""
    return businesses.filter(col("registration_date") > lit(cutoff_date).cast("date"))


def updated_rows(businesses: DataFrame) -> DataFrame:
    """The rows that a merge has changed since they were inserted."""
    return businesses.filter(isnotnull("updated_at"))


def newest_registrations(
    businesses: DataFrame, end_date: date, limit: int
) -> DataFrame:
    """Return each country's ``limit`` most recent registrations on or before ``end_date``.

    Spark applies the limit within each input partition first, so each partition shuffles at most
    ``limit`` rows per country.
    """
    output_columns = ["registration_number", "name", "status"]
    recency_window = Window.partitionBy("country").orderBy(
        desc("registration_date"), *[asc_nulls_last(name) for name in output_columns]
    )
    rank = row_number().over(recency_window).alias("place")
    return (
        businesses.filter(col("registration_date") <= lit(end_date))
        .select("country", rank, *output_columns, "registration_date")
        .filter(col("place") <= limit)
    )


def count_registrations_by_month(businesses: DataFrame) -> DataFrame:
    """Count new businesses per country and month, with a running total and prior-year count."""
    monthly_counts = (
        businesses.filter(isnotnull("registration_date"))
        .groupBy(*BUSINESS_KEY)
        .agg(trunc(F.min("registration_date"), "month").alias("month_start"))
        .groupBy("country", "month_start")
        .agg(count("*").alias("registered"))
    )
    # Each window partition has one row per month, regardless of the number of businesses.
    month_number = year("month_start") * 12 + month("month_start")
    month_window = Window.partitionBy("country").orderBy(month_number)
    return monthly_counts.select(
        "*",
        F.sum("registered").over(month_window).alias("running_total"),
        coalesce(
            F.sum("registered").over(month_window.rangeBetween(-12, -12)), lit(0)
        ).alias("year_before"),
    )


def compute_status_breakdown(businesses: DataFrame) -> DataFrame:
    """Roll up row counts, business counts and verified share by country, legal form and status."""
    dimensions = ["country", "business_type_slug", "status"]
    normalized = businesses.withColumns(
        {"status": normalize_label("status"), "business": struct(*BUSINESS_KEY)}
    )
    return (
        normalized.rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("row_count"),
            count_distinct("business").alias("businesses"),
            (count_if("verified") / count("*")).alias("verified_share"),
        )
        .select("depth", *dimensions, "row_count", "businesses", "verified_share")
    )


def count_status_transitions(changes: DataFrame) -> DataFrame:
    """Count status transitions and the businesses affected, per country and day."""
    return (
        pair_update_images(
            changes.withColumn("status", normalize_label("status")),
            BUSINESS_KEY,
            ["status"],
        )
        .filter(~equal_null("old.status", "new.status"))
        .groupBy(
            "country",
            to_date("committed_at").alias("change_day"),
            col("old.status").alias("old_status"),
            col("new.status").alias("new_status"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("registration_number").alias("businesses"),
        )
    )


def compute_field_change_rates(changes: DataFrame) -> DataFrame:
    """Count the updates that changed each field, and those that changed only it, per country.

    A field that is often the only change drives most of the writes to the analysis table.
    """
    updates = pair_update_images(changes, BUSINESS_KEY, VALUE_COLUMNS)
    changed_columns = [
        when(~equal_null(f"old.{name}", f"new.{name}"), name) for name in VALUE_COLUMNS
    ]
    return (
        evaluate_once(updates, changed=array_compact(array(*changed_columns)))
        .select("country", "changed", explode("changed").alias("column_name"))
        .groupBy("country", "column_name")
        .agg(
            count("*").alias("updates"),
            count_if(size("changed") == 1).alias("sole_change"),
        )
    )


def find_linked_groups(businesses: DataFrame) -> DataFrame:
    """Group businesses into connected components by shared email or phone number.

    Each group is identified by its minimum business key. Businesses sharing a contact are linked
    only to the one with the minimum key, so the edge count is linear rather than quadratic, even
    for a filing agent with a million clients.
    """
    node = struct(*BUSINESS_KEY).alias("node")
    email = lower(strip("email"))
    digits = regexp_replace("phone_number", "[^0-9]", "")
    contacts = array(
        when(email.contains("@"), email), when(length(digits) >= PHONE_DIGITS, digits)
    )
    business_contacts = businesses.select(
        node, explode(contacts).alias("contact")
    ).dropna()
    shared_contacts = (
        business_contacts.groupBy("contact")
        .agg(F.min("node").alias("low"), F.max("node").alias("greatest"))
        .filter(col("low") != col("greatest"))
    )
    edges = (
        join_lookup(business_contacts, shared_contacts, ["contact"])
        .filter(col("node") != col("low"))
        .select(col("node").alias("high"), "low")
        .distinct()
    )
    components = find_connected_components(edges)
    group_sizes = components.groupBy("least").agg((count("*") + 1).alias("group_size"))
    group_assignments = (
        businesses.select(node)
        .distinct()
        .join(components, "node", "left")
        .withColumn("least", coalesce("least", "node"))
    )
    return join_lookup(group_assignments, group_sizes, ["least"], "left").select(
        "node.*",
        col("least.country").alias("group_country"),
        col("least.registration_number").alias("group_number"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
