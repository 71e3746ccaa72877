"""Graph algorithms that traverse paths of any length in a logarithmic number of passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from registrail.operators.keyed import join_lookup, stack
from registrail.sources.scratch import materialize, materialize_with_metrics

# Materializing a pass costs more than a join, so each pass runs several joins.
JUMPS_PER_PASS = 3


def find_chain_ends(links: DataFrame) -> DataFrame:
    """Add each (node, successor) chain's terminal node as ``end`` and its distance as ``hops``.

    Each node must have at most one successor, and the graph must be acyclic. Uses pointer jumping:
    an unresolved node adopts the ``end`` of its current end, so each pass multiplies its reach.
    """
    unresolved = materialize(
        links.withColumns({"end": col("successor"), "hops": lit(1), "done": lit(False)})
    )
    resolved: list[DataFrame] = []
    while True:
        pointers = stack([unresolved, *resolved]).select(
            col("node").alias("end"), struct("end", "hops", "done").alias("onward")
        )
        for _ in range(JUMPS_PER_PASS):
            unresolved = _jump_pointers(unresolved, pointers)
        updated, metrics = materialize_with_metrics(
            unresolved, open=count_if(~col("done"))
        )
        resolved.append(updated.filter("done"))
        if not metrics["open"]:
            return stack(resolved).drop("done")
        unresolved = updated.filter(~col("done"))


def _jump_pointers(nodes: DataFrame, pointers: DataFrame) -> DataFrame:
    return nodes.join(pointers, "end", "left").select(
        "node",
        "successor",
        coalesce("onward.end", "end").alias("end"),
        (col("hops") + zeroifnull("onward.hops")).alias("hops"),
        coalesce("onward.done", lit(True)).alias("done"),
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of (high, low) edges, where ``high`` is greater than ``low``.

    Returns (node, least) for every node except the minimum of its component. Uses the alternating
    star contraction of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Both
    steps are a per-node minimum and a join, so no task collects a high-degree node's neighbours.
    """
    edges = materialize(edges)
    while True:
        contracted = _small_star(_large_star(edges))
        materialized, metrics = materialize_with_metrics(
            contracted, moved=count_if("moved")
        )
        edges = materialized.drop("moved")
        if not metrics["moved"]:
            return edges.toDF("node", "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return join_lookup(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("least", "low").alias("low"), isnotnull("least").alias("moved")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    is_min = col("low") == col("least")
    return (
        join_lookup(edges, min_neighbours, ["high"])
        .select(
            when(is_min, col("high")).otherwise(col("low")).alias("high"),
            col("least").alias("low"),
            (col("moved") | ~is_min).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )
