"""Approximate nearest-neighbour search by Euclidean distance on an NN-descent graph.

The method follows Dong et al., "Efficient K-Nearest Neighbor Graph Construction for Generic
Similarity Measures" (2011). Every node starts with random neighbours. Each pass compares a node's
forward and reverse neighbours with each other (a local join) to discover neighbours of neighbours.
Queries run a greedy beam search on the finished graph: they keep the nearest nodes visited so far
and expand their links until the beam stops changing.

For a fixed beam width, recall drops as the table grows. A search can therefore measure its recall
against brute force on a bounded sample of queries, and widen the beam until it meets a target.

Neither the vectors nor the graph are ever collected or broadcast. Nodes are randomly partitioned
into shards of bounded size and links stay within a shard, so no descent pass or search step shuffles
vectors. Build time is linear in the row count. Each query searches every shard and keeps the nearest
results overall. Identical vectors share one node, so duplicates cannot fill each other's lists.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from registrail.llm.neighbour_lists import (
    SEARCH_RESULT_SCHEMA,
    SCAN_RESULT_SCHEMA,
    build_shard_graph,
    brute_force_search,
    search_shard,
)
from registrail.operators.keyed import join_lookup, stack
from registrail.operators.ordered import scan, running_sum
from registrail.schemas import BIGINT, columns, combine_schemas
from registrail.sources.scratch import materialize, materialize_with_count

# Maximum number of vectors and of vector components in a shard or query block.
BLOCK_ROWS = 2**15
BLOCK_VALUES = 2**23
# Smaller tables still get this many shards, provided each has enough rows to justify a task.
MIN_SHARDS = 8
MIN_SHARD_ROWS = 2048
# The beam is divided among the shards, but one narrower than this soon stalls in a local minimum.
MIN_SHARD_BEAM = 64
# Number of queries sampled to estimate recall, which is accurate to about 0.02.
NUM_PROBES = 256
# A sort-merge join sorts by its keys, so putting the hash first avoids most vector comparisons.
VECTOR_DEDUP_KEYS = ["draw", "vector"]


@dataclass(frozen=True)
class GraphIndex:
    """A neighbour graph over the distinct vectors, numbered from 0."""

    # One row per indexed row: vec_id and node.
    members: DataFrame
    # One row per node: node, vector and links.
    nodes: DataFrame
    size: int
    dimensions: int
    degree: int
    shards: int


def build_index(
    vectors: DataFrame,
    degree: int = 24,
    tolerance: float = 0.05,
    max_passes: int = 20,
    seed: int = 0,
) -> GraphIndex:
    """Index every valid row (vec_id, embedding), with ``degree`` neighbours per node.

    A shard converges once a pass updates at most a ``tolerance`` fraction of its neighbour entries.

    A row is invalid if its id or vector is null, or if the vector is all zeros, contains a null or
    non-finite value, or does not have the most common length. Duplicate ids keep their smallest
    vector. An empty table produces an empty index, and other columns are ignored.
    """
    modal_length = _filter_valid_vectors(vectors).agg(
        mode(F.size("vector"), deterministic=True)
    )
    dimensions = modal_length.first()[0] or 0
    points = materialize(_deduplicate_by_id(vectors, dimensions))
    distinct = materialize(_with_vector_hash(points.select("vector")).distinct())
    numbered = scan(distinct, [], ["draw"], number=running_sum(lit(1)))
    nodes, num_nodes = materialize_with_count(
        numbered.select((col("number") - 1).alias("node"), "vector")
    )

    num_shards = max(
        _count_blocks(num_nodes, dimensions),
        min(MIN_SHARDS, num_nodes // MIN_SHARD_ROWS),
    )
    graph = _partition_by_group(
        nodes, col("node") % num_shards, num_shards
    ).applyInArrow(
        lambda shard: build_shard_graph(
            shard, num_shards, degree, tolerance, max_passes, seed
        ),
        combine_schemas(nodes.schema, columns(links=ArrayType(BIGINT))),
    )
    members = join_lookup(
        _with_vector_hash(points), _with_vector_hash(nodes), VECTOR_DEDUP_KEYS
    ).select("vec_id", "node")
    return GraphIndex(
        materialize(members),
        materialize(graph),
        num_nodes,
        dimensions,
        degree,
        num_shards,
    )


def search(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 10,
    beam: int = 256,
    seed: int = 0,
    min_recall: float = 0.0,
    probes: int = NUM_PROBES,
) -> DataFrame:
    """Return the ``k`` nearest rows found per query: query_id, rank (from 1), vec_id and score.

    Queries are (vec_id, embedding) rows, validated as in ``build_index``. The row with the query's
    own id is excluded. The score is the exact distance in double precision, and ties are broken by
    the smaller id. A wider ``beam`` improves recall.

    If ``min_recall`` is set, one scan of the index finds the exact neighbours of ``probes`` sampled
    queries. The beam is doubled until the sample reaches that recall or the beam can hold every
    node, and then all queries run. The scan only measures recall; all results come from the graph.
    """
    beam = max(math.ceil(beam / index.shards), min(beam, MIN_SHARD_BEAM), k + 1)
    points = _with_vector_hash(
        _deduplicate_by_id(queries, index.dimensions).toDF("owner", "vector")
    )
    node_lookup = _with_vector_hash(index.nodes.drop("links"))
    valid_queries, num_queries = materialize_with_count(
        points.join(node_lookup, VECTOR_DEDUP_KEYS, "left").drop("draw")
    )
    if min_recall and num_queries:
        sample = materialize(
            valid_queries.orderBy(xxhash64(lit(seed), "owner")).limit(probes)
        )
        ground_truth = _find_exact_neighbours(sample, index, k)
        while beam * index.shards < index.size:
            if (
                _recall(
                    _search_shards(sample, min(probes, num_queries), index, beam, k),
                    ground_truth,
                )
                >= min_recall
            ):
                break
            beam *= 2
    return _nearest_members(
        materialize(_search_shards(valid_queries, num_queries, index, beam, k)),
        index.members,
        k,
    )


def _search_shards(
    queries: DataFrame, num_queries: int, index: GraphIndex, beam: int, k: int
) -> DataFrame:
    """Return the k + 1 nearest nodes found for each query as (owner, node, distance).

    Each (query block, shard) pair runs as one task. Ties at the cutoff are included.
    """
    num_shards = index.shards
    num_blocks = _count_blocks(num_queries, index.dimensions)

    def explode_range(n: int) -> Column:
        return explode(sequence(lit(0), lit(n - 1)))

    nodes = index.nodes.withColumns(
        {"shard": col("node") % num_shards, "block": explode_range(num_blocks)}
    )
    block_id = pmod(xxhash64("owner"), lit(num_blocks))
    combined = stack(
        [
            nodes,
            queries.withColumns(
                {"block": block_id, "shard": explode_range(num_shards)}
            ),
        ]
    )
    grouped = _partition_by_group(
        combined, col("block") * num_shards + col("shard"), num_blocks * num_shards
    )
    results = grouped.applyInArrow(
        lambda block: search_shard(block, num_shards, beam, k + 1), SEARCH_RESULT_SCHEMA
    )
    rank = F.rank().over(Window.partitionBy("owner").orderBy("distance"))
    return results.withColumn("rank", rank).filter(col("rank") <= k + 1).drop("rank")


def _find_exact_neighbours(sample: DataFrame, index: GraphIndex, k: int) -> DataFrame:
    """Return each probe's exact ``k`` nearest nodes, skipping the closest (usually its own node)."""
    probes = sample.toArrow()
    candidates = index.nodes.select("node", "vector").mapInArrow(
        lambda batches: brute_force_search(probes, batches, k + 1), SCAN_RESULT_SCHEMA
    )
    rank = row_number().over(Window.partitionBy("owner").orderBy("remoteness", "node"))
    ranked = candidates.select("owner", "node", rank.alias("rank"))
    return materialize(ranked.filter(col("rank").between(2, k + 1)).drop("rank"))


def _recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours (at most ``k`` per probe) present in ``results``."""
    is_found = isnotnull("distance").cast("int")
    recall = (
        ground_truth.join(results, ["owner", "node"], "left")
        .agg(avg(is_found))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _nearest_members(nearest_nodes: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Expand nodes into the top ``k`` rows per query. Only a node's k + 1 smallest ids can qualify."""
    id_rank = row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    candidates = members.withColumn("place", id_rank).filter(col("place") <= k + 1)
    rank = row_number().over(Window.partitionBy("owner").orderBy("distance", "vec_id"))
    return (
        join_lookup(nearest_nodes, candidates, ["node"])
        .filter("vec_id != owner")
        .select("owner", rank.alias("rank"), "vec_id", "distance")
        .filter(col("rank") <= k)
        .toDF("query_id", "rank", "vec_id", "score")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), col("embedding").alias("vector"))
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return df.filter(
        isnotnull("vec_id") & is_finite & exists("vector", lambda value: value != 0)
    )


def _deduplicate_by_id(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(vectors).filter(
        F.size("vector") == dimensions
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _with_vector_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("draw", xxhash64("vector"))


def _count_blocks(num_rows: int, dimensions: int) -> int:
    return max(
        1,
        math.ceil(num_rows / BLOCK_ROWS),
        math.ceil(num_rows * dimensions / BLOCK_VALUES),
    )


def _partition_by_group(
    df: DataFrame, group_id: Column, num_groups: int
) -> GroupedData:
    """Group by zero-based ``group_id``, with one partition per group.

    Spark would otherwise size partitions by bytes and coalesce these small groups.
    """
    with_task_id = df.withColumn("task", group_id.cast("int"))
    return with_task_id.repartitionById(num_groups, "task").groupBy("task")
