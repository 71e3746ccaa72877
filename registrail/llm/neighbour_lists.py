"""Per-task routines that build and search one shard of the nearest-neighbour index.

Spark distributes the shards and queries. A node is stored in shard ``node % num_shards``, at row
``node // num_shards``. Within a task, nodes are identified by row index and -1 is padding. Each node
has a list of its nearest neighbours, in which entries added since the last pass are flagged
``fresh``. A node's neighbourhood is the union of its forward and reverse neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import DoubleType

from registrail.llm.batches import Batches, lengths_to_offsets, to_list_array
from registrail.schemas import BIGINT, columns

# Number of values processed at once, small enough to stay in the CPU cache.
VALUES_PER_BATCH = 2**17
# Merge candidates into the neighbour lists after this many neighbourhoods to bound memory use.
NEIGHBOURHOODS_PER_BATCH = 4096
# Every n-th node is an entry point. Starting from the nearest ones also reaches isolated clusters.
ENTRY_POINT_SPACING = 16
# Number of nodes expanded per search step: the nearest unexpanded ones in the beam.
EXPANSIONS_PER_STEP = 16
SCAN_RESULT_SCHEMA = columns(owner=BIGINT, node=BIGINT, remoteness=DoubleType())
SEARCH_RESULT_SCHEMA = columns(owner=BIGINT, node=BIGINT, distance=DoubleType())


class NeighbourEntries(NamedTuple):
    """Flattened neighbour lists. ``rows`` identifies the list that each entry belongs to."""

    rows: np.ndarray
    nodes: np.ndarray
    distances: np.ndarray
    fresh: np.ndarray


def build_shard_graph(
    shard: pa.Table,
    num_shards: int,
    degree: int,
    tolerance: float,
    max_passes: int,
    seed: int,
) -> pa.Table:
    """Run NN-descent on a shard (node, vector) and add each node's neighbourhood as ``links``.

    Two long-range links let a search escape an otherwise disconnected cluster. One is random. The
    other points to the next row, which guarantees that every node is reachable.
    """
    shard = shard.select(["node", "vector"]).sort_by("node")
    vectors = _to_matrix(shard["vector"])
    size = len(shard)
    rng = np.random.default_rng(abs(seed))
    row_ids = np.arange(size)
    k = min(degree, size - 1)
    bounds = 1 + np.arange(k + 1) * (size - 1) // max(k, 1)
    rows = np.repeat(row_ids, k)
    nodes = (rows + rng.integers(bounds[:-1], bounds[1:], (size, k)).ravel()) % size
    initial = NeighbourEntries(
        rows, nodes, _distances(vectors, rows, vectors, nodes), rows >= 0
    )
    graph = _merge_nearest([initial], degree)
    for _ in range(max_passes):
        if graph.fresh.sum() <= tolerance * size * k:
            break
        neighbourhoods, fresh = _build_neighbourhoods(graph, size, degree)
        graph = graph._replace(fresh=np.zeros_like(graph.fresh))
        for batch in _batch_slices(size, NEIGHBOURHOODS_PER_BATCH):
            graph = _merge_nearest(
                [graph, *_offers(vectors, graph, neighbourhoods[batch], fresh[batch])],
                degree,
            )
    long_range_links = [(row_ids + 1) % size, rng.integers(size, size=size)]
    links = np.sort(
        np.column_stack(
            [_build_neighbourhoods(graph, size, degree)[0], *long_range_links]
        )
    )
    is_distinct = np.diff(links, prepend=-1) != 0
    node_ids = links[is_distinct] * num_shards + shard["node"][0].as_py()
    return shard.append_column(
        "links", to_list_array(node_ids, lengths_to_offsets(is_distinct.sum(axis=1)))
    )


def search_shard(block: pa.Table, num_shards: int, beam: int, k: int) -> pa.Table:
    """Return the ``k`` nearest nodes found in a shard for each query, including ties at the cutoff.

    ``block`` contains both the shard's nodes (node, vector, links) and the queries (owner, vector).
    A query's ``node`` is the indexed node with the same vector, if there is one.
    """
    shard = block.filter(pc.is_null(block["owner"])).sort_by("node")
    queries = block.filter(pc.is_valid(block["owner"]))
    vectors = _to_matrix(shard["vector"])
    node_ids = shard["node"].to_numpy()
    query_vectors = _to_matrix(queries["vector"])
    query_ids = queries["owner"].to_numpy()
    matching_rows = (
        pc.index_in(queries["node"], pa.array(node_ids)).fill_null(-1).to_numpy()
    )
    rows = np.repeat(
        np.arange(len(shard)), pc.list_value_length(shard["links"]).to_numpy()
    )
    links = _to_padded_matrix(
        rows, _flatten_to_numpy(shard["links"]) // num_shards, len(shard) + 1, -1
    )

    centre = np.median(vectors[::ENTRY_POINT_SPACING], axis=0)
    entry_points = np.subtract(vectors[::ENTRY_POINT_SPACING], centre, dtype=np.float64)
    sq_norms = np.einsum("ij,ij->i", entry_points, entry_points)
    num_starts = min(EXPANSIONS_PER_STEP, len(entry_points))
    results = []
    for batch in _batch_slices(
        len(queries), VALUES_PER_BATCH // (beam + num_starts * links.shape[1])
    ):
        centred = np.subtract(query_vectors[batch], centre, dtype=np.float64)
        nearest = np.argpartition(
            sq_norms - 2 * np.einsum("qv,ev->qe", centred, entry_points), num_starts - 1
        )
        starts = np.column_stack(
            [nearest[:, :num_starts] * ENTRY_POINT_SPACING, matching_rows[batch]]
        )
        nodes, distances = _beam_search(
            query_vectors[batch], starts, vectors, links, beam
        )
        in_top_k = (nodes >= 0) & (distances <= distances[:, :k][:, -1:])
        arrays = [
            query_ids[batch][np.nonzero(in_top_k)[0]],
            node_ids[nodes[in_top_k]],
            distances[in_top_k],
        ]
        results.append(pa.table(arrays, SEARCH_RESULT_SCHEMA.names))
    return pa.concat_tables(results)


def brute_force_search(probes: pa.Table, batches: Batches, k: int) -> Batches:
    """Scan all nodes (node, vector) for the ``k`` nearest to each of a few probes (owner, vector)."""
    queries = _to_matrix(probes["vector"])
    centre = np.median(queries, axis=0)
    queries = np.subtract(queries, centre, dtype=np.float64)
    step = max(k, VALUES_PER_BATCH // len(queries))
    # The score is the squared distance minus the probe's squared norm, which is constant per probe.
    nodes, scores = np.empty((len(queries), 0), np.int64), np.empty((len(queries), 0))
    for chunk in (
        batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
    ):
        points = np.subtract(_to_matrix(chunk["vector"]), centre, dtype=np.float64)
        chunk_scores = np.einsum("ij,ij->i", points, points) - 2 * queries @ points.T
        scores = np.hstack([scores, chunk_scores])
        nodes = np.hstack(
            [nodes, np.broadcast_to(chunk["node"].to_numpy(), chunk_scores.shape)]
        )
        top_k = np.argpartition(scores, min(k, nodes.shape[1]) - 1)[:, :k]
        nodes, scores = (
            np.take_along_axis(values, top_k, 1) for values in (nodes, scores)
        )
    query_ids = np.repeat(probes["owner"].to_numpy(), nodes.shape[1])
    yield pa.record_batch(
        [query_ids, nodes.ravel(), scores.ravel()], SCAN_RESULT_SCHEMA.names
    )


def _beam_search(
    queries: np.ndarray,
    frontier: np.ndarray,
    vectors: np.ndarray,
    links: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search until the beam converges; return each query's nodes and distances, nearest first."""
    visited = np.zeros((len(queries), len(links)), bool)
    nodes, distances, unexpanded = (
        np.empty((len(queries), 0), dtype) for dtype in (int, float, bool)
    )
    while True:
        frontier = np.sort(frontier)
        is_new = (np.diff(frontier, prepend=-1) != 0) & ~np.take_along_axis(
            visited, frontier, 1
        )
        query_rows = np.nonzero(is_new)[0]
        new_nodes = frontier[is_new]
        visited[query_rows, new_nodes] = True
        new_distances = np.full(frontier.shape, np.inf)
        new_distances[is_new] = _distances(queries, query_rows, vectors, new_nodes)
        pairs = [
            (nodes, np.where(is_new, frontier, -1)),
            (distances, new_distances),
            (unexpanded, is_new),
        ]
        merged = [np.hstack(pair) for pair in pairs]
        nearest = np.argsort(merged[1])[:, :beam]
        nodes, distances, unexpanded = (
            np.take_along_axis(values, nearest, 1) for values in merged
        )
        if not unexpanded.any():
            return nodes, distances
        to_expand = unexpanded & (np.cumsum(unexpanded, axis=1) <= EXPANSIONS_PER_STEP)
        unexpanded &= ~to_expand
        sources = _to_padded_matrix(
            np.nonzero(to_expand)[0], nodes[to_expand], len(queries), -1
        )
        frontier = links[sources].reshape(len(queries), -1)


def _build_neighbourhoods(
    graph: NeighbourEntries, num_nodes: int, degree: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's forward and nearest reverse neighbours, and their ``fresh`` flags."""
    reverse = _merge_nearest(
        [graph._replace(rows=graph.nodes, nodes=graph.rows)], degree
    )
    merged = _merge_nearest([graph, reverse], 2 * degree)
    neighbourhoods = _to_padded_matrix(merged.rows, merged.nodes, num_nodes, -1)
    return neighbourhoods, _to_padded_matrix(
        merged.rows, merged.fresh, num_nodes, False
    )


def _offers(
    vectors: np.ndarray,
    graph: NeighbourEntries,
    neighbourhoods: np.ndarray,
    fresh: np.ndarray,
) -> Iterator[NeighbourEntries]:
    """Yield candidate neighbours from a local join within each neighbourhood.

    Each member gets its nearest other members, up to a quarter of a neighbour list. Pairs in which
    neither member is fresh have already been compared and are skipped.
    """
    degree = len(graph.rows) // len(vectors)
    sq_radii = graph.distances[degree - 1 :: degree] ** 2
    cutoff_index = math.ceil(degree / 4) - 1
    batch_size = VALUES_PER_BATCH // (
        neighbourhoods.shape[1] * max(neighbourhoods.shape[1], vectors.shape[1])
    )
    for batch in _batch_slices(len(neighbourhoods), batch_size):
        members = neighbourhoods[batch]
        sq_distances = _new_pair_squared_distances(vectors, members, fresh[batch])
        threshold = np.minimum(
            np.sort(sq_distances)[:, :, cutoff_index], sq_radii[members]
        )
        selected = np.flatnonzero(
            sq_distances <= np.nan_to_num(threshold)[:, :, np.newaxis]
        )
        group, source, target = np.unravel_index(selected, sq_distances.shape)
        distances = np.sqrt(np.maximum(sq_distances.take(selected), 0))
        yield NeighbourEntries(
            members[group, source], members[group, target], distances, selected >= 0
        )


def _new_pair_squared_distances(
    vectors: np.ndarray, members: np.ndarray, fresh: np.ndarray
) -> np.ndarray:
    """Return pairwise squared distances per neighbourhood, or infinity where there is no new pair."""
    # Centre on one member to preserve precision for close points that are far from the origin.
    points = np.subtract(vectors[members], vectors[members[:, :1]], dtype=np.float64)
    sq_norms = np.where(members < 0, np.inf, np.einsum("csv,csv->cs", points, points))
    sq_distances = points @ (-2 * points).transpose(0, 2, 1)
    sq_distances += sq_norms[:, :, np.newaxis]
    sq_distances += sq_norms[:, np.newaxis, :]
    diagonal = np.eye(members.shape[1], dtype=bool)
    np.putmask(
        sq_distances,
        diagonal | ~(fresh[:, :, np.newaxis] | fresh[:, np.newaxis, :]),
        np.inf,
    )
    return sq_distances


def _merge_nearest(parts: list[NeighbourEntries], k: int) -> NeighbourEntries:
    """Keep each list's ``k`` nearest distinct nodes, sorted. Duplicates keep the non-fresh entry."""
    entries = NeighbourEntries(*(np.concatenate(values) for values in zip(*parts)))
    pair_keys = entries.rows * (entries.nodes.max(initial=0) + 1) + entries.nodes
    order = np.argsort(2 * pair_keys + entries.fresh)
    order = order[np.diff(pair_keys[order], prepend=-1) != 0]
    order = order[np.argsort(entries.distances[order])]
    # Pack the row and rank into one integer, which sorts much faster than two keys.
    ranked = np.sort(entries.rows[order] << 32 | np.arange(len(order)))
    top_k = order[ranked[_positions_within_group(ranked >> 32) < k] & (2**32 - 1)]
    return NeighbourEntries(*(values[top_k] for values in entries))


def _distances(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the exact Euclidean distances between paired rows of ``left`` and ``right``."""
    sq_distances = np.empty(len(left_rows))
    for batch in _batch_slices(len(left_rows), VALUES_PER_BATCH // (4 * left.shape[1])):
        diffs = left.take(left_rows[batch], axis=0).astype(np.float64)
        diffs -= right.take(right_rows[batch], axis=0)
        sq_distances[batch] = np.einsum("ij,ij->i", diffs, diffs)
    return np.sqrt(sq_distances)


def _to_padded_matrix(
    rows: np.ndarray, values: np.ndarray, num_rows: int, fill_value: int
) -> np.ndarray:
    """Convert values sorted by row index into a padded matrix with ``num_rows`` rows."""
    positions = _positions_within_group(rows)
    matrix = np.full((num_rows, positions.max(initial=0) + 1), fill_value, values.dtype)
    matrix[rows, positions] = values
    return matrix


def _positions_within_group(rows: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position among equal values. ``rows`` must be sorted."""
    return np.arange(len(rows)) - lengths_to_offsets(np.bincount(rows))[rows]


def _batch_slices(size: int, batch_size: int) -> Iterator[slice]:
    batch_size = max(1, batch_size)
    return (slice(start, start + batch_size) for start in range(0, size, batch_size))


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return _flatten_to_numpy(vectors).reshape(len(vectors), -1 if len(vectors) else 0)
