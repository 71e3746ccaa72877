"""Tests for the nearest-neighbour graph and beam search against a brute-force baseline."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.types import ArrayType, FloatType

from registrail.llm.neighbours import build_index, search
from registrail.llm.queries import nearest_embeddings
from registrail.schemas import BIGINT, columns
from tests.llm.corpora import with_conflicting_columns
from tests.support import create_df, read_table_rows

VECTOR_SCHEMA = columns(vec_id=BIGINT, embedding=ArrayType(FloatType()))


def create_vectors_df(spark, pairs):
    return create_df(
        spark, [dict(zip(VECTOR_SCHEMA.names, pair)) for pair in pairs], VECTOR_SCHEMA
    )


def find_exact_neighbours(vectors, query_id, k=10):
    candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
    return sorted(
        candidate_ids, key=lambda i: (math.dist(vectors[query_id], vectors[i]), i)
    )[:k]


def get_verified_neighbours(result_df, vectors):
    """Verify ranks and scores, then return each query's neighbour IDs in rank order."""
    neighbours = defaultdict(list)
    for row in result_df.orderBy("rank").collect():
        neighbours[row.query_id].append(row.vec_id)
        assert row.rank == len(neighbours[row.query_id])
        distance = math.dist(vectors[row.query_id], vectors[row.vec_id])
        assert row.score == pytest.approx(distance, rel=1e-12)
    return neighbours


def compute_recall(neighbours, vectors):
    return np.mean(
        [
            len(set(ids) & set(find_exact_neighbours(vectors, q))) / 10
            for q, ids in neighbours.items()
        ]
    )


def test_recall_on_sample_embeddings(spark, large_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(large_dir, "embeddings")
    }
    neighbours = get_verified_neighbours(nearest_embeddings(spark, large_dir), vectors)
    assert neighbours.keys() == {vec_id for vec_id in vectors if vec_id % 100 == 0}
    assert compute_recall(neighbours, vectors) >= 0.95


def test_nn_descent_graph_and_narrow_beam_search_have_high_recall(spark):
    points = (1000 + np.random.default_rng(2).normal(size=(1540, 6))).astype(np.float32)
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_vectors_df(spark, vectors.items())
    index = build_index(vectors_df.filter("vec_id >= 40"), degree=12)
    graph = index.nodes.collect()
    assert sorted(row.node for row in graph) == list(range(1500))
    assert (
        compute_recall(
            {r.node: r.links for r in graph[:100]}, {r.node: r.vector for r in graph}
        )
        > 0.9
    )
    neighbours = get_verified_neighbours(
        search(index, vectors_df.filter("vec_id < 40"), beam=16), vectors
    )
    assert len(neighbours) == 40 and compute_recall(neighbours, vectors) > 0.9


def test_search_widens_beam_to_reach_min_recall(spark):
    points = (1000 + np.random.default_rng(3).normal(size=(2000, 32))).astype(
        np.float32
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_vectors_df(spark, vectors.items())
    index = build_index(vectors_df, degree=6, max_passes=1)
    queries_df = vectors_df.filter("vec_id < 80")
    fixed_beam_df = search(index, queries_df, beam=32)
    adaptive_beam_df = search(index, queries_df, beam=32, min_recall=0.93, probes=40)
    assert (
        compute_recall(get_verified_neighbours(fixed_beam_df, vectors), vectors) < 0.8
    )
    assert (
        compute_recall(get_verified_neighbours(adaptive_beam_df, vectors), vectors)
        >= 0.9
    )


def test_handles_invalid_extreme_and_duplicate_vectors(spark):
    valid_vectors = {
        n: [1.0, 1.0] if n % 3 == 0 else [n % 5 + 1.0, n % 7 - 0.0] for n in range(90)
    }
    valid_vectors |= {-(2**63): [2.0**100, -(2.0**100)], 2**63 - 1: [2.0**-100, -0.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 100),
        (None, [1.0, 1.0]),
        (1, valid_vectors[1]),
    ]
    vectors_df = with_conflicting_columns(
        create_vectors_df(spark, [*rows, (2, [9.0, 9.0])]), "vector", "node"
    )
    neighbours = get_verified_neighbours(
        search(build_index(vectors_df), vectors_df, min_recall=1), valid_vectors
    )
    assert neighbours == {
        query_id: find_exact_neighbours(valid_vectors, query_id)
        for query_id in valid_vectors
    }


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_vectors(spark, count):
    vectors = {n: [n + 1.0] for n in range(count)}
    vectors_df = create_vectors_df(spark, vectors.items())
    neighbours = get_verified_neighbours(
        search(build_index(vectors_df), vectors_df, min_recall=1), vectors
    )
    assert neighbours == {
        n: find_exact_neighbours(vectors, n) for n in vectors if count > 1
    }


@pytest.mark.parametrize("clusters", [1, 60])
def test_sharded_build_and_search_stay_within_job_limit(spark, clusters):
    rng = np.random.default_rng(4)
    centroids = 50 * rng.normal(size=(clusters, 24))
    points = centroids[rng.integers(clusters, size=6500)] + rng.normal(size=(6500, 24))
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    vectors_df = create_vectors_df(spark, vectors.items())
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    index = build_index(vectors_df)
    neighbours = get_verified_neighbours(
        search(index, vectors_df.filter("vec_id % 200 = 0")), vectors
    )
    assert scheduler.numTotalJobs() - jobs_before <= 45
    assert index.shards == 3 and index.nodes.count() == index.members.count() == 6500
    assert len(neighbours) == 33 and compute_recall(neighbours, vectors) >= 0.95
