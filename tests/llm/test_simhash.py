"""Tests for SimHash fingerprints and connected components against a brute-force baseline."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from registrail.llm.queries import near_duplicates
from registrail.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    find_spanning_edges,
)
from registrail.operators import keyed
from registrail.schemas import BIGINT, columns
from tests.support import assert_same_rows, to_multiset, create_df, read_table_rows


def compute_reference_simhash(text, shingle_size=4):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[start : start + shingle_size]).encode(), 42)
        for start in starts
    ]
    digests = np.array([shingle_hash.intdigest() for shingle_hash in hashes], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (digests >> bit & 1).sum() > len(digests)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def cluster_by_brute_force(rows, shingle_size=4, radius=4):
    doc_fingerprints = [
        (row["doc_id"], compute_reference_simhash(row["text"], shingle_size))
        for row in rows
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "group": min(components[fingerprint]),
            "component_id": min(
                (
                    i
                    for i, other in doc_fingerprints
                    if other in components[fingerprint] and i is not None
                ),
                default=None,
            ),
        }
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_all_bit_differences_within_radius(radius):
    bits = [1 << bit for bit in range(64)]
    differences = np.array(
        [sum(flipped_bits) for flipped_bits in combinations(bits, radius)], np.uint64
    )
    masks = covering_masks(radius)
    assert np.any([differences & np.uint64(mask) == 0 for mask in masks], axis=0).all()
    assert min(mask.bit_count() for mask in masks) >= 32


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = cluster_by_brute_force(read_table_rows(sample_dir, "documents"))
    assert len({row["group"] for row in expected}) < len(
        {row["fingerprint"] for row in expected}
    )
    assert_same_rows(near_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize(("width", "radius"), [(4, 4), (2, 6)])
def test_edge_case_documents_match_brute_force(odd_docs, odd_rows, width, radius):
    result_df = find_near_duplicates(odd_docs, width, radius)
    assert_same_rows(result_df, cluster_by_brute_force(odd_rows, width, radius))


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_deduplication_keeps_one_original_row_per_component(
    odd_docs, odd_rows, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", broadcast_bytes)
    deduplicated_df = drop_near_duplicates(odd_docs)
    representatives = {
        row["group"]: {"doc_id": row["component_id"]}
        for row in cluster_by_brute_force(odd_rows)
    }
    assert deduplicated_df.columns == odd_docs.columns and not to_multiset(
        deduplicated_df
    ) - to_multiset(odd_docs)
    assert to_multiset(deduplicated_df, ["doc_id"]) == to_multiset(
        representatives.values()
    )


@pytest.mark.parametrize("block_size", [8, 1024])
def test_skewed_buckets_preserve_connected_components(spark, block_size):
    rng = random.Random(5)
    fingerprints = {
        -(2**62) ^ sum(1 << bit for bit in rng.sample(range(28), 7)) for _ in range(400)
    }
    fingerprints_df = create_df(
        spark,
        [{"fingerprint": value} for value in fingerprints],
        columns(fingerprint=BIGINT),
    )
    expected = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )
    assert 10 < len(set(expected.values())) < 390
    assert (
        find_connected_components(
            fingerprints, find_spanning_edges(fingerprints_df, 4, block_size).collect()
        )
        == expected
    )


def test_handles_empty_input(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()
