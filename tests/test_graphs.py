"""Tests for chain traversal and connected components against pure-Python reference results."""

import random

from registrail.operators.graphs import find_chain_ends, find_connected_components
from registrail.schemas import BIGINT, columns
from tests.support import assert_same_rows, create_df


def test_finds_ends_of_long_and_merging_chains(spark):
    rng = random.Random(1)
    successors = {node: node + 1 for node in range(150)}
    successors |= {
        node: rng.choice([70, 150, node + 1, 999]) for node in range(200, 300)
    }
    edges, expected = [], []
    for node, successor in successors.items():
        end, hops = successor, 1
        while end in successors:
            end, hops = successors[end], hops + 1
        edges.append({"node": node, "successor": successor})
        expected.append({**edges[-1], "end": end, "hops": hops})
    assert_same_rows(
        find_chain_ends(
            create_df(spark, edges, columns(node=BIGINT, successor=BIGINT))
        ),
        expected,
    )


def test_finds_connected_components_in_path_star_and_cyclic_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(100), 100)
    pairs = list(zip(path, path[1:])) + [(300, node) for node in range(200, 300)]
    pairs += [rng.sample(range(400, 460), 2) for _ in range(50)] * 2
    components = {node: {node} for pair in pairs for node in pair}
    for src, dst in pairs:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    edges = [{"high": max(pair), "low": min(pair)} for pair in pairs]
    assert_same_rows(
        find_connected_components(
            create_df(spark, edges, columns(high=BIGINT, low=BIGINT))
        ),
        [
            {"node": n, "least": min(component)}
            for n, component in components.items()
            if n != min(component)
        ],
    )
