"""Tests for hierarchical token budget allocation and filling leaf quotas in epoch order."""

from collections import Counter, defaultdict
from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from registrail.llm import mixing
from registrail.llm.mixing import (
    WILDCARD,
    LEVELS,
    Mixture,
    allocate_quotas,
    mix,
    select_epochs,
)
from registrail.llm.queries import MIXTURE, source_mixture
from tests.llm.corpora import make_documents, collect_rows, make_documents_df
from tests.support import to_multiset, read_table_rows

A = ("web", "en", "a")
B = ("web", "en", "b")
C = ("web", "de", "a")
D = ("books", "en", "d")
AMPLE_SUPPLY = 10**6


@pytest.mark.parametrize(
    ("supply", "quotas"),
    [
        (
            [AMPLE_SUPPLY, AMPLE_SUPPLY, AMPLE_SUPPLY, AMPLE_SUPPLY],
            [100, 100, 200, 400],
        ),
        ([40, AMPLE_SUPPLY, AMPLE_SUPPLY, AMPLE_SUPPLY], [40, 160, 200, 400]),
        ([40, 60, AMPLE_SUPPLY, AMPLE_SUPPLY], [40, 60, 300, 400]),
        ([40, 60, 50, AMPLE_SUPPLY], [40, 60, 50, 650]),
        ([40, 60, 50, 70], [40, 60, 50, 70]),
    ],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(supply, quotas):
    allocated = allocate_quotas(
        dict(zip((A, B, C, D), supply)), Mixture(total_tokens=800, max_epochs=1)
    )
    assert list(allocated.values()) == quotas


def test_explicit_weight_overrides_wildcard():
    weights = {
        ("books",): 0,
        (WILDCARD, "en"): 9,
        ("web", "en"): 3,
        (WILDCARD, WILDCARD, "b"): 2,
    }
    supply = dict.fromkeys((A, B, C, D), AMPLE_SUPPLY)
    assert allocate_quotas(supply, Mixture(weights, total_tokens=400)) == {
        A: 100,
        B: 200,
        C: 100,
        D: 0,
    }


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.tuples(*[st.sampled_from("xyz")] * 3), st.integers(0, 99)),
    st.lists(st.floats(0.01, 9), min_size=3, max_size=3),
    st.integers(0, 3000),
)
def test_quotas_sum_to_budget_capped_by_supply(supply, weights, budget):
    weights_by_path = dict(
        zip([("x",), (WILDCARD, "y"), (WILDCARD, WILDCARD, "z")], weights)
    )
    quotas = allocate_quotas(supply, Mixture(weights_by_path, total_tokens=budget))
    assert sum(quotas.values()) == min(budget, 2 * sum(supply.values()))
    assert all(0 <= quotas[leaf] <= 2 * supply[leaf] for leaf in supply)


def assert_quotas_are_met(samples, rows, mixture):
    supply = Counter()
    doc_tokens = defaultdict(Counter)
    sampled_tokens = Counter()
    for row in rows:
        domain = mixture.domains.get(row["source"], mixture.other_domain)
        leaf = (domain, row["lang"] or "", row["source"] or "")
        text = row["text"] or ""
        supply[leaf] += len(text.encode().split()) + 1
        doc_tokens[leaf][row["doc_id"], text] += len(text.encode().split()) + 1
    for sample in samples:
        sampled_tokens[tuple(sample[level] for level in LEVELS)] += sample["n_tokens"]
    for leaf, quota in allocate_quotas(supply, mixture).items():
        assert quota <= sampled_tokens[leaf] < quota + max(doc_tokens[leaf].values())


def test_sample_corpus_meets_quotas(spark, sample_dir):
    samples = collect_rows(source_mixture(spark, sample_dir))
    assert_quotas_are_met(samples, read_table_rows(sample_dir, "documents"), MIXTURE)
    assert set(to_multiset(samples, ["doc_id", "epoch"]).values()) == {1}
    assert {sample["epoch"] for sample in samples} == {0, 1}
    sorted_samples = sorted(samples, key=itemgetter(*LEVELS, "epoch", "draw"))
    for _, (*untruncated, last) in groupby(sorted_samples, itemgetter(*LEVELS)):
        assert all(
            sample["taken_tokens"] == sample["n_tokens"] for sample in untruncated
        )
        assert (
            sum(sample["n_tokens"] for sample in untruncated) + last["taken_tokens"]
            == last["leaf_quota"]
        )


def test_mixes_edge_case_documents(odd_docs, odd_rows):
    mixture = Mixture(corpus_share=1.5)
    assert_quotas_are_met(
        collect_rows(select_epochs(odd_docs, mixture)), odd_rows, mixture
    )
    upsampled_df = mix(odd_docs, Mixture(corpus_share=5))
    assert upsampled_df.columns == odd_docs.columns and to_multiset(
        upsampled_df
    ) == to_multiset(odd_docs) + to_multiset(odd_docs)


@pytest.mark.usefixtures("many_slices")
class TestSkewedLeaf:
    def test_larger_budget_selects_a_superset(self, spark):
        def collect_samples(mixture, num_partitions):
            docs = make_documents_df(
                spark, make_documents(["0123456789"] * 300), num_partitions
            )
            selected_df = select_epochs(docs, mixture, col("n_chars")).select(
                "row.doc_id", "epoch"
            )
            return set(selected_df.collect())

        base_mixture = Mixture(total_tokens=4000)
        small_sample = collect_samples(base_mixture, 1)
        large_sample = collect_samples(replace(base_mixture, total_tokens=4995), 5)
        assert (len(small_sample), len(large_sample)) == (
            400,
            500,
        ) and small_sample < large_sample
        assert collect_samples(replace(base_mixture, seed=1), 1) != small_sample


def test_empty_input(no_docs):
    assert mix(no_docs, MIXTURE).isEmpty()


def test_rejects_negative_weights_and_too_many_leaves(odd_docs, monkeypatch):
    with pytest.raises(ValueError, match="negative"):
        Mixture({("web",): -1})
    monkeypatch.setattr(mixing, "MAX_LEAVES", 2)
    with pytest.raises(ValueError, match="leaves"):
        mix(odd_docs, MIXTURE)
