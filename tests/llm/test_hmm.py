"""Test forward-backward against brute-force enumeration, and scores against a unigram baseline."""

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from registrail.llm import hmm
from registrail.llm.batches import lengths_to_offsets
from registrail.llm.hmm import HmmParameters, score_documents
from registrail.llm.queries import language_model_scores
from tests.llm.corpora import (
    make_documents,
    generate_text,
    collect_rows,
    make_documents_df,
)
from tests.support import to_multiset, read_table_rows

STATES, SYMBOLS = 3, 4
SEQUENCES = [[2], [0, 1, 1, 3, 2], [3, 0], [1, 1, 1, 0]]
FLATTENED_SEQUENCES = np.concatenate(SEQUENCES), lengths_to_offsets(
    [len(sequence) for sequence in SEQUENCES]
)
COUNT_COLUMNS = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens"]


@pytest.fixture
def chain():
    return HmmParameters.from_counts(
        np.random.default_rng(1).random((1 + STATES + SYMBOLS, STATES))
    )


def enumerate_state_paths(params, sequence):
    """Yield each state path and its joint probability with the observed sequence."""
    for path in product(range(STATES), repeat=len(sequence)):
        transition_prob = params.transition[path[:-1], path[1:]].prod()
        yield path, params.start[path[0]] * transition_prob * params.emission[
            sequence, path
        ].prod()


def test_likelihood_matches_brute_force(chain):
    expected = [
        math.log10(sum(p for _, p in enumerate_state_paths(chain, s)))
        for s in SEQUENCES
    ]
    assert chain.log10_likelihoods(*FLATTENED_SEQUENCES) == pytest.approx(expected)


def test_expected_counts_match_brute_force(chain):
    expected = np.zeros((1 + STATES + SYMBOLS, STATES))
    for sequence in SEQUENCES:
        likelihood = sum(p for _, p in enumerate_state_paths(chain, sequence))
        for path, probability in enumerate_state_paths(chain, sequence):
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(1 + STATES + s for s in sequence),
            ]
            np.add.at(expected, (row_indices, path * 2), probability / likelihood)
    assert chain.expected_counts(*FLATTENED_SEQUENCES) == pytest.approx(expected)


def assert_base_scores(scored, rows, is_held_out):
    texts = [[*(row["text"] or "").encode().lower().split(), None] for row in rows]
    counts = Counter(
        t for row, text in zip(rows, texts) if not is_held_out(row) for t in text
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected_counts = [
        (
            row["doc_id"],
            is_held_out(row),
            len(text),
            sum(t in counts for t in text),
            counts.total(),
        )
        for row, text in zip(rows, texts)
    ]
    scores = [
        sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in text)
        for text in texts
    ]
    assert to_multiset(scored, COUNT_COLUMNS) == Counter(expected_counts)
    actual = sorted((str(row["doc_id"]), row["base_score"]) for row in scored)
    expected = sorted((str(row["doc_id"]), score) for row, score in zip(rows, scores))
    assert [score for _, score in actual] == pytest.approx(
        [s for _, s in expected], 1e-9, 1e-6
    )
    assert all(-math.inf < row["score"] < 0 for row in scored)


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scored = collect_rows(language_model_scores(spark, sample_dir))
    rows = read_table_rows(sample_dir, "documents")
    assert_base_scores(
        scored, rows, lambda row: zlib.crc32(b"%d" % row["doc_id"]) % 10 == 0
    )
    held_out = [row for row in scored if row["held_out"]]
    gain = sum(row["score"] - row["base_score"] for row in held_out)
    assert gain / sum(row["n_tokens"] for row in held_out) > 0.3


@pytest.mark.parametrize("head_words", [0, 50, 10**6])
def test_scores_edge_cases_for_any_broadcast_vocabulary_size(
    odd_docs, odd_rows, monkeypatch, head_words
):
    monkeypatch.setattr(hmm, "HEAD_WORDS", head_words)
    scored = collect_rows(
        score_documents(odd_docs, col("doc_id").between(10, 15), iterations=1)
    )
    assert_base_scores(scored, odd_rows, lambda row: row["doc_id"] in range(10, 16))


def test_hidden_states_capture_word_order(spark):
    words_a, words_b = (
        generate_text(0, 200, syllables).split()
        for syllables in ("an er th", "qu ou ez")
    )
    train_texts = [
        generate_text(seed, 200, "an er th" if seed % 2 else "qu ou ez")
        for seed in range(1, 60)
    ]
    interleaved_words = [word for pair in zip(words_a, words_b) for word in pair]
    docs = make_documents_df(
        spark,
        make_documents(
            [" ".join(words_a + words_b), " ".join(interleaved_words), *train_texts]
        ),
    )
    concatenated, interleaved = (
        score_documents(docs, col("doc_id") < 2).orderBy("doc_id").take(2)
    )
    assert concatenated.base_score == pytest.approx(interleaved.base_score)
    assert interleaved.score < concatenated.base_score < concatenated.score


def test_empty_training_set(spark, no_docs):
    rows = make_documents(["one two", None])
    scored_df = score_documents(make_documents_df(spark, rows), lit(True), iterations=1)
    assert_base_scores(collect_rows(scored_df), rows, lambda _: True)
    assert score_documents(no_docs, lit(False), iterations=1).isEmpty()
