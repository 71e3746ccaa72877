"""Tests for importance resampling: quality filtering and sampling probabilities."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from registrail.llm.corpus import read_table
from registrail.llm.importance import (
    BUCKET_BITS,
    count_ngrams,
    drop_low_quality,
    hashed_ngrams,
    score_quality,
    resample,
)
from registrail.operators import keyed
from registrail.schemas import BIGINT, INT, columns
from tests.llm.corpora import make_documents, collect_rows, make_documents_df
from tests.support import to_multiset, create_df, get_physical_plan, read_table_rows

LABEL_SCHEMA = columns(doc_id=BIGINT, quality=INT)


def get_ngram_buckets(*texts):
    return hashed_ngrams(pa.array(texts, pa.string()))[0]


def test_ngrams_depend_only_on_tokens():
    assert (get_ngram_buckets("one, two") == get_ngram_buckets("\none ,\t two ")).all()
    per_doc_buckets = np.hstack(
        [get_ngram_buckets("one two"), get_ngram_buckets("two one")]
    )
    assert (get_ngram_buckets("one two", "", "two one") == per_doc_buckets).all()
    assert len(set(per_doc_buckets[0])) == 2 and len(set(per_doc_buckets[1])) == 4
    assert (
        get_ngram_buckets("so so so")[:, -1] == get_ngram_buckets("no no no")[:, -1]
    ).all()


def test_predicts_held_out_labels(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, table) for table in ("documents", "labels")
    )
    scored_df = score_quality(docs, labels.filter("doc_id % 2 = 0"))
    selected = dict(scored_df.select("key.doc_id", "selected").collect())
    held_out = [
        label for label in read_table_rows(large_dir, "labels") if label["doc_id"] % 2
    ]
    negatives, positives = (
        [selected[x["doc_id"]] for x in held_out if x["quality"] == q] for q in (0, 1)
    )
    assert np.mean(positives) > 0.99 and np.mean(negatives) < 0.1


@pytest.mark.parametrize("added", ["clean copies", "junk copies", "junk source"])
def test_filters_low_quality_when_a_third_of_rows_are_unlabelled(
    spark, sample_dir, added
):
    rows = read_table_rows(sample_dir, "documents")
    quality = {
        label["doc_id"]: label["quality"]
        for label in read_table_rows(sample_dir, "labels")
    }
    is_clean = added == "clean copies"
    candidates = [row["text"] for row in rows if quality.get(row["doc_id"]) == is_clean]
    texts = [next(text for text in candidates if len(text) > 500)] * (len(rows) // 2)
    if added == "junk source":
        # Synthetic spam with no duplicate texts.
        rng = random.Random(0)
        words = "buy cheap click free here now offer win".split()
        texts = [" ".join(rng.choices(words, k=60)) for _ in texts]
    unlabelled_rows = make_documents(texts, first_id=10**9)
    docs = make_documents_df(spark, rows + unlabelled_rows)
    labels = read_table(spark, sample_dir, "labels")
    selected_ids = {
        row["doc_id"] for row in collect_rows(drop_low_quality(docs, labels))
    }
    negatives, positives = (
        [doc_id in selected_ids for doc_id in quality if quality[doc_id] == q]
        for q in (0, 1)
    )
    assert np.mean(positives) > 0.99 and np.mean(negatives) < 0.1
    assert {row["doc_id"] in selected_ids for row in unlabelled_rows} == {is_clean}


def test_duplicates_do_not_affect_weights(spark):
    def compute_weights(num_copies):
        rows = make_documents(
            ["other words", "good text", *["good words", "junk words"] * num_copies]
        )
        positive_labels = [
            {"doc_id": row["doc_id"], "quality": 1}
            for row in rows
            if "good" in row["text"]
        ]
        scored_df = score_quality(
            make_documents_df(spark, rows),
            create_df(spark, positive_labels, LABEL_SCHEMA),
        )
        return set(scored_df.select("key.text_hash", "log_weight").collect())

    assert compute_weights(49) == compute_weights(1)


def test_samples_documents_in_proportion_to_weight(spark):
    log_ratios = np.zeros(2**BUCKET_BITS)
    log_ratios[get_ngram_buckets("heavy")[0]] = math.log(3)
    docs = make_documents_df(spark, make_documents(["heavy", "light"] * 20_000))
    sampled = collect_rows(resample(docs, log_ratios, size=1000).filter("selected"))
    assert (
        len(sampled) == 1000
        and 700 < sum(row["log_weight"] > 0 for row in sampled) < 790
    )


def test_edge_case_counts_and_weights_include_all_ngrams(odd_docs, odd_rows):
    per_doc_buckets = [get_ngram_buckets(row["text"] or "").ravel() for row in odd_rows]
    expected_counts = np.bincount(
        np.concatenate(per_doc_buckets), minlength=2**BUCKET_BITS
    )
    assert (count_ngrams(odd_docs) == expected_counts).all()
    log_ratios = np.random.default_rng(0).normal(size=2**BUCKET_BITS)
    rows = sorted(
        collect_rows(resample(odd_docs, log_ratios, size=20)),
        key=lambda r: -r["priority"],
    )
    expected_weights = sorted(log_ratios[buckets].sum() for buckets in per_doc_buckets)
    assert sorted(row["log_weight"] for row in rows) == pytest.approx(expected_weights)
    assert all(
        row["selected"] == (row["priority"] >= rows[19]["priority"]) for row in rows
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_handles_edge_case_labels(spark, odd_docs, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", broadcast_bytes)
    label_rows = [
        (20, 1),
        (20, 1),
        (21, 1),
        (21, 0),
        (22, None),
        (None, 1),
        (999, 0),
        (30, 1),
    ]
    labels = create_df(
        spark,
        [dict(zip(LABEL_SCHEMA.names, label)) for label in label_rows],
        LABEL_SCHEMA,
    )
    filtered_df = drop_low_quality(odd_docs, labels)
    assert filtered_df.columns == odd_docs.columns and not to_multiset(
        filtered_df
    ) - to_multiset(odd_docs)
    assert odd_docs.count() / 2 <= filtered_df.count() < odd_docs.count()
    selected_df = (
        score_quality(odd_docs, labels).filter("selected").select("key.doc_id")
    )
    assert to_multiset(filtered_df, ["doc_id"]) == to_multiset(
        selected_df
    ) and "Exchange" not in get_physical_plan(filtered_df)


def test_empty_labels_or_documents(spark, odd_docs, no_docs):
    assert to_multiset(
        drop_low_quality(odd_docs, create_df(spark, [], LABEL_SCHEMA))
    ) == to_multiset(odd_docs)
    assert score_quality(
        no_docs, create_df(spark, [{"doc_id": 1, "quality": 1}], LABEL_SCHEMA)
    ).isEmpty()
