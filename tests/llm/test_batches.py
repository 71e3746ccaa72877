"""Tests for Arrow batch-to-array helpers and count aggregation across partitions."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from registrail.llm.batches import (
    sum_across_partitions,
    to_binary_array,
    split_batches,
    split_words,
    sum_segments,
    unpack,
)

TEXTS = st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aé😀", max_size=8), max_size=8)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    words, offsets = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


@deterministic_settings
@given(TEXTS)
def test_unpack_round_trips_bytes(texts):
    values, offsets = unpack(pa.array(["skipped", *texts], pa.string())[1:])
    assert to_binary_array(values, offsets).to_pylist() == [
        text.encode() for text in texts
    ]
    assert list(sum_segments(values, offsets)) == [sum(text.encode()) for text in texts]


@deterministic_settings
@given(TEXTS)
def test_split_batches_preserves_all_rows(texts):
    batches = split_batches(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], "text", 5
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


def test_sums_counts_across_partitions(spark):
    def count_buckets(batches):
        for batch in batches:
            yield np.bincount(batch["id"].to_numpy() % 5000, minlength=9000)

    total = sum_across_partitions(
        spark.range(20_000, numPartitions=3), count_buckets, (9, 1000)
    )
    assert (total[:5] == 4).all() and not total[5:].any()
