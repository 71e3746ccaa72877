"""Select documents that resemble a target corpus using importance resampling.

This follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Two
generative models, bags of hashed unigrams and bigrams, are fitted on all distinct target and raw
texts. A document's importance weight is the ratio of its probabilities under the two. Adding Gumbel
noise to the log weights and taking the top k samples k documents without replacement.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    bool_or,
    coalesce,
    col,
    isnotnull,
    lit,
    ln,
    max_by,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from registrail.llm.batches import (
    Batches,
    sum_across_partitions,
    split_batches,
    sum_segments,
    unpack,
)
from registrail.llm.corpus import document_key, sanitize_text
from registrail.operators.keyed import hint_build_side, join_lookup
from registrail.operators.ordered import scan, reverse_running_sum
from registrail.sources.scratch import materialize, materialize_with_count

BUCKET_BITS = 16
# Added to each target bucket, and proportionally to each raw bucket. This keeps the ratio of a rare
# n-gram near one, so it does not penalize a text that is absent from the target.
PSEUDO_COUNT = 32
TEXT_BYTES_PER_BATCH = 2**19

SPACE, LETTER, MARK = range(3)
BYTE_KINDS = np.array(
    [
        (
            SPACE
            if byte.isspace()
            else LETTER if byte.isalnum() or not byte.isascii() else MARK
        )
        for byte in (bytes([value]) for value in range(256))
    ],
    np.uint8,
)
# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Sentinel hashes for the start of a text and for a token that repeats the previous one.
START, REPEAT = np.uint64(1), np.uint64(2)


def hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's unigram and bigram hash buckets, and each text's token offsets.

    A token is a run of alphanumeric characters or of punctuation. A token equal to the previous one
    is replaced with the REPEAT sentinel, so repetition is the same feature regardless of the word.
    """
    data, byte_offsets = unpack(texts)
    kinds = BYTE_KINDS.take(data)
    is_run_start = np.ones(len(data) + 1, bool)
    is_run_start[1:-1] = kinds[1:] != kinds[:-1]
    is_run_start[byte_offsets] = True
    run_starts = np.flatnonzero(is_run_start[:-1])
    # Hash each run by summing the hashes of its (previous byte, current byte) pairs.
    byte_pairs = (np.roll(data, 1) * ~is_run_start[:-1]).astype(np.uint16) << 8 | data
    pair_hashes = _mix_hash(np.arange(2**16, dtype=np.uint64)).take(byte_pairs)
    is_token = kinds[run_starts] != SPACE
    tokens = np.add.reduceat(pair_hashes, run_starts)[is_token]
    offsets = np.searchsorted(run_starts[is_token], byte_offsets)
    tokens[tokens == _previous_tokens(tokens, offsets)] = REPEAT
    unigrams = _mix_hash(tokens)
    bigrams = _mix_hash(unigrams + _previous_tokens(tokens, offsets))
    return (np.stack([unigrams, bigrams]) >> np.uint64(64 - BUCKET_BITS)).astype(
        np.intp
    ), offsets


def count_ngrams(docs: DataFrame, row_weight: Column | float = 1.0) -> np.ndarray:
    """Count n-grams per hash bucket across all texts, weighting each row by ``row_weight``."""

    def count_partition(batches: Batches):
        for batch in split_batches(batches, "text", TEXT_BYTES_PER_BATCH):
            buckets, offsets = hashed_ngrams(batch["text"])
            weights = np.repeat(batch["share"].to_numpy(), np.diff(offsets))
            yield from (
                np.bincount(bucket_ids, weights, 2**BUCKET_BITS)
                for bucket_ids in buckets
            )

    weighted_docs = docs.select(
        sanitize_text().alias("text"), lit(row_weight).alias("share")
    )
    return sum_across_partitions(weighted_docs, count_partition, (2**BUCKET_BITS,))


def distinct_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per text_hash with its number of ``copies`` and whether any is ``good``.

    ``good`` is null if no copy is labelled.
    """
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(bool_and(col("quality") == 1).alias("good"))
    )
    doc_hashes = docs.select("doc_id", _text_hash())
    return materialize(
        join_lookup(doc_hashes, doc_labels, ["doc_id"], "left")
        .groupBy("text_hash")
        .agg(F.count("*").alias("copies"), bool_or("good").alias("good"))
    )


def fit_log_ratios(docs: DataFrame, texts: DataFrame) -> np.ndarray:
    """Return each bucket's log probability ratio between the good and all ``distinct_texts``.

    Duplicates of a text have a combined weight of one, so common texts are not penalized.
    """
    text_lookup = hint_build_side(texts.filter("copies > 1 OR good"))
    raw = docs.select("text", _text_hash()).join(text_lookup, "text_hash", "left")
    weight = 1 / coalesce("copies", lit(1))
    # The weights sum to integers, so round off any order-dependent floating-point error.
    target_counts, raw_counts = (
        np.rint(count_ngrams(df, weight)) for df in (raw.filter("good"), raw)
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((target_counts + PSEUDO_COUNT) / (expected_counts + PSEUDO_COUNT))


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    size: int | None = None,
    texts: DataFrame | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return key, n_ngrams, log_weight, priority (including noise) and selected for each document.

    The ``size`` highest-priority documents are selected. ``size`` defaults to the number that are
    at least as likely under the target model as under the raw one. If ``texts`` (the output of
    ``distinct_texts``) is given, that threshold is lowered to minimize errors on labelled texts.

    A null or empty text has no n-grams and a log weight of 0. Duplicate rows get the same noise and
    are selected together, even if that exceeds ``size``. IDs may be null. Empty input returns no
    rows. Other columns are ignored.
    """
    scored_docs, min_priority = _gumbel_top_k(docs, log_ratios, size, texts, seed)
    return scored_docs.withColumn("selected", col("priority") >= min_priority)


def score_quality(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """Run ``resample``, targeting the documents with quality 1 in ``labels`` (doc_id, quality).

    The weights determine the sample size, so any fraction of the rows may be rejected. Labels with
    a null ID or quality are ignored, and a document with multiple labels is good only if all are 1.
    If there are no good documents to train on, everything is selected.
    """
    texts = distinct_texts(docs, labels)
    return resample(docs, fit_log_ratios(docs, texts), texts=texts, seed=seed)


def drop_low_quality(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """Return the rows that ``score_quality`` selects, with all columns unchanged."""
    texts = distinct_texts(docs, labels)
    log_ratios = fit_log_ratios(docs, texts)
    _, min_priority = _gumbel_top_k(docs, log_ratios, None, texts, seed)
    # Recomputing the weights is cheaper than shuffling the texts to join them with their scores.
    return docs.filter(
        _importance_weight(log_ratios)["log_weight"] + _gumbel_noise(seed)
        >= min_priority
    )


def _gumbel_top_k(
    docs: DataFrame,
    log_ratios: np.ndarray,
    size: int | None,
    texts: DataFrame | None,
    seed: int,
) -> tuple[DataFrame, float]:
    """Return each document's weight and ``priority``, and the minimum selected priority."""
    weights = docs.select(
        document_key().alias("key"),
        _importance_weight(log_ratios).alias("weight"),
        _gumbel_noise(seed).alias("noise"),
    )
    scored_docs, count = materialize_with_count(
        weights.selectExpr("key", "weight.*", "weight.log_weight + noise AS priority")
    )
    if size is None:
        threshold = 0.0 if texts is None else _find_weight_threshold(scored_docs, texts)
        size = scored_docs.filter(col("log_weight") >= threshold).count()
    ranked = scan(
        scored_docs, [], ["priority"], None, count, rank=reverse_running_sum(lit(1))
    )
    min_priority = ranked.filter(col("rank") <= size).agg(F.min("priority")).first()[0]
    return scored_docs, math.inf if min_priority is None else min_priority


def _find_weight_threshold(scored_docs: DataFrame, texts: DataFrame) -> float:
    """Find the log-weight threshold, at most 0, that misclassifies the fewest labelled texts.

    Returns the midpoint of the lowest optimal interval. A small target differs from other clean
    text through sampling noise, so some good texts score below 0, and good texts outside the target
    score lower still.
    """
    negatives = (
        scored_docs.filter("log_weight < 0")
        .select("key.text_hash", "log_weight")
        .distinct()
    )
    votes, count = materialize_with_count(
        negatives.join(texts.filter(isnotnull("good")), "text_hash")
        .groupBy("log_weight")
        .agg(F.sum(when(col("good"), 1).otherwise(-1)).alias("votes"))
    )
    gains = scan(
        votes, [], ["log_weight"], None, count, gain=reverse_running_sum(col("votes"))
    )
    best_weight = max_by("log_weight", struct("gain", -col("log_weight")))
    upper_bound = gains.filter("gain >= 0").agg(best_weight).first()[0] or 0.0
    lower_bound = (
        votes.filter(col("log_weight") < upper_bound)
        .agg(F.max("log_weight"))
        .first()[0]
    )
    return upper_bound if lower_bound is None else (upper_bound + lower_bound) / 2


def _text_hash() -> Column:
    return document_key()["text_hash"].alias("text_hash")


def _importance_weight(log_ratios: np.ndarray) -> Column:
    """Build a struct of a document's ``n_ngrams`` and ``log_weight`` (its summed log ratios)."""

    def compute_weights(texts: pa.Array) -> pa.StructArray:
        buckets, offsets = hashed_ngrams(texts)
        weights = sum_segments(log_ratios.take(buckets).sum(axis=0), offsets)
        fields = {"n_ngrams": 2 * np.diff(offsets), "log_weight": weights}
        return pa.record_batch(fields).to_struct_array()

    @arrow_udf("n_ngrams long, log_weight double")
    def compute_weights_udf(texts: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"text": texts})], "text", TEXT_BYTES_PER_BATCH
        )
        return pa.concat_arrays([compute_weights(batch["text"]) for batch in batches])

    return compute_weights_udf(sanitize_text())


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the document key so it is deterministic across task retries."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), document_key()), 12) + 0.5
    ) / 2.0**52
    return -ln(-ln(uniform))


def _previous_tokens(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    shifted = np.insert(tokens, 0, START)
    shifted[offsets] = START
    return shifted[:-1]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * HASH_MULTIPLIER
    return (values ^ values >> np.uint64(29)) * HASH_MULTIPLIER
