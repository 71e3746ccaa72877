"""A hidden Markov language model, trained with Baum-Welch over an entire corpus.

Each text is tokenized into ASCII-lowercased words followed by an end token. Hidden states emit
symbols. The end token and each frequent word have a dedicated symbol. Other words are bucketed into
shared symbols by suffix, and split a symbol's probability in proportion to their smoothed counts.
This bounds the matrix sizes while keeping the vocabulary complete and distributed: its head is
broadcast, and its tail is looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from registrail.llm.batches import (
    Batches,
    sum_across_partitions,
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    split_batches,
    split_words,
    sum_segments,
    unpack,
)
from registrail.llm.corpus import sanitize_text
from registrail.sources.scratch import materialize, materialize_with_metrics

# Additive smoothing for every word count, including the out-of-vocabulary token's.
SMOOTHING = 0.1
HEAD_WORDS = 2**18
HEAD_WORD_BYTES = 64
# Symbol ID layout: suffix buckets, then the end token, then the frequent words.
SUFFIX_BUCKETS = 4093
SUFFIX_BYTES = 3
END = SUFFIX_BUCKETS
MAX_WORD_SYMBOLS = 2**14
MIN_WORD_SYMBOL_COUNT = 8
SYMBOL_TYPE = np.dtype("<u2")
TEXT_BYTES_PER_BATCH = 8 * 2**20
TRAINING_SYMBOLS_PER_BATCH = 2**18


@dataclass(frozen=True)
class HmmParameters:
    """The initial-state, transition and emission probabilities of an HMM."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HmmParameters:
        """Estimate smoothed parameters from the output of ``expected_counts`` (the M-step)."""
        start, transition, emission = np.split(
            counts + SMOOTHING, [1, 1 + counts.shape[1]]
        )
        return cls(
            start[0] / start.sum(),
            transition / transition.sum(axis=1, keepdims=True),
            emission / emission.sum(axis=0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's exact log10 likelihood, marginalized over all state paths."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths)
        log_likelihoods = np.zeros(len(order))
        for _, _, scale in self._forward(symbols, offsets[order], lengths[order]):
            log_likelihoods[: len(scale)] += np.log10(scale)
        return log_likelihoods[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute expected counts with the forward-backward algorithm (the E-step).

        The result stacks one row of initial-state counts, one row of transition counts per state,
        and one row of emission counts per symbol.
        """
        lengths = np.diff(offsets)
        order = np.argsort(-lengths)
        observed, beliefs, _ = zip(
            *self._forward(symbols, offsets[order], lengths[order])
        )
        pair_sums = np.zeros_like(self.transition)
        # Backward pass: smooth each belief in place using all later observations.
        for current_belief, next_belief in zip(beliefs[-2::-1], beliefs[::-1]):
            active_belief = current_belief[: len(next_belief)]
            posterior_ratio = next_belief / (active_belief @ self.transition)
            pair_sums += active_belief.T @ posterior_ratio
            active_belief *= posterior_ratio @ self.transition.T
        observed, posteriors = np.concatenate(observed, dtype=np.intp), np.concatenate(
            beliefs
        )
        emissions = [
            np.bincount(observed, weights, len(self.emission))
            for weights in posteriors.T
        ]
        return np.vstack(
            [
                beliefs[0].sum(axis=0),
                pair_sums * self.transition,
                np.transpose(emissions),
            ]
        )

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator:
        """Run the scaled forward algorithm on a batch of sequences sorted by descending length.

        At each step, yields for the active sequences: the observed symbol, the state probabilities
        given all symbols so far, and the probability of the symbol given the preceding ones.
        """
        predicted = self.start[np.newaxis]
        ones = np.ones(len(self.start))
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            observed = symbols.take(starts[:n_active] + step)
            belief = self.emission.take(observed, axis=0)
            belief *= predicted[:n_active]
            scale = belief @ ones
            belief /= scale[:, np.newaxis]
            yield observed, belief, scale
            predicted = belief @ self.transition


@dataclass(frozen=True)
class Vocabulary:
    """Token counts for the training corpus."""

    # Up to HEAD_WORDS of the most frequent words. Columns: word, count, symbol.
    head: pa.Table
    # All remaining words. Columns: word, count.
    tail: DataFrame
    # Sum of the smoothed word counts for each symbol.
    masses: np.ndarray
    documents: int
    tokens: int
    distinct: int


def score_documents(
    docs: DataFrame,
    held_out: Column,
    n_states: int = 8,
    iterations: int = 6,
    window: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score every document.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, and two
    log10 probabilities of the full text: base_score under the smoothed unigram model, and score
    under the hidden Markov model. See ``train`` for the other arguments.

    A null or empty text consists of just the end token. Texts are scored as a single sequence
    regardless of length. Duplicate rows are each counted and scored, and IDs may be null. With no
    training data, every token is unknown. Empty input returns no rows. Other columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(False)).alias("held_out"),
        sanitize_text().alias("text"),
    )
    vocabulary = count_vocabulary(texts.filter(~col("held_out")))
    encoded = encode(texts, vocabulary)
    model = train(
        encoded.filter(~col("held_out")), vocabulary, n_states, iterations, window, seed
    )
    return score(encoded, vocabulary, model)


def count_vocabulary(texts: DataFrame) -> Vocabulary:
    """Count every word in the texts and assign dedicated symbols to the frequent ones."""

    def count_words(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", TEXT_BYTES_PER_BATCH):
            words, counts = (
                split_words(pc.ascii_lower(batch["text"]))[0].value_counts().flatten()
            )
            yield pa.record_batch(
                {"word": words, "symbol": _suffix_symbols(words), "count": counts}
            )

    words, metrics = materialize_with_metrics(
        texts.select("text")
        .mapInArrow(count_words, "word string, symbol int, count long")
        .groupBy("word", "symbol")
        .agg(F.sum("count").alias("count")),
        distinct=F.count("*"),
        tokens=zeroifnull(F.sum("count")),
    )
    in_head = _head_condition(words)
    head = (
        words.filter(in_head)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    counts = head["count"].to_numpy()
    symbols = head["symbol"].to_numpy().copy()
    n_word_symbols = min(
        MAX_WORD_SYMBOLS, np.count_nonzero(counts >= MIN_WORD_SYMBOL_COUNT)
    )
    symbols[:n_word_symbols] = END + 1 + np.arange(n_word_symbols)

    n_docs = texts.count()
    tail = words.filter(~in_head)
    masses = np.zeros(END + 1 + n_word_symbols)
    np.add.at(masses, symbols, counts + SMOOTHING)
    for symbol, mass in (
        tail.groupBy("symbol").agg(F.sum(col("count") + SMOOTHING)).collect()
    ):
        masses[symbol] += mass
    masses[:SUFFIX_BUCKETS] += SMOOTHING
    masses[END] = n_docs + SMOOTHING
    return Vocabulary(
        head=pa.table(
            {"word": head["word"], "count": counts, "symbol": symbols}
        ).combine_chunks(),
        tail=tail.drop("symbol"),
        masses=masses,
        documents=n_docs,
        tokens=metrics["tokens"] + n_docs,
        distinct=metrics["distinct"] + (n_docs > 0),
    )


def encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each text as ``symbols``, along with its ``head_log_counts`` and ``tail_words``.

    The result is materialized so each training pass reads this compact form instead of the texts.
    """
    broadcast_head = texts.sparkSession.sparkContext.broadcast(vocabulary.head)

    def encode_batches(batches: Batches) -> Batches:
        head = broadcast_head.value
        # Append a sentinel entry for words that are not in the head.
        log_counts = np.append(np.log10(head["count"].to_numpy() + SMOOTHING), 0.0)
        head_symbols = np.append(head["symbol"].to_numpy(), 0).astype(SYMBOL_TYPE)
        for batch in split_batches(batches, "text", TEXT_BYTES_PER_BATCH):
            words, offsets = split_words(pc.ascii_lower(batch["text"]))
            head_indices = (
                pc.index_in(words, head["word"]).fill_null(len(head)).to_numpy()
            )
            tail_positions = np.flatnonzero(head_indices == len(head))
            symbols = head_symbols[head_indices]
            tail_words = words.take(tail_positions)
            symbols[tail_positions] = _suffix_symbols(tail_words)
            lengths = np.diff(offsets) + 1
            encoded_columns = {
                "n_tokens": lengths,
                "symbols": to_binary_array(
                    np.insert(symbols, offsets[1:], END), lengths_to_offsets(lengths)
                ),
                "head_log_counts": sum_segments(log_counts[head_indices], offsets),
                "tail_words": to_list_array(
                    tail_words, np.searchsorted(tail_positions, offsets)
                ),
            }
            passthrough = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            yield pa.record_batch({**passthrough, **encoded_columns})

    extra_ddl = "n_tokens long, symbols binary, head_log_counts double, tail_words array<string>"
    encoded = texts.mapInArrow(
        encode_batches, f"{texts.drop('text').schema.toDDL()}, {extra_ddl}"
    )
    # Materialize the nondeterministic row IDs so a later task retry cannot change them.
    return materialize(encoded.withColumn("row_number", monotonically_increasing_id()))


def train(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    n_states: int,
    iterations: int,
    window: int,
    seed: int,
) -> HmmParameters:
    """Fit the HMM with Baum-Welch, summing expected counts across partitions on each iteration.

    Training uses every token, in consecutive chunks of ``window`` tokens, which bounds the memory
    of the backward pass regardless of text length.
    """
    # Initialize states with noisy word counts and a self-transition bias, so that they capture
    # persistent properties such as language or style.
    noise = np.random.default_rng(seed).lognormal(
        size=(len(vocabulary.masses), n_states)
    )
    counts = np.vstack(
        [
            np.ones(n_states),
            n_states * np.eye(n_states),
            vocabulary.masses[:, np.newaxis] * noise,
        ]
    )
    for _ in range(iterations):
        counts = _expected_counts(
            encoded, HmmParameters.from_counts(counts), window, counts.shape
        )
    return HmmParameters.from_counts(counts)


def score(
    encoded: DataFrame, vocabulary: Vocabulary, model: HmmParameters
) -> DataFrame:
    """Replace the ``encode`` columns with n_tokens, n_known, train_tokens, base_score and score."""
    # A word's probability is its smoothed count times its symbol's emission rate. The counts do not
    # depend on the state, so they are factored in after the forward pass.
    rates = HmmParameters(
        model.start, model.transition, model.emission / vocabulary.masses[:, np.newaxis]
    )

    @arrow_udf("double")
    def compute_log_rates(symbols: pa.Array) -> pa.Array:
        return pa.array(rates.log10_likelihoods(*unpack(symbols, SYMBOL_TYPE)))

    tail_stats = (
        encoded.select("row_number", explode("tail_words").alias("word"))
        .join(vocabulary.tail, "word", "left")
        .groupBy("row_number")
        .agg(
            F.sum(log10(zeroifnull("count") + SMOOTHING)).alias("tail_log_counts"),
            count_if(isnull("count")).alias("unknown"),
        )
    )
    n_tokens = col("n_tokens")
    log_counts = (
        col("head_log_counts")
        + zeroifnull("tail_log_counts")
        + math.log10(vocabulary.documents + SMOOTHING)
    )
    log_total = math.log10(vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1))
    return (
        encoded.withColumn("log_rates", compute_log_rates("symbols"))
        .drop("symbols", "tail_words")
        .join(tail_stats, "row_number", "left")
        .withColumns(
            {
                "n_known": n_tokens
                - zeroifnull("unknown")
                - int(vocabulary.documents == 0),
                "train_tokens": lit(vocabulary.tokens).cast("long"),
                "base_score": log_counts - n_tokens * log_total,
                "score": log_counts + col("log_rates"),
            }
        )
        .drop(
            "row_number", "head_log_counts", "tail_log_counts", "unknown", "log_rates"
        )
    )


def _expected_counts(
    encoded: DataFrame, model: HmmParameters, window: int, shape: tuple[int, ...]
) -> np.ndarray:
    def count_partition(batches: Batches) -> Iterator[np.ndarray]:
        batch_size = max(1, TRAINING_SYMBOLS_PER_BATCH // window)
        for batch in batches:
            symbols, offsets = unpack(batch["symbols"], SYMBOL_TYPE)
            window_starts = [
                np.arange(*span, window) for span in zip(offsets, offsets[1:])
            ]
            window_offsets = np.concatenate([*window_starts, offsets[-1:]])
            for start in range(0, len(window_offsets) - 1, batch_size):
                yield model.expected_counts(
                    symbols, window_offsets[start : start + batch_size + 1]
                )

    return sum_across_partitions(encoded.select("symbols"), count_partition, shape)


def _head_condition(words: DataFrame) -> Column:
    """Build a filter for up to HEAD_WORDS of the most frequent short words, using a histogram."""
    bucket = when(octet_length("word") <= HEAD_WORD_BYTES, floor(8 * log2("count")))
    histogram = words.groupBy(bucket.alias("level")).count()
    running_total, cutoff = 0, -1
    for bucket_id, count in sorted(histogram.dropna().collect(), reverse=True):
        if (running_total := running_total + count) > HEAD_WORDS:
            cutoff = bucket_id
            break
    return coalesce(bucket > cutoff, lit(False))


def _suffix_symbols(words: pa.Array) -> np.ndarray:
    """Hash each word's trailing bytes to a shared suffix symbol."""
    data, offsets = unpack(words)
    suffixes = np.zeros(len(words), np.int32)
    for i in range(1, SUFFIX_BYTES + 1):
        suffixes = suffixes << 8 | data[np.maximum(offsets[1:] - i, offsets[:-1])]
    return suffixes % SUFFIX_BUCKETS
