"""Detect credentials in text using fixed regex patterns and a randomness model.

Two character-level Markov models are trained on labelled samples: one on random strings and one on
ordinary identifiers. Any long run of key characters is reported if it is much more likely under the
random model. This detects keys that have no known format and no identifying keyword nearby.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from importlib import import_module
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    repeat,
    right,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    split,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from registrail.llm.batches import (
    Batches,
    sum_across_partitions,
    lengths_to_offsets,
    sum_segments,
)
from registrail.llm.corpus import select_key_and_text, sanitize_text

# Matches with the same start position are reported in this order. A span covers the whole match.
# Group 1 captures the secret, and a match is dropped if that is shorter than the given length.
PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
RANDOM = "random"
ALPHABET = string.ascii_letters + string.digits + "+/_-"
# Maps each byte to its model code: 0 is start padding and 1 is any character outside ALPHABET.
CODES = np.array(
    [0, *(ALPHABET.find(chr(byte)) + 2 for byte in range(1, 256))], np.intp
)
CODE_COUNT = len(ALPHABET) + 2
# Backoff smoothing: the count at which a context weighs as much as its lower-order context, and the
# minimum weight of the lower-order context, since unseen identifiers differ from all the samples.
BACKOFF_COUNT = 64
BACKOFF_SHARE = 0.2
# Identifiers from these modules supply programming vocabulary, even if the corpus is only prose.
PROGRAM_MODULES = (
    "argparse ast asyncio builtins collections.abc configparser decimal functools inspect logging "
    "operator os pickle shutil socket statistics sys tarfile threading typing unittest"
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log2 probability ratios (random over ordinary) for each character given its context."""

    log_ratios: np.ndarray

    def bits(self, strings: Sequence[str]) -> np.ndarray:
        """Return each string's log-likelihood ratio. Positive values favour the random model."""
        ngram_ids, offsets = _ngram_cells(strings, self.log_ratios.ndim - 1)
        return sum_segments(self.log_ratios.take(ngram_ids), offsets)


def train(samples: DataFrame, order: int = 2) -> RandomnessModel:
    """Fit both models, with contexts of ``order`` characters, to samples (text, is_random).

    Samples containing nulls are ignored. A model with no samples has a uniform distribution.
    """
    shape = (CODE_COUNT,) * (order + 1)

    def count_ngrams(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            ngram_ids, offsets = _ngram_cells(batch["text"].to_pylist(), order)
            labels = np.repeat(
                batch["is_random"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            yield np.bincount(
                labels * np.prod(shape) + ngram_ids, minlength=2 * np.prod(shape)
            )

    ordinary_counts, random_counts = sum_across_partitions(
        samples.select("text", "is_random").dropna(), count_ngrams, (2, *shape)
    )
    return RandomnessModel(
        np.log2(
            _smoothed_probabilities(random_counts)
            / _smoothed_probabilities(ordinary_counts)
        ).astype(np.float32)
    )


def generate_labelled_samples(
    docs: DataFrame,
    num_docs: int = 2000,
    samples_per_doc: int = 32,
    num_random: int = 60_000,
) -> DataFrame:
    """Generate synthetic samples for ``train`` when no hand-labelled data is available.

    Ordinary samples are identifiers in common naming styles, built from programming vocabulary and
    words from about ``num_docs`` documents, so that long words in the corpus's languages do not
    cause false positives. Random samples are digests in common key encodings.
    """
    spark = docs.sparkSession
    sample_modulus = max(1, docs.count() // num_docs)
    words = array_distinct(
        regexp_extract_all("text", lit(r"\b[A-Za-z][a-z]{2,23}\b"), 0)
    )
    corpus_words = (
        select_key_and_text(docs)
        .filter(xxhash64("key") % sample_modulus == 0)
        .select(words.alias("words"), xxhash64("key").alias("seed"))
        .filter(size("words") > 0)
    )
    programming_words = spark.range(num_docs // 2, numPartitions=1).select(
        split(lit(" ".join(_collect_programming_words())), " "), "id"
    )
    identifiers = transform(
        sequence(lit(1), lit(samples_per_doc)),
        lambda i: _generate_identifier(col("words"), xxhash64("seed", i)),
    )
    ordinary = corpus_words.union(programming_words).select(
        explode(identifiers).alias("text"), lit(False).alias("is_random")
    )
    return ordinary.union(
        spark.range(num_random).select(_generate_random_key(col("id")), lit(True))
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_bits: float = 12.0,
) -> DataFrame:
    """Return doc_id and ``spans`` of (kind, start, end) per document, ordered by start and kind.

    Positions are in code points, and the end is exclusive. Every match of ``PATTERNS`` produces a
    span. Each run of at least ``min_length`` key characters with a log-likelihood ratio of at least
    ``min_bits`` produces a span of kind "random". Spans may overlap: a pattern match that is also
    random is likely a real key, while one that is not may be a placeholder.

    Texts are never truncated, and null or empty ones have no spans. Duplicate rows produce duplicate
    results, and ids may be null. An empty table produces no rows; other columns are ignored.
    """
    patterns = {
        kind: (re.compile(pattern), min_secret_length)
        for kind, (pattern, min_secret_length) in PATTERNS.items()
    }
    candidate_pattern = re.compile(f"([{re.escape(ALPHABET)}]{{{min_length},}})=*")
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    def find_spans(text: str) -> list[tuple[str, int, int]]:
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_secret_length) in patterns.items()
            for match in pattern.finditer(text)
            if len(match[1]) >= min_secret_length
        ]
        if runs := list(candidate_pattern.finditer(text)):
            log_ratios = model.bits([run[1] for run in runs])
            spans += [
                (RANDOM, *run.span())
                for run, bits in zip(runs, log_ratios)
                if bits >= min_bits
            ]
        return sorted(spans, key=itemgetter(1))

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text.as_py()) for text in texts], pa.list_(span_type)
        )

    return docs.select("doc_id", scan_texts(sanitize_text()).alias("spans"))


def _ngram_cells(strings: Sequence[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat model index of each character's n-gram, and the offsets of each string."""
    padded = "".join("\0" * order + text.replace("\0", " ") for text in strings)
    codes = CODES.take(np.frombuffer(padded.encode("ascii", "replace"), np.uint8))
    positions = np.flatnonzero(codes)
    ngram_ids = sum(
        codes[positions - lag] * CODE_COUNT**lag for lag in range(order + 1)
    )
    return ngram_ids, lengths_to_offsets([len(text) for text in strings])


def _smoothed_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return P(last character | context), interpolated with the lower-order model."""
    lower_order = (
        _smoothed_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / CODE_COUNT
    )
    smoothed = (counts + BACKOFF_COUNT * lower_order) / (
        counts.sum(-1, keepdims=True) + BACKOFF_COUNT
    )
    return (1 - BACKOFF_SHARE) * smoothed + BACKOFF_SHARE * lower_order


def _collect_programming_words() -> list[str]:
    names = (
        name
        for module in PROGRAM_MODULES.split()
        for name in dir(import_module(module))
    )
    return sorted(set(re.findall("[A-Za-z][a-z]{2,}", " ".join(names))))


def _generate_identifier(words: Column, seed: Column) -> Column:
    """Generate an identifier of up to three words in a common style, a number or a filler string."""
    first, *rest = parts = [
        lower(_pick(words, xxhash64(seed, lit(i)))) for i in range(3)
    ]
    number = shiftrightunsigned(seed, 1).cast("string")
    year = (pmod(seed, lit(61)) + 1970).cast("string")
    styles = array(
        concat(*parts),
        concat_ws("_", *parts),
        concat_ws("-", *parts),
        concat_ws("/", *parts),
        concat(first, *map(initcap, rest)),
        concat(*map(initcap, parts)),
        upper(concat(*parts)),
        upper(concat_ws("_", *parts)),
        concat(concat_ws("_", *rest), lit("_v"), right(number, lit(1))),
        concat_ws("-", first, year, right(number, lit(2))),
        number,
        repeat(_pick(split(lit(ALPHABET), ""), xxhash64(seed)), 12),
    )
    return _pick(styles, seed)


def _generate_random_key(seed: Column) -> Column:
    """Generate a key from the digest of ``seed``, in one of the common key encodings."""
    digest = sha2(seed.cast("string"), 256)
    base64 = left(F.base64(unhex(digest)), lit(40))
    alphanumeric = translate(base64, "+/", "")
    hexadecimal = left(digest, lit(40))
    encodings = array(
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
        hexadecimal,
        upper(hexadecimal),
    )
    return _pick(encodings, seed)


def _pick(choices: Column, seed: Column) -> Column:
    return get(choices, pmod(seed, size(choices)).cast("int"))
