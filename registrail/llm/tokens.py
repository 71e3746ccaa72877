"""Encode texts as token ids on executors, using a pretrained tokenizer."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from registrail.llm.batches import to_binary_array, to_list_array, split_words, unpack
from registrail.sources.files import Location

REMEMBERED_BYTES = 64 * 2**20
WORDS_PER_CALL = 128
# Separator between words encoded in one call, marking where each word's ids end.
WORD_BREAK = "\x01"
# Punctuation split from a preceding letter, so a word is not cached again for each trailing mark.
PUNCTUATION = ".,;:!?#$%&*)"
IS_PUNCTUATION = np.isin(np.arange(256), list(PUNCTUATION.encode()))
IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
PROBE_TEXT = " One  two\n\tit's\r\n\x0b3.5\x0cé " + " ".join(
    f"the{mark}" for mark in PUNCTUATION
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to TOKENIZER_DIR."""
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return f"{folder.rstrip('/')}/{name}"


class Encoder:
    """Text encoder whose output matches ``tokenizers`` with ``add_special_tokens=False``.

    If the tokenizer drops whitespace and splits punctuation from letters, a text's ids are the
    concatenated ids of its words. Words repeat, so each is encoded once and cached, which is
    several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Each task has one core, so disable the library's own threading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        words = _pre_tokenize(pa.array([PROBE_TEXT]))[0].to_pylist()
        text_ids, self._break, *word_ids = self._each(
            [PROBE_TEXT, WORD_BREAK, *words]
        ).to_pylist()
        self._by_word = len(self._break) == 1 and text_ids == list(chain(*word_ids))
        self._words, self._ids = pa.array([], pa.string()), self._each([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if self._by_word:
            words, offsets = _pre_tokenize(texts)
            words = words.dictionary_encode()
            ids = self._recall(words.dictionary).take(words.indices)
        else:
            ids = self._each(texts.to_pylist())
            offsets = np.arange(len(texts) + 1)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[offsets].astype(
            np.int64
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only the cache misses."""
        while self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            # Evict the newer half, since the earliest entries include the frequent words.
            keep_count = len(self._words) // 2
            self._words, self._ids = self._words[:keep_count], self._ids[:keep_count]
        # Look up the cached words among the few requested ones to keep the hash table small.
        request_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices.drop_null()] = np.flatnonzero(
            request_indices.is_valid()
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._words, self._ids = (
            pa.concat_arrays([self._words, misses]),
            pa.concat_arrays([self._ids, self._together(misses.to_pylist())]),
        )
        return self._ids.take(cache_indices)

    def _together(self, words: list[str]) -> pa.ListArray:
        """Encode words in batches, or individually if any word contains the separator token."""
        joined = [
            f" {WORD_BREAK} ".join([*batch, ""])
            for batch in batched(words, WORDS_PER_CALL)
        ]
        ids = self._each(joined).flatten().to_numpy()
        breaks = np.flatnonzero(ids == self._break[0])
        if len(breaks) != len(words):
            return self._each(words)
        return to_list_array(
            np.delete(ids, breaks), np.append(0, breaks - np.arange(len(breaks)))
        )

    def _each(self, texts: list[str]) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        encoded = (encode([text], add_special_tokens=False)[0].ids for text in texts)
        return pa.array(
            [np.array(ids, np.uint32) for ids in encoded], pa.list_(pa.uint32())
        )


def shared_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a getter that builds its encoder once per worker."""
    # The file has a fixed size of a few megabytes. Workers reuse broadcast values across tasks.
    broadcast = spark.sparkContext.broadcast(
        {"definition": Location(spark, path).read_text()}
    )

    def get_encoder() -> Encoder:
        cache = broadcast.value
        if "encoder" not in cache:
            cache["encoder"] = Encoder(cache["definition"])
        return cache["encoder"]

    return get_encoder


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Apply ``split_words``, also splitting between a letter and trailing ``PUNCTUATION``."""
    data, offsets = unpack(texts)
    split_points = np.flatnonzero(IS_PUNCTUATION[data])
    split_points = split_points[IS_LETTER[data[split_points - 1]]]
    spaced = np.insert(data, split_points, ord(" "))
    return split_words(
        to_binary_array(spaced, offsets + np.searchsorted(split_points, offsets))
    )
