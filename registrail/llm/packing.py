"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

Documents are tokenised in their input partitions and split into full sequences plus a remainder.
The pieces are hash-partitioned into groups of bounded size, and each group is packed independently.
A random group has the same length distribution as the corpus, so this is almost as efficient as
global packing, even with skewed sources or texts. The packing step sends only lengths to Python.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    inline,
    lit,
    octet_length,
    pmod,
    rpad,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from registrail.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    split_batches,
)
from registrail.llm.corpus import select_key_and_text
from registrail.llm.tokens import shared_encoder

SEQUENCE_LENGTH = 4096
GROUP_BYTES = 4 * 2**20
# A task holds its groups in memory, so it gets about this many regardless of corpus size.
GROUPS_PER_TASK = 2
TEXT_BYTES_PER_BATCH = 4 * 2**20
ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class Bins:
    """Equal-capacity bins, indexed by a tournament tree of the maximum free space per subtree."""

    def __init__(self, count: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(count - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def put(self, size: int) -> tuple[int, int]:
        """Add an item to the first bin it fits in, and return the bin index and offset."""
        free_space, node = self._room, 1
        if size > free_space[node]:
            raise ValueError(f"No bin has room for an item of size {size}")
        while node < self._first_leaf:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement


def first_fit(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Pack items in the given order, and return the bin index and offset of each."""
    bins = Bins(len(sizes), capacity)
    return [bins.put(size) for size in sizes]


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    length: int = SEQUENCE_LENGTH,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return one row per piece: doc_id, start, length, doc_tokens, ids, sequence_id and offset.

    Each document is encoded as its token ids followed by ``eos_id``, so a null or empty text yields
    only that token. Every token is in exactly one piece, stored in ``ids`` as a little-endian
    uint32. A document is split only if it is longer than a sequence. A sequence's pieces are
    contiguous from offset 0 and total at most ``length`` tokens. Each group holds about
    ``group_bytes`` of text.

    Duplicate rows are all packed, and null document ids are preserved. ``seed`` determines the order
    of equal-length pieces. An empty table produces no rows, and other columns are ignored.
    """
    texts = select_key_and_text(docs).select(
        "key.doc_id", xxhash64(lit(seed), "key").alias("draw"), "text"
    )
    # Add a fixed overhead, since even an empty text produces a token and a row.
    total_bytes = texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 1
    encoder = shared_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Batches) -> Batches:
        hash_counts = Counter()
        for batch in split_batches(batches, "text", TEXT_BYTES_PER_BATCH):
            ids, offsets = encoder().encode(batch["text"])
            ids = np.insert(ids.astype(ID_TYPE, copy=False), offsets[1:], eos_id)
            repeats = _count_repeats(batch["draw"].to_pylist(), hash_counts)
            metadata = batch.drop_columns("text").append_column("repeat", repeats)
            yield _split_into_pieces(metadata, ids, np.diff(offsets) + 1, length)

    @arrow_udf("array<struct<bin: long, offset: long>>")
    def assign_bins(groups: pa.Array) -> pa.Array:
        placements = [
            placement
            for sizes in groups.to_pylist()
            for placement in first_fit(sizes, length)
        ]
        flat = pa.array(
            placements, pa.struct({"bin": pa.int64(), "offset": pa.int64()})
        )
        return to_list_array(
            flat, lengths_to_offsets(groups.value_lengths().to_numpy())
        )

    # Duplicate rows have the same hash, so salt every occurrence after the first to avoid skew.
    salt = when(col("repeat") > 0, struct("repeat", spark_partition_id()))
    num_groups = math.ceil(total_bytes / group_bytes)
    num_tasks = math.ceil(num_groups / GROUPS_PER_TASK)
    piece = struct("length", "draw", "start", "doc_id", "doc_tokens", "ids")
    return (
        texts.mapInArrow(tokenize_and_split, f"{PIECE_SCHEMA}, draw long, repeat long")
        .withColumn("group", pmod(xxhash64("draw", "start", salt), lit(num_groups)))
        .withColumn("task", (col("group") % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "group")
        .agg(sort_array(collect_list(piece), asc=False).alias("piece"))
        .withColumn("place", assign_bins("piece.length"))
        .select("group", inline(arrays_zip("piece", "place")))
        .select(
            *[
                f"piece.{name}"
                for name in ("doc_id", "start", "length", "doc_tokens", "ids")
            ],
            (shiftleft("group", 32) + col("place.bin")).alias("sequence_id"),
            "place.offset",
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate pieces into training sequences: sequence_id, ids, n_tokens and piece offsets.

    A sequence is padded to ``length`` unless its token count is a power of two.
    """
    n_tokens = col("n_tokens")
    padded_bytes = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(length) * ID_TYPE.itemsize
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            rpad(concatenated, padded_bytes.cast("int"), padding).alias("ids"),
            "n_tokens",
            col("pieces.offset").alias("offsets"),
        )
    )


def _count_repeats(row_hashes: list[int], hash_counts: Counter) -> pa.Array:
    """Return the number of earlier occurrences of each hash, updating ``hash_counts`` in place."""
    repeats = []
    for row_hash in row_hashes:
        repeats.append(hash_counts[row_hash])
        hash_counts[row_hash] += 1
    return pa.array(repeats, pa.int64())


def _split_into_pieces(
    metadata: pa.RecordBatch, ids: np.ndarray, doc_lengths: np.ndarray, length: int
) -> pa.RecordBatch:
    """Split each document into pieces of ``length`` tokens plus a remainder."""
    piece_counts = -(-doc_lengths // length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    ) * length
    piece_lengths = np.minimum(doc_lengths[doc_indices] - starts, length)
    metadata = metadata.take(doc_indices)
    return pa.record_batch(
        {
            "doc_id": metadata["doc_id"],
            "start": starts,
            "length": piece_lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": to_binary_array(ids, lengths_to_offsets(piece_lengths)),
            "draw": metadata["draw"],
            "repeat": metadata["repeat"],
        }
    )
