"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): for any two
fingerprints within the radius, some mask clears all differing bits, so the pair shares a bucket in
that hash table. There are no false negatives, and every candidate is verified by Hamming distance.

Fingerprints are deduplicated before the search. Oversized buckets are split into blocks, and each
pair of blocks forms a tile of bounded size. A tile emits a spanning forest rather than all pairs.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    isnull,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from registrail.llm.batches import Batches
from registrail.llm.corpus import (
    KEY_SCHEMA,
    wrap_in_row_struct,
    document_key,
    select_key_and_text,
)
from registrail.operators.graphs import find_connected_components
from registrail.operators.keyed import hint_build_side, join_lookup
from registrail.sources.scratch import materialize, materialize_with_metrics

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
RADIUS = 4
BLOCK_SIZE = 1024
SAMPLES_PER_BLOCK = 32
SHINGLES_PER_BATCH = 2**15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of UTF-8 text: the bitwise majority of its word shingles' XXH64 hashes.

    Ties give a zero bit. Only ASCII letters are lowercased. Text shorter than ``shingle_words``
    forms a single shingle, and text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(bit_votes > 0), "little", signed=True)


def covering_masks(radius: int) -> list[int]:
    """Build 2^(radius+1) - 1 masks such that any ``radius`` bits are all zero in at least one.

    Each bit is assigned a GF(2) vector of length radius + 1, and each mask holds their inner
    products with one non-zero vector. Any ``radius`` vectors have a common orthogonal vector.
    """
    vectors = range(1, 2 ** (radius + 1))
    bit_vectors = [vectors[bit % len(vectors)] for bit in range(BITS)]
    return [
        sum(
            ((bit_vec & vector).bit_count() & 1) << bit
            for bit, bit_vec in enumerate(bit_vectors)
        )
        for vector in vectors
    ]


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return doc_id, fingerprint (16 hex digits) and component_id for each document.

    Fingerprints within Hamming distance ``radius`` are connected, and component_id is the smallest
    doc_id in the connected component. Null, empty and blank texts get fingerprint zero, which is
    matched like any other. Duplicate rows are preserved. component_id is null only if all ids in
    the component are null. Empty input returns no rows, and other columns are ignored.
    """
    fingerprints, leaders = _compute_fingerprints_and_components(
        docs, shingle_words, radius
    )
    return join_lookup(fingerprints, leaders, ["fingerprint"]).select(
        "key.doc_id",
        lpad(lower(F.hex("fingerprint")), BITS // 4, "0").alias("fingerprint"),
        col("leader.key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one full row per ``find_near_duplicates`` component, choosing the lowest id."""
    fingerprints, leaders = _compute_fingerprints_and_components(
        docs, shingle_words, radius
    )
    # Most rows are kept as is, so join the documents only to the keys to drop or deduplicate.
    duplicate_keys, metrics = materialize_with_metrics(
        join_lookup(
            fingerprints.groupBy("fingerprint", "key").count(), leaders, ["fingerprint"]
        )
        .withColumn("stays", col("key") == col("leader.key"))
        .filter("NOT stays OR count > 1")
        .select("key", "stays"),
        repeated=count_if("stays"),
    )
    rows = wrap_in_row_struct(docs, key=document_key())
    deduplicated = rows.join(
        hint_build_side(duplicate_keys.select("key")), "key", "left_anti"
    )
    if metrics["repeated"]:
        duplicates = rows.join(
            hint_build_side(duplicate_keys.filter("stays").select("key")),
            "key",
            "left_semi",
        )
        deduplicated = deduplicated.unionByName(duplicates.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame, radius: int = RADIUS, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return (high, low) edges with the same connectivity as all fingerprint pairs within radius."""
    # Sampling only estimates the number of blocks per bucket. Every fingerprint is still compared.
    sample_interval = max(1, block_size // SAMPLES_PER_BLOCK)
    oversized_buckets = materialize(
        _assign_lsh_buckets(
            fingerprints.filter(xxhash64("fingerprint") % sample_interval == 0), radius
        )
        .groupBy("bucket")
        .agg(ceil(count("*") * sample_interval / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    block = pmod(xxhash64("fingerprint", "bucket"), col("blocks")) + 1
    tiles = (
        _assign_lsh_buckets(fingerprints, radius)
        .join(oversized_buckets, "bucket", "left")
        .withColumn("other", explode_outer(sequence(lit(1), "blocks")))
        .select(
            xxhash64("bucket", least(block, "other"), greatest(block, "other")).alias(
                "tile"
            ),
            "fingerprint",
        )
    )

    def find_tile_edges(batches: Batches) -> Batches:
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [column.to_numpy() for column in batch.columns]]
            )
            last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
            yield _spanning_forest(*buffer[:, :last_tile_start], radius)
            buffer = buffer[:, last_tile_start:]
        yield _spanning_forest(*buffer, radius)

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_tile_edges, "high long, low long")
        .distinct()
    )


def _compute_fingerprints_and_components(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's fingerprint and the ``leader`` of each fingerprint's component."""

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            hashes = pa.array(
                [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
            )
            yield pa.record_batch({"key": batch["key"], "fingerprint": hashes})

    fingerprints = materialize(
        select_key_and_text(docs).mapInArrow(
            compute_fingerprints, f"{KEY_SCHEMA}, fingerprint long"
        )
    )
    precedence = struct(isnull("key.doc_id").alias("nameless"), "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(precedence).alias("first"))
    )
    roots = find_connected_components(find_spanning_edges(distinct, radius)).toDF(
        "fingerprint", "root"
    )
    components = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    leaders = components.groupBy("root").agg(F.min("first").alias("leader"))
    return fingerprints, join_lookup(components, leaders, ["root"])


def _assign_lsh_buckets(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Assign each fingerprint one bucket per LSH table. Hash collisions only add candidates."""
    masks = np.array(covering_masks(radius), np.uint64).view(np.int64)
    return fingerprints.select("fingerprint", explode(lit(masks)).alias("mask")).select(
        xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias("bucket"),
        "fingerprint",
    )


def _spanning_forest(
    tiles: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Connect each fingerprint to the smallest one reachable within these sorted tiles."""
    values, node_ids = np.unique(fingerprints, return_inverse=True)
    parent = np.arange(len(values))
    bits = fingerprints.view(np.uint64)
    active = np.arange(len(tiles))
    offset = 1
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    while len(active := active[active + offset < tile_ends[active]]):
        matches = active[
            np.bitwise_count(bits[active] ^ bits[active + offset]) <= radius
        ]
        _union_sets(parent, node_ids[matches], node_ids[matches + offset])
        offset += 1
    roots = values[_find_roots(parent, np.arange(len(values)))]
    return pa.record_batch(
        {"high": values[roots < values], "low": roots[roots < values]}
    )


def _union_sets(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        disjoint = left != right
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((ancestors := parent[parent[nodes]]) != parent[nodes]).any():
        parent[nodes] = ancestors
    return ancestors
