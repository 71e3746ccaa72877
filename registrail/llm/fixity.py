"""Audit replicas of a WARC archive using Merkle trees.

The leaves of a replica's tree are the SHA-256 digests of its stored records and of any corrupt
bytes between them. The levels above are increasingly wide offset ranges, the file, a shard of
files, and the root. Nodes are keyed by location rather than by ordinal, so a missing record does
not shift the rest of the tree.

A tree is built in a single pass over its replica and is a small table that can be persisted or
transferred. Comparison starts at the roots and descends only into subtrees whose digests differ.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator, Mapping
from itertools import batched, groupby
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from registrail.llm.batches import Batches
from registrail.llm.warc import Segment, iter_segments
from registrail.operators.keyed import stack
from registrail.schemas import BIGINT, BOOLEAN, TEXT, columns
from registrail.session import get_shuffle_partitions
from registrail.sources.files import read_folders
from registrail.sources.folder_tree import FolderTree, resolve_file_system
from registrail.sources.scratch import materialize_with_count, new_folder

# Width of the offset ranges at each level between the record level and the file level.
RANGE_BYTES = (2**17, 2**23)
RECORD_LEVEL = 0
FILE_LEVEL = len(RANGE_BYTES) + 1
SHARD_LEVEL = FILE_LEVEL + 1
ROOT_LEVEL = FILE_LEVEL + 2
SHARDS = 4096
ROOT = "root"
BUFFER_BYTES = 2**22
NODES_PER_BATCH = 10_000
TREE_SCHEMA = columns(
    node=TEXT,
    parent=TEXT,
    digest=TEXT,
    file=TEXT,
    offset=BIGINT,
    length=BIGINT,
    readable=BOOLEAN,
    record_id=TEXT,
    target_uri=TEXT,
    level=BIGINT,
)


class _Child(NamedTuple):
    offset: int
    digest: str


def build_tree(spark: SparkSession, archive: str, path: str | None = None) -> DataFrame:
    """Hash the .warc and .warc.gz files under ``archive`` and write the tree to a new ``path``.

    Each file is streamed by a single task. An archive with no files produces an empty tree.
    """
    fs, root = resolve_file_system(spark, archive)
    arrow_schema = to_arrow_schema(TREE_SCHEMA)
    path = path or new_folder(spark)

    def hash_files(batches: Batches) -> Batches:
        for name in (name for batch in batches for name in batch["path"].to_pylist()):
            with io.BufferedReader(
                fs.open_input_file(f"{root}/{name}"), BUFFER_BYTES
            ) as file:
                for nodes in batched(_build_file_nodes(name, file), NODES_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(list(nodes), arrow_schema)

    warc_files = (
        FolderTree(spark, archive).files().where(col("path").rlike(r"\.warc(\.gz)?$"))
    )
    file_paths = warc_files.select("path").repartition(
        get_shuffle_partitions(spark), "path"
    )
    file_paths.mapInArrow(hash_files, TREE_SCHEMA).write.partitionBy("level").parquet(
        path
    )
    file_nodes = read_tree(spark, path).where(col("level") == FILE_LEVEL)
    shard_nodes = _build_parent_level(file_nodes, SHARD_LEVEL, lit(ROOT))
    upper_nodes = shard_nodes.union(
        _build_parent_level(shard_nodes, ROOT_LEVEL, lit(None))
    )
    upper_nodes.write.partitionBy("level").mode("append").parquet(path)
    return read_tree(spark, path)


def read_tree(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored tree. It is partitioned by level, so unneeded levels can be pruned."""
    return read_folders(spark, [path], TREE_SCHEMA)


def compare_trees(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Return one row per location where the replica's bytes differ from the original's.

    The columns are file, offset, finding, record_id, target_uri, and the length and digest from
    each side. The finding is

    - "unreadable" if the replica's bytes at that offset are not a valid record,
    - "altered" if the replica has a record with different bytes,
    - "missing" if no replica segment starts at that offset, e.g. inside an earlier corrupt range,
    - "unexpected" if only the replica has a record starting at that offset.

    Inserted or deleted bytes shift the rest of the file, so later records are reported as missing
    at one offset and unexpected at another. Identical replicas return no rows, and only their roots
    are compared.
    """
    parents, diff_count = None, 0
    for level in range(ROOT_LEVEL, RECORD_LEVEL, -1):
        nodes = _find_differing_nodes(original, replica, level, parents)
        parents, diff_count = materialize_with_count(
            nodes.select(col("node").alias("parent"))
        )
        if not diff_count:
            break
    records = _find_differing_nodes(original, replica, RECORD_LEVEL, parents)
    finding = (
        when(isnull("replica"), "missing")
        .when(~col("replica.readable"), "unreadable")
        .when(isnull("original"), "unexpected")
        .otherwise("altered")
    )

    def coalesce_sides(name: str) -> Column:
        return coalesce(f"original.{name}", f"replica.{name}").alias(name)

    return records.where(lit(diff_count > 0)).select(
        *map(coalesce_sides, ["file", "offset"]),
        finding.alias("finding"),
        *map(coalesce_sides, ["record_id", "target_uri"]),
        *[
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for side in ("original", "replica")
            for name in ("length", "digest")
        ],
    )


def audit(spark: SparkSession, original: str, replicas: Mapping[str, str]) -> DataFrame:
    """Run ``compare_trees`` on one or more replicas, adding each name as the ``replica`` column."""
    baseline = build_tree(spark, original)
    return stack(
        compare_trees(baseline, build_tree(spark, folder)).select(
            lit(name).alias("replica"), "*"
        )
        for name, folder in replicas.items()
    )


def _find_differing_nodes(
    original: DataFrame, replica: DataFrame, level: int, parents: DataFrame | None
) -> DataFrame:
    """Return the nodes at ``level``, under ``parents`` if given, that differ between the trees."""

    def get_nodes(tree: DataFrame, side: str) -> DataFrame:
        nodes = tree.where(col("level") == level)
        nodes = nodes if parents is None else nodes.join(parents, "parent", "left_semi")
        return nodes.select("node", struct("*").alias(side))

    pairs = get_nodes(original, "original").join(
        get_nodes(replica, "replica"), "node", "full"
    )
    return pairs.where(~col("original.digest").eqNullSafe(col("replica.digest")))


def _build_parent_level(children: DataFrame, level: int, parent: Column) -> DataFrame:
    """Aggregate file or shard nodes into their parent level.

    Each parent collects either about 1/SHARDS of the files or all of the shards.
    """
    children_json = to_json(sort_array(collect_list(struct("node", "digest"))))
    return (
        children.groupBy("parent")
        .agg(sha2(children_json, 256).alias("digest"))
        .withColumnRenamed("parent", "node")
        .withColumns({"parent": parent.cast("string"), "level": lit(level)})
    )


def _build_file_nodes(file_name: str, source: BinaryIO) -> Iterator[dict]:
    """Yield the nodes for one file, from the record level up to the file level."""

    def get_node_id(level: int, offset: int) -> str:
        if level == SHARD_LEVEL:
            return str(int(hashlib.sha256(file_name.encode()).hexdigest(), 16) % SHARDS)
        if level == FILE_LEVEL:
            return file_name
        return f"{file_name}@{offset - offset % (1, *RANGE_BYTES)[level]}"

    def build_row(level: int, node: _Child, **metadata) -> dict:
        ids = {
            "node": get_node_id(level, node.offset),
            "parent": get_node_id(level + 1, node.offset),
        }
        return {"level": level, "file": file_name, **ids, **node._asdict(), **metadata}

    nodes = []
    for segment in iter_segments(source, compressed=file_name.endswith(".gz")):
        nodes.append(_Child(segment.start, _hash_segment(source, segment)))
        yield build_row(
            RECORD_LEVEL,
            nodes[-1],
            length=segment.end - segment.start,
            readable=segment.header is not None,
            record_id=segment.field(b"WARC-Record-ID"),
            target_uri=segment.field(b"WARC-Target-URI"),
        )
    for level in range(RECORD_LEVEL + 1, FILE_LEVEL + 1):
        groups = [
            list(group)
            for _, group in groupby(nodes, lambda n: get_node_id(level, n.offset))
        ]
        nodes = [_Child(group[0].offset, _hash_children(group)) for group in groups]
        yield from (build_row(level, node) for node in nodes)


def _hash_segment(source: BinaryIO, segment: Segment) -> str:
    source.seek(segment.start)
    digest = hashlib.sha256()
    for offset in range(segment.start, segment.end, BUFFER_BYTES):
        digest.update(source.read(min(BUFFER_BYTES, segment.end - offset)))
    return digest.hexdigest()


def _hash_children(children: list[_Child]) -> str:
    serialized = "".join(f"{offset} {digest}\n" for offset, digest in children)
    return hashlib.sha256(serialized.encode()).hexdigest()
