"""Tests for archive round trips and fixity audits, using synthetic pages and injected corruption."""

import gzip
import io
import shutil
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from registrail.llm.fixity import (
    RECORD_LEVEL,
    ROOT_LEVEL,
    audit,
    build_tree,
    compare_trees,
)
from registrail.llm.warc import build_response_record, iter_segments, write_archive
from registrail.schemas import BIGINT, TEXT, columns
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import to_multiset, create_df

PAGES = columns(page_id=BIGINT, url=TEXT, html=TEXT)
CRAWLED_AT = datetime(2024, 3, 1)
EDGE_CASE_PAGES = [
    {"page_id": 1000, "url": None, "html": None},
    {
        "page_id": None,
        "url": "http://é.test/a b\r\nContent-Length: 1",
        "html": "WARC/1.1\r\n\r\n",
    },
    {"page_id": 1001, "url": "", "html": generate_text(0, 300_000)},
]
ROWS = [
    *[
        {"page_id": n, "url": f"http://a.test/{n}", "html": generate_text(n, 2000)}
        for n in range(200)
    ],
    *EDGE_CASE_PAGES,
    EDGE_CASE_PAGES[0],
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("crawl") / "100% original"
    pages = with_conflicting_columns(
        create_df(spark, ROWS, PAGES), "file", "offset"
    ).coalesce(1)
    return (
        folder,
        write_archive(pages, str(folder), CRAWLED_AT, file_bytes=200_000).collect(),
    )


@pytest.fixture(scope="module")
def tree(spark, archive):
    return build_tree(spark, str(archive[0]))


def corrupt_byte(path, offset):
    data = bytearray(path.read_bytes())
    data[offset] ^= 0x55
    path.write_bytes(data)


def test_index_offsets_locate_every_page(archive):
    folder, index = archive
    actual = []
    for entry in index:
        member = (folder / entry.file).read_bytes()[
            entry.offset : entry.offset + entry.length
        ]
        body = (
            gzip.decompress(member).split(b"\r\n\r\n", 2)[2].removesuffix(b"\r\n\r\n")
        )
        actual.append({"page_id": entry.page_id, "html": body.decode()})
    assert to_multiset(actual) == to_multiset(
        {"page_id": r["page_id"], "html": r["html"] or ""} for r in ROWS
    )
    assert len(list(folder.iterdir())) == len({entry.file for entry in index}) > 2


@settings(deadline=None, derandomize=True, database=None)
@given(st.booleans(), st.integers(0, 10**6), st.integers(1, 255))
def test_corruption_is_isolated_to_one_record(compressed, offset, mask):
    records = [
        build_response_record(n, f"http://a.test/{n}", generate_text(n, 9), CRAWLED_AT)
        for n in range(4)
    ]
    records = [
        gzip.compress(record, mtime=0) if compressed else record for record in records
    ]
    data = bytearray(b"".join(records))
    data[offset % len(data)] ^= mask
    segments = list(iter_segments(io.BytesIO(data), compressed))
    assert [segment.end - segment.start for segment in segments] == list(
        map(len, records)
    )
    assert sum(segment.header is None for segment in segments) <= 1


def test_locates_each_type_of_corruption(spark, archive, tree, tmp_path):
    folder, index = archive
    replica = shutil.copytree(folder, tmp_path / "copy")
    by_page_id = {e.page_id: e for e in index}
    first_file, second_file, third_file = sorted({entry.file for entry in index})[:3]
    last_entry = max(
        (entry for entry in index if entry.file == first_file),
        key=lambda entry: entry.offset,
    )
    corrupt_byte(replica / first_file, by_page_id[3].offset + 100)
    # The gzip checksum does not cover the header's MTIME field.
    corrupt_byte(replica / first_file, by_page_id[7].offset + 4)
    (replica / first_file).write_bytes((replica / first_file).read_bytes()[:-9])
    (replica / second_file).write_bytes(b"")
    (replica / "more").mkdir()
    (replica / "more/extra.warc").write_bytes(
        build_response_record(1, "http://b.test/", "", CRAWLED_AT)
    )
    findings = compare_trees(tree, build_tree(spark, str(replica))).collect()
    assert {(row.file, row.offset): row.finding for row in findings} == {
        (first_file, by_page_id[3].offset): "unreadable",
        (first_file, by_page_id[7].offset): "altered",
        (first_file, last_entry.offset): "unreadable",
        **{
            (second_file, entry.offset): "missing"
            for entry in index
            if entry.file == second_file
        },
        ("more/extra.warc", 0): "unexpected",
    }
    assert {"http://a.test/3", "http://b.test/"} < {row.target_uri for row in findings}
    assert third_file not in {row.file for row in findings}


def test_skips_subtrees_with_matching_digests(spark, archive, tree, tmp_path):
    folder, index = archive
    replica = shutil.copytree(folder, tmp_path / "copy")
    digest = when(col("level") == RECORD_LEVEL, "wrong").otherwise(col("digest"))
    tampered_tree = tree.withColumn("digest", digest)
    replica_tree = build_tree(spark, str(replica))
    assert replica_tree.filter(col("level") == ROOT_LEVEL).count() == 1
    assert compare_trees(tampered_tree, replica_tree).isEmpty()
    corrupt_byte(replica / index[0].file, 50)
    num_compared = compare_trees(tampered_tree, build_tree(spark, str(replica))).count()
    assert 0 < num_compared < sum(entry.file == index[0].file for entry in index)


def test_handles_empty_input_and_rejects_existing_folder(spark, tmp_path):
    folder = str(tmp_path / "empty")
    pages = create_df(spark, [], PAGES)
    assert write_archive(pages, folder, CRAWLED_AT).isEmpty()
    assert audit(spark, folder, {"copy": folder}).isEmpty()
    with pytest.raises(FileExistsError):
        write_archive(pages, folder, CRAWLED_AT)
