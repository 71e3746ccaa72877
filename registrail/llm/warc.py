"""Write pages to WARC files, and split WARC files into records while tolerating corruption.

Tasks stream files through Arrow file systems, so memory use stays low regardless of file size.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from registrail.llm.batches import Batches
from registrail.llm.corpus import sanitize_text
from registrail.sources.folder_tree import resolve_file_system
from registrail.sources.scratch import materialize

FILE_BYTES = 2**30
GZIP_START = b"\x1f\x8b\x08"
PLAIN_START = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
HEADER_BYTES = 2**16
READ_BYTES = 2**13
INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


class Segment(NamedTuple):
    """A byte range from ``start`` to ``end``: a record, or corrupt data if ``header`` is None."""

    start: int
    end: int
    header: bytes | None

    def field(self, name: bytes) -> str | None:
        match = re.search(
            rb"(?i)\r\n" + name + rb":[ \t]*([^\r\n]*)", self.header or b""
        )
        return match and match[1].decode(errors="replace")


def write_archive(
    pages: DataFrame, output_dir: str, crawled: datetime, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write pages (page_id, url, html) to a new directory and return page_id, file, offset, length.

    Each page is a response record in its own gzip member, dated ``crawled`` in UTC. A null URL or
    HTML is written as empty, and duplicate rows are preserved. Other columns are ignored, and empty
    input produces an empty directory. Files are written to a temporary path and renamed when
    complete, and task retries are idempotent.
    """
    fs, root = resolve_file_system(pages.sparkSession, output_dir)
    if fs.get_file_info(root).type != FileType.NotFound:
        raise FileExistsError(f"{output_dir} already exists")
    fs.create_dir(root)

    def write_partition(batches: Batches) -> Batches:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for file_number, first_page in enumerate(rows):
            file_name = (
                f"pages-{TaskContext.get().partitionId():05}-{file_number:03}.warc.gz"
            )
            temp_path = f"{root}/.{uuid.uuid4().hex}.open"
            index = []
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=2**20
            ) as stream:
                for page in chain([first_page], rows):
                    member = gzip.compress(
                        build_response_record(**page, crawled=crawled), 1, mtime=0
                    )
                    index.append(
                        (page["page_id"], file_name, stream.tell(), len(member))
                    )
                    stream.write(member)
                    if stream.tell() >= file_bytes:
                        break
            fs.move(temp_path, f"{root}/{file_name}")
            yield pa.record_batch(list(zip(*index)), schema=INDEX_SCHEMA)

    return materialize(
        pages.select(
            col("page_id").cast("long"),
            sanitize_text("url").alias("url"),
            sanitize_text("html").alias("html"),
        )
        .sortWithinPartitions("page_id", "url", "html")
        .mapInArrow(
            write_partition, "page_id long, file string, offset long, length long"
        )
    )


def build_response_record(
    page_id: int | None, url: str, html: str, crawled: datetime
) -> bytes:
    """Build a WARC 1.1 record containing the HTTP response for a page."""
    body = html.encode()
    response = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (len(body), body)
    )
    uri = quote(url, safe="%/:?#[]@!$&'()*+,;=")
    header = [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {page_id} {crawled}').urn}>",
        f"WARC-Date: {crawled:%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Target-URI: {uri}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(response)}",
    ]
    return "\r\n".join(header).encode() + BLANK_LINE + response + BLANK_LINE


def iter_segments(source: BinaryIO, compressed: bool) -> Iterator[Segment]:
    """Yield segments covering every byte of a file, resuming at the next record after corruption."""
    read_record, magic = (
        (_read_gzip_record, GZIP_START)
        if compressed
        else (_read_plain_record, PLAIN_START)
    )
    pos, size = 0, source.seek(0, io.SEEK_END)
    while pos < size:
        segment = read_record(source, pos) or Segment(
            pos, _find_next_record(source, pos + 1, read_record, magic), None
        )
        yield segment
        pos = segment.end


def _read_gzip_record(source: BinaryIO, start: int) -> Segment | None:
    """Read the record in the gzip member at ``start``, or return None if truncated or corrupt."""
    source.seek(start)
    inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
    head = b""
    try:
        while not inflater.eof and (chunk := source.read(READ_BYTES)):
            head += inflater.decompress(chunk)[: HEADER_BYTES - len(head)]
    except zlib.error:
        return None
    if not inflater.eof or not head.startswith(PLAIN_START):
        return None
    return Segment(
        start, source.tell() - len(inflater.unused_data), head.partition(BLANK_LINE)[0]
    )


def _read_plain_record(source: BinaryIO, start: int) -> Segment | None:
    """Read the record at ``start``, or return None if its header or Content-Length is invalid."""
    source.seek(start)
    header, separator, _ = source.read(HEADER_BYTES).partition(BLANK_LINE)
    length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d{1,12})\b", header)
    if not (separator and length_match and header.startswith(PLAIN_START)):
        return None
    source.seek(start + len(header) + len(separator) + int(length_match[1]))
    is_terminated = source.read(len(BLANK_LINE)) == BLANK_LINE
    return Segment(start, source.tell(), header) if is_terminated else None


def _find_next_record(
    source: BinaryIO, pos: int, read_record: Callable, magic: bytes
) -> int:
    """Return the offset of the first valid record at or after ``pos``, or the end of the file."""
    while True:
        source.seek(pos)
        chunk = source.read(READ_BYTES + len(magic) - 1)
        for match in re.finditer(re.escape(magic), chunk):
            if read_record(source, pos + match.start()):
                return pos + match.start()
        if len(chunk) <= READ_BYTES:
            return pos + len(chunk)
        pos += READ_BYTES
