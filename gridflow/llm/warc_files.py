"""Task-level WARC I/O: stream chunk rows to and from individual archive files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, count, islice
from typing import BinaryIO

import pyarrow as pa

from gridflow.sources.filesystem import resolve_arrow_path

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.string(),
        "declared_digest": pa.string(),
        "chunk_no": pa.int32(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "is_last": pa.bool_(),
    }
)

_BATCH_BYTES = 1 << 24
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3


def write_chunks(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write `head, data, is_last` rows to new archives in `folder`, yielding the path of each completed archive."""
    compressed_chunks = _compress_records(batches)
    for first_chunk in compressed_chunks:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        fs, fs_path = resolve_arrow_path(path)
        with fs.open_output_stream(
            fs_path, compression=None, buffer_size=1 << 20
        ) as archive:
            for chunk, ends_record in chain([first_chunk], compressed_chunks):
                archive.write(chunk)
                if ends_record and archive.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"path": [path]})


def _compress_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bytes, bool]]:
    """Compress each record as a separate gzip member, as other WARC tools expect, so it can be read by offset."""
    for batch in batches:
        for header, data, is_last in zip(
            batch["head"].to_pylist(), batch["data"], batch["is_last"].to_pylist()
        ):
            if header:
                compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FRAMING)
                yield compressor.compress(header), False
            yield compressor.compress(data.as_py()), False
            if is_last:
                yield compressor.compress(b"\r\n\r\n") + compressor.flush(), True


def read_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Read every archive in the `path` column, yielding `CHUNK_SCHEMA` rows in batches of bounded size."""
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    rows = (row for path in paths for row in _read_archive_chunks(path, chunk_bytes))
    while batch_rows := list(
        islice(rows, min(max(_BATCH_BYTES // chunk_bytes, 1), 4096))
    ):
        yield pa.record_batch(list(zip(*batch_rows)), schema=CHUNK_SCHEMA)


def _read_archive_chunks(path: str, chunk_bytes: int) -> Iterator[tuple]:
    fs, fs_path = resolve_arrow_path(path)
    with io.BufferedReader(fs.open_input_stream(fs_path, compression=None)) as file:
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb") if fs_path.endswith(".gz") else file
        )
        for line in filter(bytes.strip, stream):
            if not line.startswith(b"WARC/"):
                raise ValueError(
                    f"{path} has {line[:40]!r} where a record should begin"
                )
            yield from _read_record_chunks(stream, chunk_bytes, path)


def _read_record_chunks(
    stream: BinaryIO, chunk_bytes: int, path: str
) -> Iterator[tuple]:
    headers = {}
    while line := stream.readline().decode(errors="replace").strip("\r\n"):
        name, _, value = line.partition(":")
        headers[name.lower()] = value.strip(" \t")
    if not headers.get("content-length", "").isdecimal():
        raise ValueError(f"{path} has a record without a length")
    payload_bytes = int(headers["content-length"])
    if headers.get("content-type", "").startswith("application/http"):
        payload_bytes -= _skip_http_head(stream, payload_bytes)
    metadata = (
        headers.get("warc-record-id"),
        headers.get("warc-type"),
        headers.get("warc-target-uri"),
        int(headers["warc-page-id"]) if "warc-page-id" in headers else None,
        headers.get("warc-refers-to"),
        headers.get("warc-payload-digest"),
    )
    digest, offset = hashlib.sha1(), 0
    for chunk_no in count():
        read_size = min(chunk_bytes, payload_bytes - offset)
        data = stream.read(read_size)
        if len(data) < read_size:
            raise ValueError(f"{path} ends inside a record")
        digest.update(data)
        offset += read_size
        yield *metadata, chunk_no, data, offset, base64.b32encode(
            digest.digest()
        ).decode(), offset == payload_bytes
        if offset == payload_bytes:
            return


def _skip_http_head(stream: BinaryIO, max_bytes: int) -> int:
    """Read through the first empty line, up to `max_bytes` bytes, and return the number of bytes skipped."""
    bytes_skipped = 0
    while True:
        line = stream.readline(max_bytes - bytes_skipped)
        bytes_skipped += len(line)
        if not line.strip(b"\r\n"):
            return bytes_skipped
