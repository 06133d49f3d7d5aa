"""Round-trip tests for WARC archives. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import re
import tracemalloc
import zlib

import pyarrow as pa
import pytest

from gridflow.llm import warc, warc_files
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_text, with_clashing_columns

SCHEMA = "page_id long, url string, html string"
LONG_TEXT = make_text(40_000, 1)
TEXT_WITH_WARC_HEADER = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_expected_record(page_id, html, refers_to=None):
    payload = html.encode()
    return (
        page_id,
        len(payload),
        digest(payload),
        "response" if refers_to is None else "revisit",
        refers_to,
        True,
    )


def summarize_round_trip(pages_df, folder, **options):
    archives_df = warc.write_archives(pages_df, str(folder), **options)
    return collect_rows(
        warc.summarize_records(warc.read_chunks(archives_df)).drop("n_chunks")
    )


def read_archive_chunks(path, chunk_bytes):
    return warc_files.read_chunks(
        iter([pa.record_batch({"path": [f"file:{path}"]})]), chunk_bytes
    )


def test_round_trip_handles_edge_case_pages_and_duplicate_payloads(
    awkward_spark, tmp_path
):
    pages = [
        (5, "a", TEXT_WITH_WARC_HEADER),
        (2, None, TEXT_WITH_WARC_HEADER),
        (None, "b\r\n c", TEXT_WITH_WARC_HEADER),
        (3, "", None),
        (1, "d", ""),
    ]
    pages += [(4, "e", LONG_TEXT), (6, "f", "x"), (6, "f", "x")]
    pages_df = with_clashing_columns(awkward_spark.createDataFrame(pages, SCHEMA))
    expected = [
        make_expected_record(5, TEXT_WITH_WARC_HEADER, 2),
        make_expected_record(2, TEXT_WITH_WARC_HEADER),
        make_expected_record(None, TEXT_WITH_WARC_HEADER, 2),
        make_expected_record(3, "", 1),
        make_expected_record(1, ""),
    ]
    assert_same_rows(
        summarize_round_trip(pages_df, tmp_path / "a [1] é"),
        [
            *expected,
            make_expected_record(4, LONG_TEXT),
            *[make_expected_record(6, "x")] * 2,
        ],
    )


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "u", html) for n, html in enumerate(["ab", "ab", "abc", "abc"])], SCHEMA
    )
    expected = [
        make_expected_record(0, "ab"),
        make_expected_record(1, "ab"),
        make_expected_record(2, "abc"),
        make_expected_record(3, "abc", 2),
    ]
    assert_same_rows(
        summarize_round_trip(pages_df, tmp_path, revisit_from_bytes=3), expected
    )


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert summarize_round_trip(spark.createDataFrame([], SCHEMA), tmp_path) == []
    assert not list(tmp_path.glob("*.gz"))


def test_chunks_contain_payload_and_running_digest(spark, tmp_path):
    archives_df = warc.write_archives(
        spark.createDataFrame([(1, "u", LONG_TEXT)], SCHEMA),
        str(tmp_path),
        chunk_bytes=999,
    )
    chunks = (
        warc.read_chunks(archives_df, chunk_bytes=4096).orderBy("chunk_no").collect()
    )
    assert b"".join(chunk.data for chunk in chunks) == LONG_TEXT.encode()
    assert [chunk.is_last for chunk in chunks] == [False] * (len(chunks) - 1) + [True]
    assert max(len(chunk.data) for chunk in chunks) == 4096
    assert all(
        chunk.digest_so_far == digest(LONG_TEXT.encode()[: chunk.bytes_so_far])
        for chunk in chunks
    )


def test_archives_roll_over_and_contain_one_gzip_member_per_record(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "http://example.org/", make_text(200, n)) for n in range(10)], SCHEMA
    ).coalesce(1)
    (tmp_path / "lost-attempt.warc.gz").write_bytes(b"")
    archives_df = warc.write_archives(pages_df, str(tmp_path), archive_bytes=3000)
    paths = [row.path.removeprefix("file:") for row in archives_df.collect()]
    assert 1 < len(paths) < 10
    payloads = []
    for path in paths:
        remaining = (tmp_path / path).read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            assert header.startswith(
                b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
            )
            assert (
                int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
            )
            payloads.append(block.split(b"\r\n\r\n")[1].decode())
            remaining = decompressor.unused_data
    assert sorted(payloads) == sorted(make_text(200, n) for n in range(10))


def test_large_record_is_read_with_bounded_memory(tmp_path):
    with gzip.open(tmp_path / "huge.warc.gz", "wb", compresslevel=1) as archive:
        archive.write(
            b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n"
            % (256 << 20)
        )
        archive.writelines([bytes(1 << 20)] * 256)
    tracemalloc.start()
    bytes_read = [
        batch["bytes_so_far"][-1].as_py()
        for batch in read_archive_chunks(tmp_path / "huge.warc.gz", warc.CHUNK_BYTES)
    ]
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read[-1] == 256 << 20 and peak_memory < 48 << 20


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc", "ends inside a record"),
        (b"WARC/1.1\r\nWARC-Type: resource\r\n\r\n", "without a length"),
        (b"<html>", "where a record should begin"),
    ],
)
def test_corrupt_archive_raises_value_error(tmp_path, content, complaint):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(ValueError, match=complaint):
        list(read_archive_chunks(tmp_path / "bad.warc", 4))
