"""Write and read WARC archives through a table of chunks, so that a full record is never assembled in memory.

Each record is represented as rows keyed by record ID and chunk number. The writer feeds these rows to a streaming
compressor. The reader emits them while decompressing a file, each with the running length and digest of the payload.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridflow.llm import warc_files
from gridflow.operators.joins import lookup
from gridflow.session import materialize_as_table
from gridflow.sources.filesystem import Storage, escape_glob

CHUNK_BYTES = 1 << 16

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = 1 << 28,
    captured_at: dt.datetime | None = None,
) -> DataFrame:
    """Write one record per `page_id, url, html` row to `.warc.gz` files in a new `folder` and return their paths.

    The payload is the UTF-8 encoded `html`, or empty if it is null. Identical payloads of at least
    `revisit_from_bytes` are deduplicated: the page with the lowest ID is written as a response and the others as
    revisits that refer to it. Null IDs sort last. Rows with the same ID and payload produce records with the same type
    and record ID. A null URL is written as `about:blank`; spaces and control characters in a URL become `%20`. Other
    columns are ignored, and empty input produces no archives.

    Each task attempt writes its own files of about `archive_bytes`. Only files from successful attempts are added to
    the manifest, so use `list_archives` instead of listing the folder.
    """
    spark = pages.sparkSession
    records = _build_records(
        pages, revisit_from_bytes, captured_at or dt.datetime.now(dt.UTC)
    )
    last_chunk = F.greatest(
        F.ceil(F.length("payload") / chunk_bytes) - 1, F.lit(0)
    ).cast("int")
    with_last_chunk = records.withColumn("last_chunk", last_chunk)
    chunks = with_last_chunk.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), "last_chunk"))
    ).select(
        F.when(F.col("chunk_no") == 0, F.col("head")).alias("head"),
        F.substring("payload", F.col("chunk_no") * chunk_bytes + 1, chunk_bytes).alias(
            "data"
        ),
        (F.col("chunk_no") == F.col("last_chunk")).alias("is_last"),
    )
    write = partial(
        warc_files.write_chunks,
        folder=Storage(spark).qualified(folder),
        archive_bytes=archive_bytes,
    )
    chunks.mapInArrow(write, "path string").write.parquet(f"{folder}/manifest")
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` of every archive that `write_archives` committed to the manifest in `folder`."""
    return spark.read.schema("path string").parquet(escape_glob(f"{folder}/manifest"))


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read plain or `.gz` WARC files into a chunk table, given their fully qualified URIs in the `path` column.

    Each row has its record's `record_id, record_type, url, page_id, refers_to, declared_digest` (null if missing from
    the header), then a zero-based `chunk_no`, up to `chunk_bytes` of payload as `data`, `bytes_so_far`,
    `digest_so_far` (base32 SHA-1) and `is_last`. An empty payload produces one empty chunk. The payload of an HTTP
    record is the HTTP body. A truncated or malformed file fails the job.
    """
    paths = archives.select("path")
    read = partial(warc_files.read_chunks, chunk_bytes=chunk_bytes)
    return paths.repartition(max(paths.count(), 1)).mapInArrow(
        read, from_arrow_schema(warc_files.CHUNK_SCHEMA)
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return `page_id, payload_bytes, payload_digest, record_type, refers_to, n_chunks, digest_matches` per record.

    Length and digest are computed from the bytes actually read. For a revisit they come from the referenced record,
    whose page ID is `refers_to`, and are null if that record is not in `chunks`.
    """
    records = materialize_as_table(chunks.where("is_last").drop("data", "url"))
    is_revisit = F.col("record_type") == "revisit"
    originals = records.where(~is_revisit).select(
        F.col("record_id").alias("holder"),
        F.col("page_id").alias("holder_page"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
    )
    with_join_key = records.withColumn(
        "holder", F.when(is_revisit, F.col("refers_to")).otherwise(F.col("record_id"))
    )
    return lookup(with_join_key, originals.distinct(), "holder").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(is_revisit, F.col("holder_page")).alias("refers_to"),
        (F.col("chunk_no") + 1).alias("n_chunks"),
        (F.col("declared_digest") == F.concat(F.lit("sha1:"), "payload_digest")).alias(
            "digest_matches"
        ),
    )


def _build_records(
    pages: DataFrame, revisit_from_bytes: int, captured_at: dt.datetime
) -> DataFrame:
    """Build one record per page, with the WARC and HTTP headers in `head` and the body to store in `payload`."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    duplicates = materialize_as_table(
        hashed.where(F.length("payload") >= revisit_from_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_header = F.format_string(_HTTP_HEAD, F.length("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.coalesce(
            F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), F.lit("about:blank")
        ),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32("digest")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header).cast("long") + F.length(body),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header)
    return lookup(hashed, duplicates, "digest").select(
        header.cast("binary").alias("head"), body.alias("payload")
    )


def _record_id(page_id_col: str) -> Column:
    """Build a deterministic, name-based UUID, so a revisit can reference its original without seeing it written."""
    name_hash = F.md5(F.concat_ws(":", page_id_col, "digest"))
    return F.regexp_replace(
        name_hash, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(sha1_hex: str) -> Column:
    """Encode a hex SHA-1 digest as RFC 4648 base32, converting every ten hex digits to eight base32 digits."""
    groups = [
        F.lpad(F.conv(F.substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
