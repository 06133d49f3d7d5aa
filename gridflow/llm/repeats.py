"""Remove long duplicate substrings from a corpus using a distributed suffix sort.

Suffixes that share their first `length` bytes are adjacent in suffix order, so they only need to be in the same
partition and no global sort is required. Suffixes are therefore bucketed by an *anchor*: a content-defined substring
of that prefix (a minimizer). Consecutive suffixes usually share an anchor and are shuffled as one *run* with their
text.

Before any text is shuffled, identical runs are deduplicated, and runs with a unique anchor skip the sort. Skewed
anchors are extended until their runs fit in a bucket. `suffix_array` then sorts each bucket.

A run consists of `ROW_KEY`, the `start` and `count` of its suffixes, the anchor offset `anchor_at` and the anchor hash
`anchor`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.llm.rows import (
    ROW_KEY,
    bucket_count,
    group_by_bucket,
    pack_row,
    row_key,
    unpack_row,
)
from gridflow.llm.suffix_array import flag_repeated_starts
from gridflow.llm.texts import (
    HASH_MULTIPLIER,
    as_bytes,
    flag_run_starts,
    concat_ranges,
    batch_slices,
    sliding_windows,
)
from gridflow.operators.columns import union_by_name
from gridflow.operators.joins import lookup
from gridflow.session import keeps_only_result, materialize_as_table

_SUFFIX_SCHEMA = "id_hash long, text_hash long, start int, count int"

# Number of suffixes or runs processed per block, so that the working arrays fit in the CPU cache.
_STEP = 1 << 16


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    bucket_bytes: int = 1 << 22,
    runs_per_anchor: int = 1024,
) -> DataFrame:
    """Remove from each `text` every substring of `length` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one text. Substrings never span texts.
    Adds or replaces `kept`, the remaining bytes, and `removed`, the maximal removed spans as `start` and exclusive
    `end`. `kept` is binary because a span boundary may split a multi-byte character.

    Null texts are treated as empty. Duplicate rows match each other and lose all their bytes, unless they are shorter
    than `length`. IDs do not affect the result and may be null. Empty input returns an empty result. `bucket_bytes`
    and `runs_per_anchor` limit how much is sorted at once and do not affect the result.
    """
    if length < 8:
        raise ValueError("Repeats must be at least 8 bytes long.")
    unique_spans = _find_unique_spans(docs, length, bucket_bytes, runs_per_anchor)
    rows = pack_row(docs, *row_key()).join(unique_spans, ROW_KEY, "left")
    size = F.col("size")

    def to_retained_span(first: Column, end: Column) -> Column:
        """Return the byte span covered only by substrings that start in `[first, end)`."""
        from_start = first == 0
        to_end = end == size - length + 1
        return _span(
            F.when(from_start, 0).otherwise(first + length - 1),
            F.when(to_end, size).otherwise(end),
        )

    spans = F.when(size < length, F.array(_span(F.lit(0), size))).otherwise(
        F.zip_with("firsts", "ends", to_retained_span)
    )
    with_size = rows.withColumn("size", F.zeroifnull(F.octet_length("row.text")))
    with_spans = with_size.withColumn(
        "spans", F.coalesce(_drop_empty_spans(spans), F.array())
    )
    gaps = F.zip_with(
        F.array_prepend("spans.end", 0), F.array_append("spans.start", size), _span
    )
    kept_bytes = F.arrow_udf(_concat_spans, "binary")(
        F.col("row.text").cast("binary"), "spans"
    )
    return unpack_row(
        with_spans.withColumns(
            {"kept": kept_bytes, "removed": _drop_empty_spans(gaps)}
        ),
        "kept",
        "removed",
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _drop_empty_spans(spans: Column) -> Column:
    return F.filter(spans, lambda span: span.start < span.end)


def _concat_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = zip((text.as_py() for text in texts), spans.to_pylist())
    return pa.array(
        (
            b"".join(text[span["start"] : span["end"]] for span in doc_spans)
            for text, doc_spans in pairs
        ),
        pa.binary(),
    )


@keeps_only_result
def _find_unique_spans(
    docs: DataFrame, length: int, bucket_bytes: int, runs_per_anchor: int
) -> DataFrame:
    """Return each document's maximal ranges of offsets that start a unique substring, as sorted `firsts` and `ends`."""
    anchor_bytes = max(8, 2 * length // 5)
    texts = docs.select(*row_key(), F.col("text").cast("binary").alias("text"))
    runs = _deduplicate_runs(
        texts.mapInArrow(
            partial(_split_into_runs, length=length, anchor_bytes=anchor_bytes),
            f"{_SUFFIX_SCHEMA}, anchor_at int, anchor long, digest long",
        )
    )
    candidate_runs = _with_text(runs.filter(F.col("rivals") > 1), texts, length)
    unskewed_dfs = []
    for width in (math.isqrt(length - anchor_bytes) + 1, 1):
        skewed_runs = candidate_runs.filter(F.col("rivals") > runs_per_anchor)
        if skewed_runs.isEmpty():
            break
        unskewed_dfs.append(candidate_runs.filter(F.col("rivals") <= runs_per_anchor))
        candidate_runs = _deduplicate_runs(_extend_anchors(skewed_runs, width, length))
    to_sort = union_by_name([*unskewed_dfs, candidate_runs])

    total_bytes = to_sort.agg(F.sum(F.col("count") + length)).first()[0] or 0
    num_buckets = bucket_count(docs, total_bytes, bucket_bytes)
    bucketed = group_by_bucket(
        to_sort.withColumn("bucket", F.pmod("anchor", F.lit(num_buckets)).cast("int")),
        num_buckets,
    )
    unique_ranges = bucketed.applyInArrow(
        lambda bucket: _find_unique_in_bucket(bucket, length), _SUFFIX_SCHEMA
    )
    singleton_runs = runs.filter((F.col("rivals") == 1) & ~F.col("copied")).select(
        *unique_ranges.columns
    )
    starts = F.collect_list("start")
    ends = F.collect_list(F.col("start") + F.col("count"))
    return (
        unique_ranges.unionByName(singleton_runs)
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.array_except(starts, ends)).alias("firsts"),
            F.sort_array(F.array_except(ends, starts)).alias("ends"),
        )
    )


def _split_into_runs(
    batches: Iterator[pa.RecordBatch], length: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group suffixes of at least `length` bytes into runs, each with a `digest` of the bytes its substrings cover."""
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in batch_slices(batch["text"])
    ):
        data, bounds = as_bytes(docs["text"])
        change_points, anchors = _choose_anchors(data, length - anchor_bytes + 1)
        start_limits = np.maximum(bounds[1:] - length, bounds[:-1])
        run_bounds = np.unique(np.concatenate([change_points, bounds, start_limits]))
        for block_bounds in (
            run_bounds[offset : offset + _STEP + 1]
            for offset in range(0, len(run_bounds), _STEP)
        ):
            doc_idx = np.searchsorted(bounds, block_bounds[:-1], "right") - 1
            is_valid = block_bounds[:-1] < start_limits[doc_idx]
            doc_idx, start, count = (
                doc_idx[is_valid],
                block_bounds[:-1][is_valid],
                np.diff(block_bounds)[is_valid],
            )
            anchor_at = anchors[np.searchsorted(change_points, start, "right") - 1]
            yield pa.record_batch(
                {
                    **{name: docs[name].take(doc_idx) for name in ROW_KEY},
                    "start": (start - bounds[doc_idx]).astype(np.int32),
                    "count": count.astype(np.int32),
                    "anchor_at": (anchor_at - bounds[doc_idx]).astype(np.int32),
                    "anchor": _hash_spans(
                        data.data, anchor_at, anchor_at + anchor_bytes
                    ),
                    "digest": _hash_spans(data.data, start, start + count + length - 1),
                }
            )


def _choose_anchors(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets where the anchor changes, and the position of the new anchor at each.

    A suffix's anchor is the position with the smallest 8-byte hash among its first `window_size` positions. Ties go to
    the leftmost position.
    """
    windows = sliding_windows(np.append(data, np.zeros(window_size, np.uint8)), "<u8")
    change_points, anchors = [], []
    for offset in range(0, len(data), _STEP):
        minimizers = (
            windows[offset : min(offset + _STEP, len(data)) + window_size - 1]
            * HASH_MULTIPLIER
        )
        minimizers &= np.uint64(0xFFFFFFFF00000000)
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        width = 1
        while width < window_size:
            shift = min(width, window_size - width)
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
            width = width + shift
        run_starts = np.flatnonzero(flag_run_starts(minimizers))
        change_points.append(offset + run_starts)
        anchors.append(
            offset + minimizers[run_starts].astype(np.uint32).astype(np.int64)
        )
    return np.concatenate(change_points), np.concatenate(anchors)


def _hash_spans(text: memoryview, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = [
        xxhash.xxh3_64_intdigest(text[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


@keeps_only_result
def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Deduplicate runs, setting `copied` if a run had duplicates and `rivals` to its anchor's distinct run count."""
    if "copied" not in runs.columns:
        runs = runs.withColumn("copied", F.lit(False))
    other_aggs = [
        F.first(name).alias(name)
        for name in runs.columns
        if name not in ("anchor", "digest", "copied")
    ]
    has_duplicates = ((F.count("*") > 1) | F.bool_or("copied")).alias("copied")
    distinct_runs = materialize_as_table(
        runs.groupBy("anchor", "digest").agg(has_duplicates, *other_aggs).drop("digest")
    )
    anchor_counts = (
        distinct_runs.groupBy("anchor")
        .agg(F.count("*").alias("rivals"))
        .filter(F.col("rivals") > 1)
    )
    return lookup(distinct_runs, materialize_as_table(anchor_counts), "anchor").fillna(
        {"rivals": 1}
    )


def _with_text(runs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Add a `text` column with the bytes covered by each run's substrings."""
    run = F.struct(*(name for name in runs.columns if name not in ROW_KEY))
    runs_by_doc = (
        runs.repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(run).alias("runs"))
    )
    joined = (
        texts.dropDuplicates(ROW_KEY)
        .join(runs_by_doc, ROW_KEY)
        .select(*ROW_KEY, "text", F.inline("runs"))
    )
    run_text = F.substring("text", F.col("start") + 1, F.col("count") + length - 1)
    return materialize_as_table(joined.withColumn("text", run_text))


def _extend_anchors(runs: DataFrame, width: int, length: int) -> DataFrame:
    """Split runs into groups of `width` suffixes and use each group's shared bytes as its new anchor.

    Groups are counted backwards from the anchor. Equal substrings have the same anchor at the same offset, so they
    stay together. With a width of 1 the anchor is the whole substring, and all runs that share an anchor are equal.
    """
    last = F.col("start") + F.col("count") - 1
    min_group, max_group = (
        F.floor((F.col("anchor_at") - end) / width).cast("int")
        for end in (last, F.col("start"))
    )
    group_last = F.col("anchor_at") - F.col("group") * width
    start = F.greatest("start", group_last - width + 1)
    count = F.least(last, group_last) - start + 1

    def slice_text(offset: Column, size: Column) -> Column:
        return F.substring("text", offset - F.col("start") + 1, size)

    grouped = runs.withColumn(
        "group", F.explode(F.sequence(min_group, max_group))
    ).select(
        *ROW_KEY,
        "anchor_at",
        "copied",
        start.alias("start"),
        count.alias("count"),
        F.xxhash64("group", slice_text(group_last, F.lit(length - width + 1))).alias(
            "anchor"
        ),
        slice_text(start, count + length - 1).alias("text"),
    )
    return grouped.withColumn("digest", F.xxhash64("text"))


def _find_unique_in_bucket(runs: pa.Table, length: int) -> pa.Table:
    """Sort the suffixes of one bucket's runs and return the offset ranges whose `length`-byte prefixes are unique."""
    data, bounds = as_bytes(runs["text"].combine_chunks())
    counts = runs["count"].to_numpy()
    starts = concat_ranges(bounds[:-1], counts)
    unique_starts = starts[
        ~(
            flag_repeated_starts(data, starts, length)
            | np.repeat(runs["copied"].to_numpy(), counts)
        )
    ]
    range_starts = np.flatnonzero(
        flag_run_starts(unique_starts - np.arange(len(unique_starts)))
    )
    run_idx = np.searchsorted(bounds, unique_starts[range_starts], "right") - 1
    return pa.table(
        {
            **{name: runs[name].take(run_idx) for name in ROW_KEY},
            "start": (
                runs["start"].to_numpy()[run_idx]
                + unique_starts[range_starts]
                - bounds[run_idx]
            ).astype(np.int32),
            "count": np.diff(range_starts, append=len(unique_starts)).astype(np.int32),
        }
    )
