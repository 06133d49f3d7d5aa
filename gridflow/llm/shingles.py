"""Convert documents to sets of word shingles and order each set by ascending document frequency."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.llm.rows import bucket_count, group_by_bucket
from gridflow.llm.texts import (
    HASH_MULTIPLIER,
    as_lists,
    as_structs,
    lengths_to_bounds,
    flag_run_starts,
    row_indices,
    apply_text_kernel,
    concat_ranges,
    batch_slices,
    word_hashes,
)

# Token layout, from high to low bits: frequency class, bucket ID, and 32 bits of the shingle hash.
_BUCKET_BITS = 24
_SHINGLES_PER_BUCKET = 1 << 21

# Node IDs that differ only in their low bits form a page, so a two-byte offset identifies a node within its page.
_PAGE_BITS = 15

# Counts are shuffled back in smaller pages, because one task then holds all the tokens of a page.
_REPLY_PAGE_BITS = 9


def shingle_set(words: int) -> Column:
    """Return the sorted 64-bit hashes of the distinct shingles in `text`.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than `words` words produces
    a single shingle, and a text with no words produces none.
    """
    return apply_text_kernel(
        lambda texts: as_lists(*_shingle_sets(texts, words)), "array<long>"
    )


def shingle_summary(words: int) -> Column:
    """Return a struct with the `size` and 128-bit `digest` of the `shingle_set`."""

    def summarize(texts: pa.Array) -> pa.Array:
        hashes, bounds = _shingle_sets(texts, words)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in zip(bounds, bounds[1:])
        ]
        return as_structs(size=np.diff(bounds), digest=pa.array(digests, pa.binary()))

    return apply_text_kernel(summarize, "size long, digest binary")


def shared_tokens(texts: DataFrame, words: int) -> DataFrame:
    """Map `node, size, text` rows to `node, tokens`, with one token per shingle shared with another row, rarest first.

    Equal shingles produce equal tokens. Occasional hash collisions can only add candidates.

    Every shingle in the corpus is counted. Shingles are packed into arrays to keep that shuffle near six bytes per
    shingle. Packing is most efficient when the node IDs within a partition are consecutive.
    """
    total_shingles = texts.agg(F.sum("size")).first()[0] or 0
    buckets = min(
        bucket_count(texts, total_shingles, _SHINGLES_PER_BUCKET), 1 << _BUCKET_BITS
    )
    bucketed = texts.select("node", "text").mapInArrow(
        partial(_partition_shingles, words=words, buckets=buckets),
        "bucket int, page long, hashes array<int>, places array<short>",
    )
    page_tokens = group_by_bucket(bucketed, buckets).applyInArrow(
        _count_bucket, "page long, nodes array<long>, tokens array<long>"
    )
    return page_tokens.groupBy("page").applyInArrow(
        _collect_page_tokens, "node long, tokens array<long>"
    )


def _shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, word_bounds = word_hashes(pc.ascii_lower(texts))
    lengths = np.diff(word_bounds)
    # Zero-pad each text so that a short text still produces one full shingle.
    text_starts = word_bounds[:-1] + (words - 1) * np.arange(len(texts))
    padded = np.zeros(len(hashes) + (words - 1) * len(texts), np.uint64)
    padded[concat_ranges(text_starts, lengths)] = hashes
    rolling_hashes = np.zeros(len(padded) - words + 1, np.uint64)
    for offset in range(words):
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
        rolling_hashes *= HASH_MULTIPLIER
    counts = np.maximum(lengths - words + 1, lengths > 0)
    shingles = rolling_hashes[concat_ranges(text_starts, counts)]
    bounds = lengths_to_bounds(counts)
    _sort_rows(shingles, bounds)
    distinct_idx = np.flatnonzero(
        flag_run_starts(shingles) | flag_run_starts(row_indices(bounds))
    )
    return shingles[distinct_idx], np.searchsorted(distinct_idx, bounds)


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in batch_slices(batch["text"], 1 << 22)
    ):
        hashes, bounds = _shingle_sets(docs["text"], words)
        bucket = ((hashes >> 32) * buckets >> 32).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order]
        node = np.repeat(docs["node"].to_numpy(), np.diff(bounds))[order]
        group_starts = np.flatnonzero(
            flag_run_starts(bucket) | flag_run_starts(node >> _PAGE_BITS)
        )
        group_bounds = np.append(group_starts, len(order))
        yield pa.record_batch(
            {
                "bucket": bucket[group_starts].astype(np.int32),
                "page": node[group_starts] >> _PAGE_BITS,
                "hashes": as_lists(hashes.astype(np.int32)[order], group_bounds),
                "places": as_lists(
                    (node & ((1 << _PAGE_BITS) - 1)).astype(np.int16), group_bounds
                ),
            }
        )


def _count_bucket(dealt: pa.Table) -> pa.Table:
    hashes, page_offsets = (
        pc.list_flatten(dealt[name]).to_numpy() for name in ("hashes", "places")
    )
    sorted_keys = np.sort(hashes.astype(np.int64) << 32 | np.arange(len(hashes)))
    is_run_start = flag_run_starts(sorted_keys >> 32)
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    index = sorted_keys[is_shared] & 0xFFFFFFFF
    counts = np.diff(np.flatnonzero(is_run_start[is_shared]), append=is_shared.sum())
    frequency_class = np.zeros(len(hashes), np.int8)
    frequency_class[index] = np.repeat(np.minimum(4 * np.log2(counts), 127), counts)

    shared_idx = np.flatnonzero(frequency_class)
    row_idx = (
        np.searchsorted(
            lengths_to_bounds(pc.list_value_length(dealt["hashes"]).to_numpy()),
            shared_idx,
            "right",
        )
        - 1
    )
    node = dealt["page"].to_numpy()[row_idx] << _PAGE_BITS | page_offsets[shared_idx]
    token_prefix = (
        frequency_class[shared_idx].astype(np.int64) << _BUCKET_BITS
        | dealt["bucket"][0].as_py()
    )
    page_starts = np.flatnonzero(flag_run_starts(node >> _REPLY_PAGE_BITS))
    page_bounds = np.append(page_starts, len(shared_idx))
    tokens = as_lists(
        token_prefix << 32 | hashes[shared_idx].view(np.uint32), page_bounds
    )
    return pa.table(
        {
            "page": node[page_starts] >> _REPLY_PAGE_BITS,
            "nodes": as_lists(node, page_bounds),
            "tokens": tokens,
        }
    )


def _collect_page_tokens(counted: pa.Table) -> pa.Table:
    nodes, tokens = (
        pc.list_flatten(counted[name]).to_numpy() for name in ("nodes", "tokens")
    )
    unique_nodes, counts = np.unique(nodes, return_counts=True)
    tokens = tokens[np.argsort(nodes, kind="stable")]
    bounds = lengths_to_bounds(counts)
    _sort_rows(tokens, bounds)
    return pa.table({"node": unique_nodes, "tokens": as_lists(tokens, bounds)})


def _sort_rows(values: np.ndarray, bounds: np.ndarray) -> None:
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        values[start:end].sort()
