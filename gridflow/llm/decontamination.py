"""Detect benchmark contamination in training text using spaced seeds, tolerating word substitutions.

A seed is the hash of the words that a mask selects from a span of text; the positions it skips may differ. Documents
and benchmark items are joined on their seeds, and each hit is verified against the surrounding words.

Nearly all of a corpus has no hit, so its seeds are prefiltered with a size-capped Bloom filter, and only the spans
around those that pass are kept and shuffled. The filter allows false positives but no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.llm.rows import ROW_KEY, pack_row, row_key, unpack_row
from gridflow.llm.texts import (
    HASH_MULTIPLIER,
    as_lists,
    lengths_to_bounds,
    flag_run_starts,
    apply_text_kernel,
    concat_ranges,
    batch_slices,
    valid_text,
    word_hashes,
)
from gridflow.operators.filters import compute_once
from gridflow.operators.joins import lookup
from gridflow.session import keeps_only_result, materialize_as_table

# Words are runs of anything but ASCII whitespace, punctuation and control characters.
_IN_WORD = np.array([code > 127 or chr(code).isalnum() for code in range(256)])

# The Bloom filter is capped at 32 MB. A seed sets one bit per shift, each indexed by a different slice of its hash.
_FILTER_BITS_PER_SEED = 512
_MAX_FILTER_BITS = 1 << 28
_FILTER_SHIFTS = (36, 8)

# A page may quote a whole benchmark. Spans are split after this many windows because every alignment copies its span.
_WINDOWS_PER_SPAN = 256


@dataclass(frozen=True)
class OverlapRule:
    """Texts overlap if `window` aligned words have at most `substitutions` mismatches, ignoring case and punctuation.

    Items shorter than `window` must match exactly and in full; those shorter than `shortest_item` would match by chance
    and are ignored. The `masks` are validated to guarantee a seed hit for every such overlap.
    """

    window: int = 13
    substitutions: int = 3
    shortest_item: int = 8
    masks: tuple[str, ...] = ("110111", "111011", "1100001011")

    def __post_init__(self) -> None:
        bitmasks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for positions in combinations(range(self.window), self.substitutions):
            if all(
                bitmask & sum(1 << pos for pos in positions) for bitmask in bitmasks
            ):
                raise ValueError(f"No mask avoids substitutions at {positions}")
        if min(map(len, self.masks)) > self.shortest_item:
            raise ValueError("No mask fits into the shortest item")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add `contaminated`, the sorted `item_ids` that overlap the text, and the maximum `matched_words` of any overlap.

    Existing columns with these names are replaced. Null and empty texts never match, and duplicate rows get the same
    result. Items with a null id count but are not listed. An empty benchmark flags nothing; empty input stays empty.
    """
    doc_overlaps = (
        find_overlaps(docs, benchmark, rule)
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("matched_words").alias("matched_words"),
        )
    )
    flagged = (
        pack_row(docs, *row_key())
        .join(doc_overlaps, ROW_KEY, "left")
        .withColumn("contaminated", F.col("item_ids").isNotNull())
        .withColumns(
            {
                "item_ids": F.coalesce("item_ids", F.array()),
                "matched_words": F.zeroifnull("matched_words"),
            }
        )
    )
    return unpack_row(flagged, "contaminated", "item_ids", "matched_words")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows of `docs` that `flag_contamination` would not flag, unchanged."""
    contaminated_keys = find_overlaps(docs, benchmark, rule).select(*ROW_KEY)
    return unpack_row(
        pack_row(docs, *row_key()).join(contaminated_keys, ROW_KEY, "left_anti")
    )


@keeps_only_result
def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per alignment at which a document overlaps a benchmark item (`item_id, text`).

    The output columns are `ROW_KEY, doc_id, item_id`, the overlap's zero-based `first_word` and `last_word` positions
    in the document, and the number of `matched_words` in that range.
    """
    words = apply_text_kernel(
        lambda texts: as_lists(*_hash_lowercase_words(texts)),
        "array<long>",
        valid_text(),
    )
    items = materialize_as_table(
        benchmark.select("item_id", words.alias("words"))
        .filter(F.size("words") >= rule.shortest_item)
        .withColumn("item", F.xxhash64("words"))
    )
    item_words = items.select("item", "words").distinct()
    item_seeds = materialize_as_table(_generate_seeds(item_words, "item", rule.masks))
    bloom_filter = _build_seed_bloom_filter(item_seeds)
    spans = materialize_as_table(
        docs.select(*row_key(), "doc_id", valid_text())
        .mapInArrow(
            partial(_extract_candidate_spans, passes=bloom_filter, rule=rule),
            "id_hash long, text_hash long, doc_id long, offset long, words array<long>",
        )
        .withColumn("stretch", F.xxhash64("words"))
    )
    # Deduplicate spans so that repeated passages are joined and verified only once.
    span_words = spans.select("stretch", "words").distinct()
    alignments = (
        _generate_seeds(span_words, "stretch", rule.masks, bloom_filter)
        .join(item_seeds, "seed")
        .select(
            "stretch", "item", (F.col("stretch_at") - F.col("item_at")).alias("shift")
        )
        .distinct()
        .join(span_words.toDF("stretch", "stretch_words"), "stretch")
    )
    aligned = lookup(
        materialize_as_table(alignments),
        item_words.toDF("item", "item_words"),
        "item",
        "inner",
    )
    verified = materialize_as_table(
        _verify_alignments(aligned, rule).join(items.select("item", "item_id"), "item")
    )
    matches = F.array_distinct(
        F.flatten(
            F.collect_set(F.transform("matches", lambda pos: pos + F.col("offset")))
        )
    )
    return (
        lookup(spans.drop("words"), verified, "stretch", "inner")
        .groupBy(
            *ROW_KEY,
            "doc_id",
            "item_id",
            "item",
            (F.col("offset") + F.col("shift")).alias("item_start"),
        )
        .agg(
            F.array_min(matches).alias("first_word"),
            F.array_max(matches).alias("last_word"),
            F.size(matches).alias("matched_words"),
        )
        .drop("item", "item_start")
    )


def _hash_lowercase_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(pc.utf8_lower(texts), _IN_WORD)


def _find_seed_hits(
    words: np.ndarray, bounds: np.ndarray, mask: str, passes: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, position and hash of each seed that fits in one row and passes the optional Bloom filter."""
    num_seeds = max(len(words) - len(mask) + 1, 0)
    seeds = np.full(num_seeds, int(mask, 2), np.uint64)
    for offset in (offset for offset, mask_bit in enumerate(mask) if mask_bit == "1"):
        seeds *= HASH_MULTIPLIER
        seeds += words[offset : offset + num_seeds]
    positions = np.arange(num_seeds)
    for shift in _FILTER_SHIFTS if passes is not None else ():
        bit_idx = (seeds >> np.uint64(shift)).astype(np.int32) & (8 * len(passes) - 1)
        hit_idx = np.flatnonzero(
            passes.take(bit_idx >> 3) >> (bit_idx & 7).astype(np.uint8) & 1
        )
        positions = positions[hit_idx]
        seeds = seeds[hit_idx]
    row_idx = np.searchsorted(bounds, positions, "right") - 1
    in_bounds = positions + len(mask) <= bounds[row_idx + 1]
    return row_idx[in_bounds], positions[in_bounds], seeds[in_bounds]


def _generate_seeds(
    sequences: DataFrame,
    key: str,
    masks: tuple[str, ...],
    passes: np.ndarray | None = None,
) -> DataFrame:
    """Return `<key>, <key>_at, seed` for each mask position in a row's `words`. `passes` is an optional Bloom filter."""

    def apply_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["words"].flatten().to_numpy().view(np.uint64)
            bounds = lengths_to_bounds(batch["words"].value_lengths().to_numpy())
            for mask in masks:
                row_idx, flat_pos, seeds = _find_seed_hits(words, bounds, mask, passes)
                pos = (flat_pos - bounds[row_idx]).astype(np.int32)
                yield pa.record_batch(
                    {
                        key: batch[key].take(row_idx),
                        f"{key}_at": pos,
                        "seed": seeds.view(np.int64),
                    }
                )

    return sequences.mapInArrow(apply_masks, f"{key} long, {key}_at int, seed long")


def _build_seed_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of `seeds`. Bits are merged on the executors, so the driver collects only the filter."""
    num_bits = min(
        1 << (_FILTER_BITS_PER_SEED * (seeds.count() + 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    set_bits = F.array(
        *(
            F.shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
            for shift in _FILTER_SHIFTS
        )
    )
    merged = (
        seeds.select(F.explode(set_bits).alias("bit"))
        .groupBy(F.shiftright("bit", 6).cast("int").alias("index"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[merged["index"].to_numpy()] = merged["bits"].to_numpy()
    return bitset.view(np.uint8)


def _extract_candidate_spans(
    batches: Iterator[pa.RecordBatch], passes: np.ndarray, rule: OverlapRule
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of words that share a window with a Bloom filter hit, each with its `offset` in the text.

    Long spans are split into overlapping chunks so that every window is fully contained in one of them.
    """
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in batch_slices(batch["text"])
    ):
        words, bounds = _hash_lowercase_words(docs["text"])
        near_hit = np.zeros(len(words), bool)
        for mask in rule.masks:
            row_idx, positions, _ = _find_seed_hits(words, bounds, mask, passes)
            starts = np.maximum(positions + len(mask) - rule.window, bounds[row_idx])
            near_hit[
                concat_ranges(
                    starts,
                    np.minimum(positions + rule.window, bounds[row_idx + 1]) - starts,
                )
            ] = True
        positions = np.flatnonzero(near_hit)
        row_idx = np.searchsorted(bounds, positions, "right") - 1
        span_starts = np.flatnonzero(
            flag_run_starts(positions - np.arange(len(positions)))
            | flag_run_starts(row_idx)
        )
        sizes = np.diff(span_starts, append=len(positions))
        overlap = rule.window - 1
        chunk_counts = np.maximum(sizes - rule.window, 0) // _WINDOWS_PER_SPAN + 1
        chunk_offsets = _WINDOWS_PER_SPAN * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        span_starts = np.repeat(span_starts, chunk_counts) + chunk_offsets
        sizes = np.minimum(
            np.repeat(sizes, chunk_counts) - chunk_offsets, _WINDOWS_PER_SPAN + overlap
        )
        keys = {
            name: docs[name].take(row_idx[span_starts]).cast(pa.int64())
            for name in (*ROW_KEY, "doc_id")
        }
        spans = as_lists(
            words[concat_ranges(positions[span_starts], sizes)],
            lengths_to_bounds(sizes),
        )
        yield pa.record_batch(
            {
                **keys,
                "offset": (positions - bounds[row_idx])[span_starts],
                "words": spans,
            }
        )


def _verify_alignments(aligned: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare the words aligned by `shift`, and keep the alignments with enough matches within one window."""
    item_size = F.size("item_words")
    start = F.greatest("shift", F.lit(0))
    length = F.least(F.size("stretch_words"), item_size + F.col("shift")) - start
    match_flags = F.zip_with(
        F.slice("stretch_words", start + 1, length),
        F.slice("item_words", start - F.col("shift") + 1, length),
        lambda span_word, item_word: span_word == item_word,
    )
    compared = aligned.filter(length >= F.least(item_size, F.lit(rule.window))).select(
        "stretch",
        "item",
        "shift",
        F.array_compact(
            F.transform(match_flags, lambda is_match, i: F.when(is_match, start + i))
        ).alias("matches"),
        F.when(item_size < rule.window, item_size)
        .otherwise(rule.window - rule.substitutions)
        .alias("needed"),
    )
    min_matches = F.col("needed")
    matches = F.col("matches")
    indices = F.transform(matches, lambda _, i: i)
    window_starts = F.filter(
        indices,
        lambda i: F.get(matches, i + min_matches - 1) - F.get(matches, i) < rule.window,
    )
    first = F.array_min("openers")
    last = F.array_max("openers") + min_matches - 1
    overlapping = (
        compute_once(compared, "matches")
        .withColumn("openers", window_starts)
        .filter(F.size("openers") > 0)
    )
    overlap_matches = F.slice(matches, first + 1, last - first + 1)
    return overlapping.select(
        "stretch", "item", "shift", overlap_matches.alias("matches")
    )
