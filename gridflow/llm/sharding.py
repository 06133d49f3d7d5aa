"""Range-partition a table into sorted shards of nearly equal byte size using histogram sort.

Sampling for range boundaries is approximate and balances rows rather than bytes. Instead, each pass sums the exact
bytes between candidate boundaries (probes) over a narrow table of keys and sizes, and refines only where a splitter is
still too far from its target. The full rows are shuffled once, after all splitters are known.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.llm.rows import bucket_count, pack_row, unpack_row
from gridflow.llm.texts import lengths_to_bounds
from gridflow.session import materialize_as_table, scratch_scope

# A sort key is two longs, plus a third when needed to break ties.
_KEY_TYPE = "S24"
_PROBES_PER_TARGET = 32


class _Bin(NamedTuple):
    """Statistics for the rows between two adjacent probes."""

    least: bytes
    greatest: bytes
    rows: int
    size: int


class _RangeBoundaries(NamedTuple):
    """The start key of every range except the first, and the first slot of every range.

    Ranges that would start after the last row are omitted. `crowded` indicates key skew: rows sharing a single key
    exceed the target range size.
    """

    ranges_per_shard: int
    splitters: list[bytes]
    first_slots: list[int]
    crowded: bool


def document_size(text: Column | str = "text") -> Column:
    """Return the UTF-8 byte length of `text` (0 if null), plus 8 bytes for the ID."""
    return F.zeroifnull(F.octet_length(text)).cast("long") + 8


def shard_documents(
    docs: DataFrame, shards: int, tolerance: float = 0.001, seed: int = 0
) -> DataFrame:
    """Shard documents with `histogram_sort` on a hash of their text, which randomizes their order for training.

    Identical texts, including nulls, are adjacent and ordered by ID. They are split across shards only when needed to
    balance shard sizes.
    """
    return histogram_sort(
        docs,
        F.xxhash64("text", F.lit(seed)),
        F.col("doc_id"),
        document_size(),
        shards,
        tolerance,
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write sharded rows to a new `folder` as Parquet partitioned by `shard`, with each file sorted by `slot`."""
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        folder, partitionBy="shard"
    )


def histogram_sort(
    df: DataFrame,
    key: Column,
    tiebreaker: Column,
    size: Column,
    shards: int,
    tolerance: float = 0.001,
    task_bytes: int = 1 << 30,
) -> DataFrame:
    """Add consecutive, zero-based `shard` and `slot` numbers, ordered by the long columns `key` and `tiebreaker`.

    Each shard boundary is within `tolerance` (a fraction of the shard size) of its ideal position, or as close as
    whole rows allow, so a shard can be empty if rows are few or very large. Nulls sort as the minimum long. Empty
    input returns an empty result. Existing `shard` and `slot` columns are replaced.

    Each shard is sorted as several ranges of about `task_bytes`. Exact row counts determine each range's first slot,
    so no task has to process a whole shard. Rows with the same `key` and `tiebreaker` stay together unless they exceed
    the range size, in which case the table is first materialized with unique row IDs to break the ties.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    rows = pack_row(
        df,
        F.unhex(F.concat(_sortable_hex(key), _sortable_hex(tiebreaker))).alias("key"),
        size.alias("size"),
    )
    boundaries = _find_range_boundaries(rows, shards, tolerance, task_bytes)
    if boundaries.crowded:
        row_id = F.unhex(_sortable_hex(F.monotonically_increasing_id()))
        rows = materialize_as_table(rows.withColumn("key", F.concat("key", row_id)))
        boundaries = _find_range_boundaries(rows, shards, tolerance, task_bytes)

    ranges_per_shard, splitters, first_slots, _ = boundaries
    with_ranges = rows.withColumns(
        {
            "range": _lookup_by_range(splitters, range(len(first_slots))).cast("int"),
            "first_slot": _lookup_by_range(splitters, first_slots),
        }
    )
    with_slots = with_ranges.repartitionById(
        shards * ranges_per_shard, "range"
    ).withColumns(
        {
            "shard": F.floor(F.col("range") / ranges_per_shard).cast("int"),
            "slot": F.expr(
                "first_slot + row_number() OVER (PARTITION BY range ORDER BY key) - 1"
            ),
        }
    )
    return unpack_row(with_slots, "shard", "slot")


def _sortable_hex(number: Column) -> Column:
    """Encode a signed long as 16 hex digits that preserve its sort order."""
    return F.lpad(
        F.hex(F.zeroifnull(number.cast("long").bitwiseXOR(F.lit(-(1 << 63))))), 16, "0"
    )


def _lookup_by_range(splitters: Sequence[bytes], values: Sequence[int]) -> Column:
    """Return `values[n]` for each row, where `n` is the number of sorted `splitters` at or below its key."""
    splitter_array = np.array(splitters, _KEY_TYPE)
    value_array = np.array(values, np.int64)

    def lookup_values(keys: pa.Array) -> pa.Array:
        return pa.array(
            value_array[
                np.searchsorted(
                    splitter_array,
                    np.array(keys.to_pylist(), splitter_array.dtype),
                    "right",
                )
            ]
        )

    return F.arrow_udf(lookup_values, "long")("key")


def _histogram(keys: DataFrame, probes: Sequence[bytes]) -> list[_Bin]:
    """Return the non-empty bins between `probes` in key order. Only partial aggregates are shuffled."""
    bin_idx = _lookup_by_range(probes, range(len(probes) + 1)) if probes else F.lit(0)
    bin_stats = keys.groupBy(bin_idx.alias("bin")).agg(
        F.min("key"), F.max("key"), F.count("*"), F.zeroifnull(F.sum("size"))
    )
    return sorted(_Bin(*row[1:]) for row in bin_stats.collect())


@scratch_scope()
def _find_range_boundaries(
    rows: DataFrame, shards: int, tolerance: float, task_bytes: int
) -> _RangeBoundaries:
    keys = materialize_as_table(rows.select("key", "size"))
    bins = _histogram(keys, [])
    if not bins:
        return _RangeBoundaries(1, [], [0], False)
    total_bytes = bins[0].size
    ranges_per_shard = -(-bucket_count(rows, total_bytes, task_bytes) // shards)
    range_size = total_bytes / (shards * ranges_per_shard)
    targets = np.arange(1, shards * ranges_per_shard) * range_size
    max_error = min(total_bytes / shards * tolerance, range_size / 4)
    while True:
        byte_offsets = lengths_to_bounds([b.size for b in bins])
        target_bins = (
            np.minimum(np.searchsorted(byte_offsets, targets, "right"), len(bins)) - 1
        )
        edges = target_bins + (
            byte_offsets[target_bins + 1] - targets
            < targets - byte_offsets[target_bins]
        )
        misses_per_bin = Counter(
            target_bins[np.abs(byte_offsets[edges] - targets) > max_error].tolist()
        )
        new_probes = {
            probe
            for i, count in misses_per_bin.items()
            for probe in _generate_probes(bins[i], count * _PROBES_PER_TARGET)
        }
        if not new_probes:
            break
        bounding_probes = {
            bins[i].least
            for i in np.union1d(target_bins, target_bins + 1)
            if i < len(bins)
        }
        bins = _histogram(keys, sorted(new_probes | bounding_probes))

    edges = edges[edges < len(bins)]
    row_offsets = [0, *lengths_to_bounds([b.rows for b in bins])[edges].tolist()]
    first_slots = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    is_skewed = any(
        b.least == b.greatest and b.rows > 1 and b.size > range_size for b in bins
    )
    return _RangeBoundaries(
        ranges_per_shard, [bins[i].least for i in edges], first_slots, is_skewed
    )


def _generate_probes(target_bin: _Bin, count: int) -> list[bytes]:
    """Return up to `count` evenly spaced keys that split a bin, or none if it contains a single key."""
    min_key = int.from_bytes(target_bin.least)
    max_key = int.from_bytes(target_bin.greatest)
    step = (max_key - min_key) // count + 1
    return [
        probe.to_bytes(len(target_bin.least))
        for probe in range(max_key, min_key, -step)
    ]
