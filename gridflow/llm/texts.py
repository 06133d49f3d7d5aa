"""Vectorized NumPy helpers for batches of texts concatenated into a single array of UTF-8 bytes.

Ragged data is a flat array plus offsets, `bounds`: the values of row `i` are `values[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text per kernel call. A kernel's working arrays are tens of times larger.
BATCH_BYTES = 1 << 20

# 2 ** 64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def valid_text() -> Column:
    """Return `text` with invalid UTF-8 replaced, for kernels that operate on characters rather than bytes."""
    return F.make_valid_utf8("text").alias("text")


def batch_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return slices that split `texts` into batches, each exceeding `batch_bytes` by at most its last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    bounds = [
        *np.flatnonzero(
            flag_run_starts((np.cumsum(lengths) - lengths) // batch_bytes)
        ).tolist(),
        len(texts),
    ]
    return map(slice, bounds, bounds[1:])


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `kernel` to batches of texts as an Arrow UDF. It must return one value of `return_type` per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in batch_slices(texts, batch_bytes)]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in each filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text)


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, each newline-terminated, and their bounds. Nulls count as empty."""
    empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, newline
    )
    bounds = lengths_to_bounds(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2] or b"", np.uint8, bounds[-1]), bounds


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert ragged data to an Arrow list array. Spark has no unsigned longs, so hashes are reinterpreted as int64."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def as_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def sliding_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the `dtype` value starting at each byte offset of `data`, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=1)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def find_words(
    data: np.ndarray, is_word_byte: np.ndarray = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal run of bytes flagged in the lookup table `is_word_byte`."""
    edges = np.flatnonzero(
        np.diff(is_word_byte.take(data), prepend=False, append=False)
    )
    return edges[::2], edges[1::2] - edges[::2]


def hash_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each whole word, processing eight bytes at a time."""
    windows = sliding_windows(data, "<u8")

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        unused_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
        return mix(
            (windows[positions] << unused_bits)
            + remaining.astype(np.uint64) * HASH_MULTIPLIER
        )

    hashes = hash_blocks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_blocks)
    offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
    np.add.at(
        hashes,
        word_idx,
        hash_blocks(starts[word_idx] + offsets, lengths[word_idx] - offsets),
    )
    return hashes


def word_hashes(
    texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the word hashes of all texts, and the bounds of each text within it."""
    data, bounds = as_bytes(texts)
    starts, lengths = find_words(data, is_word_byte)
    return hash_words(data, starts, lengths), np.searchsorted(starts, bounds)
