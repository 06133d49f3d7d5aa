"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007) for the text within a single task.

Suffixes are collected and sorted one bucket at a time, comparing at most `PERIOD` bytes. Remaining ties are broken in
constant time using the precomputed ranks of a sample of the suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from gridflow.llm.texts import flag_run_starts, sliding_windows

# A difference cover: every residue modulo PERIOD is the difference of two of its elements. Any two positions can
# therefore be shifted by the same offset, less than PERIOD, so that both residues are in the cover.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)


class SuffixSorter:
    """Sorts suffixes of the byte array `text` in buckets of about `bucket_size` suffixes."""

    def __init__(self, text: np.ndarray, bucket_size: int = 1 << 15) -> None:
        self._bucket_size = bucket_size
        self._leads = sliding_windows(text, ">u8")
        self._heads = sliding_windows(text, f"S{PERIOD}")
        residues = np.arange(PERIOD)
        in_cover = np.isin((residues[:, None] + residues) % PERIOD, DIFFERENCE_COVER)
        self._advance = (in_cover[:, None] & in_cover).argmax(axis=2)
        self._place_in_cover = np.searchsorted(DIFFERENCE_COVER, residues)
        self._sample_ranks = self._rank_sample(len(text))

    def sorted_buckets(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the positions in `starts`, which must be distinct, in suffix order, one bucket at a time.

        Suffixes with the same 8-byte prefix are in the same bucket.
        """
        for order, is_run_start in self._by_head(starts):
            yield self._settle_ties(order, is_run_start)

    def _by_head(self, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each bucket sorted by `PERIOD`-byte prefix, with a mask marking where the prefix changes."""
        prefix_keys = self._leads[starts].astype(np.uint64)
        stride = -(-self._bucket_size // 64)
        splitters = np.unique(
            np.sort(prefix_keys[::stride])[:: self._bucket_size // stride]
        )
        bucket_ids = np.searchsorted(splitters[1:], prefix_keys, "right").astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket_id in range(len(splitters)):
            members = np.flatnonzero(bucket_ids == bucket_id)
            # Presort by integer key to reduce the work for the slower string sort.
            order = starts[members[np.argsort(prefix_keys[members])]]
            prefixes = self._heads[order]
            prefix_order = np.argsort(prefixes, kind="stable")
            yield order[prefix_order], flag_run_starts(prefixes[prefix_order])

    def _rank_sample(self, size: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. Positions past the end rank first, in descending order."""
        sample = (
            np.arange(0, size + PERIOD, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        ranks = np.arange(len(sample))[::-1].copy()
        num_ranks = np.count_nonzero(sample >= size)
        for order, is_run_start in self._by_head(sample[sample < size]):
            ranks[self._sample_index(order)] = num_ranks + np.cumsum(is_run_start) - 1
            num_ranks += np.count_nonzero(is_run_start)
        offset = len(DIFFERENCE_COVER)
        while num_ranks < len(sample):
            pairs = ranks * len(sample)
            pairs[:-offset] += ranks[offset:]
            unique_pairs, ranks = np.unique(pairs, return_inverse=True)
            num_ranks, offset = len(unique_pairs), 2 * offset
        return ranks

    def _sample_index(self, positions: np.ndarray) -> np.ndarray:
        return (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + self._place_in_cover[positions % PERIOD]
        )

    def _settle_ties(self, order: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
        """Quicksort all runs of equal prefixes at once, comparing each suffix with its run's pivot by sample rank."""
        rng = np.random.default_rng(0)
        indices = np.arange(len(order))
        while (is_tied := ~(is_run_start & np.roll(is_run_start, -1))).any():
            indices = indices[is_tied]
            is_run_start = is_run_start[is_tied]
            suffixes, run_idx, run_starts = (
                order[indices],
                np.cumsum(is_run_start) - 1,
                np.flatnonzero(is_run_start),
            )
            pivots = suffixes[
                rng.integers(run_starts, np.append(run_starts[1:], len(indices)))
            ][run_idx]
            offsets = self._advance[suffixes % PERIOD, pivots % PERIOD]
            suffix_ranks, pivot_ranks = (
                self._sample_ranks[self._sample_index(pos + offsets)]
                for pos in (suffixes, pivots)
            )
            partition_keys = 3 * run_idx + np.sign(suffix_ranks - pivot_ranks)
            partition_order = np.argsort(partition_keys, kind="stable")
            order[indices], is_run_start = suffixes[partition_order], flag_run_starts(
                partition_keys[partition_order]
            )
        return order


def flag_repeated_starts(
    text: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the `starts` whose substring of `length` bytes (at least 8) also occurs at another start."""
    is_repeated = np.zeros(len(text), bool)
    substrings = sliding_windows(text, f"S{length}")
    for order in SuffixSorter(text).sorted_buckets(starts):
        duplicate_idx = np.flatnonzero(~flag_run_starts(substrings[order]))
        is_repeated[order[duplicate_idx]] = is_repeated[order[duplicate_idx - 1]] = True
    return is_repeated[starts]
