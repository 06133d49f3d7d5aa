"""Binary codes for vectors, with multi-index hashing to find all codes within a Hamming radius.

Codes are learned by iterative quantisation (Gong and Lazebnik, 2011). They are split into substrings, each indexed in
its own table (Norouzi, Punjani and Fleet, 2012). A code is stored as one 16-bit integer per substring.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from gridflow.llm.texts import concat_ranges

SUBSTRINGS = 12
SUBSTRING_BITS = 12
CODE_BITS = SUBSTRINGS * SUBSTRING_BITS


class BinaryEncoder(NamedTuple):
    """Hyperplane encoder. Each bit indicates which side of a hyperplane through `centre` a unit vector lies on."""

    centre: np.ndarray
    planes: np.ndarray

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of bit-packed substrings."""
        bits = (_l2_normalize(vectors) - self.centre) @ self.planes > 0
        return (
            bits.reshape(-1, SUBSTRINGS, SUBSTRING_BITS)
            @ (1 << np.arange(SUBSTRING_BITS))
        ).astype(np.int16)


def fit_encoder(sample: np.ndarray) -> BinaryEncoder:
    """Fit an encoder by rotating the sample's principal components to minimise binary quantisation error.

    If the code has more bits than the vectors have dimensions, fit several rotations from different random starts.
    """
    points = _l2_normalize(sample)
    centre = points.mean(axis=0)
    components = np.linalg.eigh((points - centre).T @ (points - centre))[1][
        :, -CODE_BITS:
    ]
    projected = (points - centre) @ components
    num_components = components.shape[1]
    rng, planes = np.random.default_rng(0), []
    for _ in range(0, CODE_BITS, num_components):
        rotation = np.linalg.qr(rng.normal(size=(num_components, num_components)))[0]
        best_score = 0.0
        while True:
            u, singular_values, vt = np.linalg.svd(
                projected.T @ np.sign(projected @ rotation)
            )
            if singular_values.sum() <= best_score * 1.0005:
                break
            rotation = u @ vt
            best_score = singular_values.sum()
        planes.append(components @ rotation)
    return BinaryEncoder(centre, np.hstack(planes)[:, :CODE_BITS])


def hamming_distance(left_codes: np.ndarray, right_codes: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distance between two arrays of codes."""
    return sum(np.bitwise_count((left_codes ^ right_codes).view(np.uint64)).T)


class MultiIndex:
    """Index of `codes` with one table per substring: row indices sorted by substring value, plus bucket offsets."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        self._rows = np.argsort(codes.T, axis=1, kind="stable")
        bucket_keys = np.arange(1 << SUBSTRING_BITS)
        self._sizes = np.array(
            [np.bincount(column, minlength=len(bucket_keys)) for column in codes.T]
        )
        self._begins = np.cumsum(self._sizes, axis=1) - self._sizes
        self._flipped_bits = np.bitwise_count(bucket_keys)

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of all pairs within Hamming distance `radius`, ordered by query.

        Each substring gets a distance threshold, and the thresholds sum to `radius + 1`. By the pigeonhole principle,
        a matching pair is below the threshold in at least one substring, so only buckets below it are probed.
        """
        is_candidate = np.zeros((len(queries), len(self._codes)), bool)
        for table_idx, (rows, offsets, sizes) in enumerate(
            zip(self._rows, self._begins, self._sizes)
        ):
            threshold = len(range(table_idx, radius + 1, SUBSTRINGS))
            probe_keys = queries[:, table_idx, None] ^ np.flatnonzero(
                self._flipped_bits < threshold
            )
            hit_counts = sizes[probe_keys]
            hit_query_idx = np.repeat(np.arange(len(queries)), hit_counts.sum(axis=1))
            is_candidate[
                hit_query_idx,
                rows[concat_ranges(offsets[probe_keys].ravel(), hit_counts.ravel())],
            ] = True
        query_idx, row_idx = np.nonzero(is_candidate)
        is_match = (
            hamming_distance(
                queries.take(query_idx, axis=0), self._codes.take(row_idx, axis=0)
            )
            <= radius
        )
        return query_idx[is_match], row_idx[is_match]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
