"""Score documents by labelling each of their lines good or bad with a conditional random field (CRF).

Each line's features are its own shape and word features plus the shape features of the adjacent lines. A document's
score is the length-weighted mean of the probability that each line is good.
"""

from __future__ import annotations

import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.llm import crf
from gridflow.llm.rows import pack_row, unpack_row
from gridflow.llm.samples import collect_texts, sample_per_label
from gridflow.llm.texts import (
    HASH_MULTIPLIER,
    as_bytes,
    as_lists,
    as_structs,
    flag_run_starts,
    find_words,
    hash_words,
    mix,
    row_indices,
    apply_text_kernel,
)

THRESHOLD = 0.3

# Character classes whose per-line ratios are used as features. All other bytes are treated as ordinary letters.
_CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "\"'():;-",
    "#$%&*+/<=>@[\\]^_`{|}~",
    " \t",
)

# Ratios are also binned, more finely near zero, so that a linear model can weight each range separately.
_SHARE_BINS = (0.001, 0.01, 0.025, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.65, 0.8, 0.95)

# Number of hash buckets for word features, kept small so the model cannot memorize individual documents.
_WORD_WEIGHTS = 1 << 14

# Regularization favours features with a larger scale. Ratio features generalize better than word features.
_SHARE_SCALE = 5.0
_WORD_SCALE = 0.3


class _LineBatch(NamedTuple):
    """CRF chains of non-blank lines, with each line's document index (`text`), line `number` and `size` in bytes."""

    chains: crf.Chains
    text: np.ndarray
    number: np.ndarray
    size: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 1000,
    sample_bytes: int = 4_000_000,
) -> crf.ChainModel:
    """Train a CRF on a sample of whole documents whose `quality` in `labels` is 0 or 1.

    The sample is limited to `sample_rows` documents per label and `sample_bytes` in total. Every line inherits its
    document's label. Documents are shuffled and concatenated into a single chain so that the model sees label changes
    and cannot rely on transition weights alone. Null labels and ids are ignored, and a document with both labels is
    used for both. With no labelled text, the model predicts a probability of 0.5 for every line.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").alias("label")
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sample_per_label(valid_labels, sample_rows)), "doc_id"
    )
    sample = collect_texts(sampled_docs, sample_bytes)
    shuffled = sample.take(np.random.default_rng(0).permutation(len(sample)))
    lines = _featurize_lines(shuffled["text"].combine_chunks())
    single_chain = lines.chains._replace(first=lines.chains.item == 0)
    return crf.fit(single_chain, shuffled["label"].to_numpy()[lines.text], 2)


def score_quality(docs: DataFrame, model: crf.ChainModel) -> DataFrame:
    """Add a quality `score` from 0 to 1 for `text`, and `bad_lines`, the zero-based indices of lines predicted bad.

    Existing columns with these names are replaced. Null, empty or blank text scores 0. Rows are scored independently,
    so duplicates are preserved and empty input produces empty output.
    """
    scored = pack_row(docs, _quality_score_column(model).alias("judged")).select(
        "row", "judged.*"
    )
    return unpack_row(scored, "score", "bad_lines")


def filter_by_quality(
    docs: DataFrame, model: crf.ChainModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose quality score is at least `threshold`."""
    return unpack_row(
        pack_row(docs, _quality_score_column(model).alias("judged")).filter(
            F.col("judged.score") >= threshold
        )
    )


def _quality_score_column(model: crf.ChainModel) -> Column:
    return apply_text_kernel(
        partial(_score_texts, model), "score double, bad_lines array<long>"
    )


def _score_texts(model: crf.ChainModel, texts: pa.Array) -> pa.Array:
    lines = _featurize_lines(texts)
    good_probs = model.marginals(lines.chains)[1]
    total_bytes, good_bytes = (
        np.bincount(lines.text, weights, len(texts))
        for weights in (lines.size, good_probs * lines.size)
    )
    is_bad = good_probs < 0.5
    return as_structs(
        score=np.minimum(good_bytes / np.maximum(total_bytes, 1), 1.0),
        bad_lines=as_lists(
            lines.number[is_bad],
            np.searchsorted(lines.text[is_bad], np.arange(len(texts) + 1)),
        ),
    )


def _featurize_lines(texts: pa.Array) -> _LineBatch:
    data, doc_offsets = as_bytes(texts)
    line_offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    word_starts, word_lengths = find_words(data)
    word_offsets = np.searchsorted(word_starts, line_offsets)
    nonblank_lines = np.flatnonzero(np.diff(word_offsets))
    word_offsets = np.append(word_offsets[nonblank_lines], len(word_starts))
    doc_idx = np.searchsorted(doc_offsets, line_offsets[nonblank_lines], "right") - 1
    line_lengths = np.diff(line_offsets)[nonblank_lines] - 1
    is_first_line = flag_run_starts(doc_idx)

    word_hashes = hash_words(data, word_starts, word_lengths)
    line_idx = row_indices(word_offsets)
    word_counts = np.diff(word_offsets)
    char_classes = _character_kinds(data)
    num_classes = len(_CHARACTER_KINDS) + 1
    class_counts = np.bincount(
        row_indices(line_offsets) * num_classes + char_classes,
        minlength=(len(line_offsets) - 1) * num_classes,
    )
    ratios = [
        *(class_counts.reshape(-1, num_classes)[nonblank_lines, 1:].T / line_lengths),
        *(
            np.bincount(line_idx, flag, len(nonblank_lines)) / word_counts
            for flag in _word_flags(
                word_hashes, word_lengths, line_idx, doc_idx[line_idx]
            )
        ),
    ]
    shape_features = [
        *(np.searchsorted(_SHARE_BINS, ratio) for ratio in ratios),
        np.log2(line_lengths).astype(int),
        np.minimum(line_lengths // word_counts, 16),
        char_classes[word_starts[word_offsets[:-1]]],
        char_classes[(word_starts + word_lengths - 1)[word_offsets[1:] - 1]],
    ]

    all_lines = np.arange(len(nonblank_lines))
    lines_with_prev = all_lines[~is_first_line]
    features = [
        (all_lines, is_first_line + 2 * np.roll(is_first_line, -1), 1.0),
        (
            line_idx,
            word_hashes % _WORD_WEIGHTS,
            _WORD_SCALE / np.sqrt(word_counts)[line_idx],
        ),
        *(
            (all_lines, np.zeros_like(all_lines), _SHARE_SCALE * np.sqrt(ratio))
            for ratio in ratios
        ),
    ]
    for feature in shape_features:
        features += [
            (all_lines, feature, 1.0),
            (lines_with_prev, feature[lines_with_prev - 1], 0.5),
            (lines_with_prev - 1, feature[lines_with_prev], 0.5),
        ]
    line_numbers = nonblank_lines - np.searchsorted(line_offsets, doc_offsets)[doc_idx]
    return _LineBatch(
        crf.Chains(crf.Features.of(features), all_lines, is_first_line),
        doc_idx,
        line_numbers,
        line_lengths,
    )


def _character_kinds(data: np.ndarray) -> np.ndarray:
    lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_KINDS, 1):
        lookup[list(characters.encode())] = class_id
    return lookup.take(data)


def _word_flags(
    words: np.ndarray, lengths: np.ndarray, line_idx: np.ndarray, doc_idx: np.ndarray
) -> list[np.ndarray]:
    """Flag words that are short, are long, match the previous word, repeat in their line, or end a repeated trigram."""
    prev_words = np.roll(words, 1) * ~flag_run_starts(line_idx)
    trigrams = (
        mix(mix(np.roll(prev_words, 1) * ~flag_run_starts(line_idx)) + prev_words)
        + words
    )
    return [
        lengths <= 3,
        lengths > 15,
        words == prev_words,
        _is_repeated(words, line_idx),
        _is_repeated(trigrams, doc_idx),
    ]


def _is_repeated(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once within their group."""
    _, inverse, counts = np.unique(
        hashes + group_ids.astype(np.uint64) * HASH_MULTIPLIER,
        return_inverse=True,
        return_counts=True,
    )
    return counts[inverse] > 1
