"""Identify the language of each word with a conditional random field (CRF), then aggregate to a language per text.

A word's features are its affixes, its n-grams and the languages whose lexicons contain it. Learned transitions resolve
ambiguous words from their neighbours while still allowing a run of foreign words to switch language.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.llm import crf
from gridflow.llm.rows import pack_row, unpack_row
from gridflow.llm.samples import collect_texts, sample_per_label
from gridflow.llm.texts import (
    BATCH_BYTES,
    as_bytes,
    as_lists,
    as_structs,
    lengths_to_bounds,
    flag_run_starts,
    hash_words,
    mix,
    row_indices,
    apply_text_kernel,
    valid_text,
    sliding_windows,
)

UNDETERMINED = "und"

_AFFIX_BYTES = (1, 2, 3, 4)
_NGRAM_BYTES = (2, 3)

# Minimum document frequency in a language's sample for a word to be included in its lexicon.
_LEXICON_TEXTS = 3

# Mean length, in words, of the runs that are shuffled to synthesise code-switched training text.
_RUN_WORDS = 20


class _Lexicon(NamedTuple):
    """Sorted word hashes, each with a code for the set of languages that contain the word; unknown words map to 0."""

    words: np.ndarray
    codes: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        idx = np.searchsorted(self.words, hashes)
        return np.append(self.codes, np.uint64(0))[idx] * (
            np.append(self.words, np.uint64(0))[idx] == hashes
        )


class LanguageModel(NamedTuple):
    """A trained language identification model. `languages` is in CRF label order."""

    languages: list[str]
    lexicon: _Lexicon
    field: crf.ChainModel


class _TokenizedTexts(NamedTuple):
    """Raw tokens, each with its `text` index and its `item` index into the vocabulary stored in `data` and `bounds`."""

    written: pa.DictionaryArray
    text: np.ndarray
    item: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_words(self.data, self.bounds[:-1], np.diff(self.bounds))


def train_language_model(
    docs: DataFrame, sample_rows: int = 1000, sample_bytes: int = 1_600_000
) -> LanguageModel:
    """Train on full texts with a non-null `lang`: at most `sample_rows` per language and `sample_bytes` in total.

    Each text has a single language, so texts are split into short runs of words and shuffled together to learn the
    transitions. If there are no labelled words, the only language is `und`.
    """
    labelled = docs.select("doc_id", F.col("lang").alias("label"), "text")
    sample = collect_texts(sample_per_label(labelled, sample_rows), sample_bytes)
    words = _tokenize(sample["text"].combine_chunks())
    label_names, text_labels = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )
    observed_labels, labels = np.unique(text_labels[words.text], return_inverse=True)
    lexicon = _build_lexicon(words, text_labels)

    rng = np.random.default_rng(0)
    run_ids = np.cumsum(
        flag_run_starts(words.text) | (rng.random(len(labels)) < 1 / _RUN_WORDS)
    )
    order = np.argsort(rng.random(len(run_ids) + 1)[run_ids], kind="stable")
    chains = crf.Chains(
        _extract_features(words, lexicon), words.item[order], np.arange(len(order)) == 0
    )
    languages = label_names[observed_labels].tolist() or [UNDETERMINED]
    return LanguageModel(
        languages, lexicon, crf.fit(chains, labels[order], len(languages))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `n_switches` for the full `text`, replacing existing columns with these names.

    The prediction is the language with the highest expected fraction of words, with ties going to the first, and the
    score is that fraction. `n_switches` counts language changes between adjacent words. Null or letterless texts get
    `und` and 0. Rows are processed independently, so duplicates are preserved and empty input stays empty.
    """
    prediction = _apply_model(
        _label_texts, model, "lang_pred string, score double, n_switches long"
    )
    labelled = pack_row(docs, prediction.alias("found")).select("row", "found.*")
    return unpack_row(labelled, "lang_pred", "score", "n_switches")


def label_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id, position, word, lang, probability` per word with a letter; `position` numbers those from 0."""
    predictions = _apply_model(
        _label_words,
        model,
        "array<struct<word string, lang string, probability double>>",
    )
    words = docs.select("doc_id", predictions.alias("words"))
    return words.select(
        "doc_id", F.posexplode("words").alias("position", "one")
    ).select("doc_id", "position", "one.*")


def _apply_model(
    kernel: Callable[[LanguageModel, pa.Array], pa.Array],
    model: LanguageModel,
    return_type: str,
) -> Column:
    """Apply `kernel` to the text. Intermediate arrays have a row per language, so more languages mean smaller batches."""
    return apply_text_kernel(
        partial(kernel, model),
        return_type,
        valid_text(),
        4 * BATCH_BYTES // max(len(model.languages), 4),
    )


def _tokenize(texts: pa.Array) -> _TokenizedTexts:
    """Split on whitespace. Only distinct words are then lowercased and stripped to their letters and marks."""
    token_lists = pc.utf8_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten().dictionary_encode()
    has_letter = pc.match_substring_regex(tokens.dictionary, r"\pL")
    vocab = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary.filter(has_letter)), r"[^\pL\pM]+", ""
    )
    has_letter = has_letter.to_numpy(zero_copy_only=False)
    token_ids = tokens.indices.to_numpy()
    mask = has_letter[token_ids]
    text_idx = row_indices(lengths_to_bounds(token_lists.value_lengths().to_numpy()))
    return _TokenizedTexts(
        tokens.filter(mask),
        text_idx[mask],
        (np.cumsum(has_letter) - 1)[token_ids[mask]],
        *as_bytes(vocab),
    )


def _build_lexicon(words: _TokenizedTexts, text_labels: np.ndarray) -> _Lexicon:
    hashes, text_idx = np.unique(
        [words.hashes()[words.item], words.text.astype(np.uint64)], axis=1
    )
    pairs, doc_freq = np.unique(
        [hashes, text_labels[text_idx].astype(np.uint64)], axis=1, return_counts=True
    )
    hashes, language_ids = pairs[:, doc_freq >= _LEXICON_TEXTS]
    group_starts = np.flatnonzero(flag_run_starts(hashes))
    return _Lexicon(
        hashes[group_starts],
        np.add.reduceat(mix(language_ids + np.uint64(1)), group_starts),
    )


def _extract_features(words: _TokenizedTexts, lexicon: _Lexicon) -> crf.Features:
    """Extract lexicon features and UTF-8 byte affixes and n-grams. N-grams of longer words are downweighted."""
    starts = words.bounds[:-1]
    ends = words.bounds[1:] - 1
    byte_windows = sliding_windows(words.data, "<u4")
    word_idx = row_indices(words.bounds)
    bytes_left = ends[word_idx] - np.arange(len(word_idx))
    weights = (ends - starts) ** -0.5

    def read_bytes(offsets: np.ndarray, size: int) -> np.ndarray:
        return byte_windows[offsets] & np.uint32((1 << 8 * size) - 1)

    feature_groups = [(np.arange(len(starts)), lexicon.look_up(words.hashes()), 1.0)]
    for size in _AFFIX_BYTES:
        idx = np.flatnonzero(ends - starts >= size)
        feature_groups += [
            (idx, read_bytes(starts[idx], size), 1.0),
            (idx, read_bytes(ends[idx] - size, size), 1.0),
        ]
    for size in _NGRAM_BYTES:
        offsets = np.flatnonzero(bytes_left >= size)
        feature_groups.append(
            (word_idx[offsets], read_bytes(offsets, size), weights[word_idx[offsets]])
        )
    return crf.Features.of(feature_groups)


def _marginals(model: LanguageModel, words: _TokenizedTexts) -> np.ndarray:
    return model.field.marginals(
        crf.Chains(
            _extract_features(words, model.lexicon),
            words.item,
            flag_run_starts(words.text),
        )
    )


def _label_texts(model: LanguageModel, texts: pa.Array) -> pa.Array:
    words = _tokenize(texts)
    marginals = _marginals(model, words)
    expected_counts = np.array(
        [np.bincount(words.text, probs, len(texts)) for probs in marginals]
    )
    num_words = np.bincount(words.text, minlength=len(texts))
    is_switch = flag_run_starts(marginals.argmax(axis=0)) & ~flag_run_starts(words.text)
    return as_structs(
        lang_pred=pa.array([UNDETERMINED, *model.languages]).take(
            (expected_counts.argmax(axis=0) + 1) * (num_words > 0)
        ),
        score=np.minimum(expected_counts.max(axis=0) / np.maximum(num_words, 1), 1.0),
        n_switches=np.bincount(words.text[is_switch], minlength=len(texts)),
    )


def _label_words(model: LanguageModel, texts: pa.Array) -> pa.Array:
    words = _tokenize(texts)
    marginals = _marginals(model, words)
    labelled = as_structs(
        word=words.written.dictionary_decode(),
        lang=pa.array(model.languages).take(marginals.argmax(axis=0)),
        probability=marginals.max(axis=0),
    )
    return as_lists(labelled, np.searchsorted(words.text, np.arange(len(texts) + 1)))
