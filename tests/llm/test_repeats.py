"""Test blockwise suffix sorting against `sorted`, and substring deduplication against brute-force counting."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridflow.llm.repeats import remove_repeats
from gridflow.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    make_text,
    with_clashing_columns,
)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\0" * 70, b"a", b"ab" * 50, b"\xff", b"banana" * 30]),
        max_size=12,
    )
)
def test_sorts_suffixes_with_long_common_prefixes(fragments):
    text = b"".join(fragments)
    buckets = SuffixSorter(
        np.frombuffer(text, np.uint8), bucket_size=50
    ).sorted_buckets(np.arange(len(text)))
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def brute_force_remove_repeats(texts, length):
    """Yield each text's remaining bytes and removed spans after dropping repeats of at least `length` bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    for data in encoded:
        removal_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                removal_mask[i : i + length] = True
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        )
        yield np.frombuffer(data, np.uint8)[~removal_mask].tobytes(), tuple(
            (run[0], run[-1] + 1) for run in runs
        )


def assert_matches_brute_force(result, texts, length):
    actual = Counter(
        (row.text, row.kept, tuple(map(tuple, row.removed))) for row in result.collect()
    )
    assert actual == Counter(
        (text, *expected)
        for text, expected in zip(texts, brute_force_remove_repeats(texts, length))
    )


@pytest.mark.parametrize(
    ("length", "runs_per_anchor"), [(200, 1024), (200, 2), (20, 1)]
)
def test_handles_shared_passages_near_duplicates_and_periodic_text(
    awkward_spark, length, runs_per_anchor
):
    rng = random.Random(length)
    base_text = make_text(300, 0)
    texts = [
        "a" * (length + 1),
        "b" * length,
        "xyz" * 400,
        "é" * 700 + make_text(50, 1),
        base_text[:150],
        base_text[:150],
    ]
    for n in range(80):
        start = rng.randrange(600)
        passage = base_text[start : start + rng.randint(length // 2, 2 * length)]
        texts.append(
            f"{make_text(rng.randrange(40), 100 + n)}{passage}{make_text(rng.randrange(40), 200 + n)}"
        )
    texts += [
        f"{n}{'0123456789'[n % 3]}{'shared ' * 3}{make_text(30, 7)}{n * n}"
        for n in range(40)
    ]
    result = remove_repeats(
        documents(awkward_spark, enumerate(texts)), length, 5000, runs_per_anchor
    )
    assert_matches_brute_force(result, texts, length)


def test_respects_minimum_length_and_document_boundaries(spark):
    base_text = "".join(random.Random(0).choices("abcdefgh", k=700))
    texts = [
        f"<{base_text[:200]}>",
        f"[{base_text[:200]}]",
        f"<{base_text[201:400]}>",
        f"[{base_text[201:400]}]",
    ]
    texts += [base_text[400:550], base_text[550:], f"({base_text[400:]})"]
    actual = [
        row.kept
        for row in remove_repeats(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]
    assert actual == [b"<>", b"[]", *(text.encode() for text in texts[2:])]


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [*make_edge_case_rows(), (1, make_text(150_000, 903)[60_000:140_000])]
    docs = with_clashing_columns(documents(spark, rows))
    result = remove_repeats(docs)
    assert_columns_preserved(result, docs, "kept", "removed")
    assert_matches_brute_force(result, [text for _, text in rows], 200)


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
