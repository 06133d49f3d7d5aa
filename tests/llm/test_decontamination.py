"""Test spaced-seed decontamination against a brute-force comparison of all n-gram pairs."""

import random
from itertools import combinations

import pytest

from gridflow.llm import decontamination
from gridflow.llm.decontamination import (
    OverlapRule,
    decontaminate,
    find_overlaps,
    flag_contamination,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    make_text,
    with_invalid_utf8,
    with_clashing_columns,
    words,
)


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string").coalesce(1)


def overlap(doc_words, item_words):
    n, max_mismatches = (13, 3) if len(item_words) >= 13 else (len(item_words), 0)
    doc_ngrams, item_ngrams = (
        [tokens[i : i + n] for i in range(len(tokens) - n + 1)]
        for tokens in (doc_words, item_words)
    )
    return n >= 8 and any(
        sum(map(str.__ne__, a, b)) <= max_mismatches
        for a in doc_ngrams
        for b in item_ngrams
    )


@pytest.mark.parametrize(
    "filter_bits", [1 << 28, 64], ids=["sparse filter", "full filter"]
)
def test_overlaps_match_brute_force(awkward_spark, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    rng = random.Random(3)
    items = [words(size, size) for size in (5, 8, 12, 13, 20, 40)] + [["ha", "ho"] * 9]
    texts = []
    for n in range(300):
        item, noise_rate = rng.choice(items), rng.choice([0, 0.1, 0.3, 0.4])
        passage = [
            f"x{n}" if rng.random() < noise_rate else word
            for word in item[rng.choice([0, 0, 1, 6]) :]
        ]
        texts.append(
            words(rng.choice([0, 2, 30]), 100 + n)
            + passage
            + words(rng.choice([0, 2, 30]), 500 + n)
        )
    docs = documents(awkward_spark, enumerate(map(" ".join, texts)))
    flagged_df = flag_contamination(
        docs, benchmark(awkward_spark, enumerate(map(" ".join, items)))
    )
    expected = [
        [item_id for item_id, item in enumerate(items) if overlap(text, item)]
        for text in texts
    ]
    assert [row.item_ids for row in flagged_df.orderBy("doc_id").collect()] == expected
    assert 100 < sum(map(bool, expected)) < 250


def test_detects_overlap_with_three_substitutions_at_any_position(spark):
    item = words(13, 0)
    substitutions = [*combinations(range(13), 3), *combinations(range(13), 4)]
    texts = [
        " ".join("x" if i in positions else word for i, word in enumerate(item))
        for positions in substitutions
    ]
    clean_df = decontaminate(
        documents(spark, enumerate(texts)), benchmark(spark, [(1, " ".join(item))])
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        n for n, positions in enumerate(substitutions) if len(positions) == 4
    ]


def test_locates_overlap_ignoring_case_punctuation_and_invalid_utf8(spark):
    docs = documents(
        spark,
        [
            (
                7,
                f"{make_text(100_000, 1)}\n{', '.join(words(20, 2)).upper()}! {make_text(30, 3)}",
            )
        ],
    )
    overlaps_df = find_overlaps(
        with_invalid_utf8(docs), benchmark(spark, [(4, make_text(20, 2))])
    )
    assert [row[2:] for row in overlaps_df.collect()] == [(7, 4, 100_000, 100_019, 20)]


def test_finds_all_items_when_document_contains_entire_benchmark(spark):
    items = [(n, make_text(13 + n % 5, n)) for n in range(3000)] + [
        (3000, make_text(1000, 3000))
    ]
    overlaps_df = find_overlaps(
        documents(spark, [(1, " ".join(text for _, text in items))]),
        benchmark(spark, items),
    )
    match_lengths = [
        (row.item_id, row.matched_words)
        for row in overlaps_df.orderBy("first_word").collect()
    ]
    assert match_lengths == [(n, len(text.split())) for n, text in items]


def test_handles_edge_case_rows_and_clashing_columns(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    items = [
        (1, make_text(20, 905)),
        (1, make_text(20, 905)),
        (2, make_text(20, 905)),
        (None, make_text(20, 904)),
        (3, None),
        (4, ""),
    ]
    flagged_df = flag_contamination(
        docs, with_clashing_columns(benchmark(spark, items))
    )
    assert_columns_preserved(
        flagged_df, docs, "contaminated", "item_ids", "matched_words"
    )
    assert flagged_df.count() == len(make_edge_case_rows())
    contaminated_df = (
        flagged_df.filter("contaminated")
        .select("doc_id", "item_ids", "matched_words")
        .orderBy("doc_id")
    )
    assert list(map(tuple, contaminated_df.collect())) == [
        (None, [], 20),
        (905, [1, 2], 20),
        (905, [1, 2], 20),
    ]


def test_handles_empty_tables(spark):
    assert (
        decontaminate(
            documents(spark, [(1, make_text(20, 1))]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert flag_contamination(
        documents(spark, []), benchmark(spark, [(1, make_text(20, 1))])
    ).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask avoids"):
        OverlapRule(masks=("11111",))
