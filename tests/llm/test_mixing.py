"""Test temperature-based source mixing against its mathematical definition."""

import math
import re
from collections import Counter

import pytest

from gridflow.llm.mixing import mix_sources, sample_sources
from tests.llm.corpus import (
    assert_columns_preserved,
    make_edge_case_rows,
    make_text,
    with_clashing_columns,
)
from tests.plans import get_plan_operators

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["big"] * 700 + ["middle"] * 200 + ["small"] * 40 + [None] * 60
ROWS = [(n, make_text(1 + n % 20, n), source) for n, source in enumerate(SOURCES)]
TOKENS_PER_SOURCE = Counter(source for _, text, source in ROWS for _ in text.split())


def get_source_weights(rows):
    return {row.source: row.weight for row in rows}


def test_weights_reach_target_entropy_and_match_sampled_tokens(spark):
    mixed_df = mix_sources(
        spark.createDataFrame(ROWS, SCHEMA), entropy=0.9, max_epochs=10
    )
    rows = mixed_df.collect()
    weights = get_source_weights(rows)
    assert sum(weights.values()) == pytest.approx(1)
    assert -sum(
        weight * math.log(weight) for weight in weights.values()
    ) == pytest.approx(0.9 * math.log(4))
    for source, weight in weights.items():
        assert weight / weights["big"] == pytest.approx(
            (TOKENS_PER_SOURCE[source] / TOKENS_PER_SOURCE["big"]) ** rows[0].exponent
        )

    doc_counts = Counter(row.doc_id for row in rows)
    for source, weight in weights.items():
        sampled_tokens = sum(row.n_tokens for row in rows if row.source == source)
        assert sampled_tokens == pytest.approx(
            weight * TOKENS_PER_SOURCE.total(), abs=10
        )
        repeat_counts = [
            doc_counts[doc_id] for doc_id, _, doc_source in ROWS if doc_source == source
        ]
        assert max(repeat_counts) - min(repeat_counts) <= 1

    small_source_rows = sorted(
        (row for row in rows if row.source == "small"), key=lambda row: row.progress
    )
    first_epoch, second_epoch = (
        [row.doc_id for row in small_source_rows if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    assert not [
        operator
        for operator in get_plan_operators(mixed_df)
        if re.search("Python|Arrow|Pandas", operator)
    ]


def test_max_epochs_takes_precedence_over_target_entropy(awkward_spark):
    rows = mix_sources(
        awkward_spark.createDataFrame(ROWS, SCHEMA), entropy=1, max_epochs=2
    ).collect()
    assert get_source_weights(rows)[
        "small"
    ] * TOKENS_PER_SOURCE.total() == pytest.approx(2 * TOKENS_PER_SOURCE["small"])
    assert max(Counter(row.doc_id for row in rows).values()) == 2


def test_sample_has_no_duplicates_and_is_independent_of_partitioning(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    sample = [tuple(row) for row in sample_sources(docs, 0.7).collect()]
    assert len(set(sample)) == len(sample) and set(sample) < set(ROWS)
    assert sum(len(text.split()) for _, text, _ in sample) == pytest.approx(
        0.7 * TOKENS_PER_SOURCE.total(), abs=40
    )
    assert set(sample) == {
        tuple(row) for row in sample_sources(docs.repartition(3), 0.7).collect()
    }


def test_handles_edge_case_rows_and_clashing_columns(awkward_spark):
    docs = with_clashing_columns(
        awkward_spark.createDataFrame(
            [(*row, "only") for row in make_edge_case_rows()], SCHEMA
        )
    )
    mixed_df = mix_sources(docs)
    assert_columns_preserved(
        mixed_df, docs, "n_tokens", "exponent", "weight", "epoch", "progress"
    )
    non_blank_rows = [
        (doc_id, text)
        for doc_id, text in make_edge_case_rows()
        if text and text.split()
    ]
    assert Counter((row.doc_id, row.text) for row in mixed_df.collect()) == Counter(
        non_blank_rows
    )


def test_handles_empty_input_and_rejects_budget_above_max_epochs(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="within max_epochs"):
        mix_sources(spark.createDataFrame([], SCHEMA), budget=3, max_epochs=2)
