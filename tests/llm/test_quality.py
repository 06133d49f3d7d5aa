"""Test the quality classifier on held-out documents. Both the high- and low-quality texts are synthetic."""

import pytest

from gridflow.llm.quality import (
    THRESHOLD,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    make_text,
    with_clashing_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, quality int"
SHARED_LINE = "Page one."


def good(seed):
    return "\n".join(
        [
            *(
                f"{make_text(10 + seed % 30, 10 * seed + n).capitalize()}."
                for n in range(3)
            ),
            SHARED_LINE,
        ]
    )


def bad(seed):
    corrupt_word = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word}$#%",
        lambda word: " ".join([word] * 9),
    ][seed % 3]
    return "\n".join(
        [
            *(
                " ".join(map(corrupt_word, words(10 + seed % 30, 10 * seed + n)))
                for n in range(3)
            ),
            SHARED_LINE,
        ]
    )


def corpus(doc_ids):
    return [(n, good(n) if n % 2 else bad(n)) for n in doc_ids]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, n % 2) for n in range(200)] + [
        (1, 1),
        (2, 1),
        (3, None),
        (None, 0),
        (900, 1),
        (9999, 0),
    ]
    docs = with_clashing_columns(
        documents(spark, [*corpus(range(200)), *make_edge_case_rows()])
    )
    return train_quality_model(
        docs, with_clashing_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    )


def test_filters_held_out_documents_by_quality(spark, model):
    filtered_df = filter_by_quality(documents(spark, corpus(range(300, 400))), model)
    assert sorted(map(tuple, filtered_df.collect())) == corpus(range(301, 400, 2))


def test_weights_lines_by_length_and_labels_ambiguous_lines_from_context(spark, model):
    docs = documents(
        spark, [(1, f"{good(29)}\n\n{bad(301)}"), (2, good(301)), (3, bad(302))]
    )
    mixed_doc, good_doc, bad_doc = (
        score_quality(docs, model).orderBy("doc_id").collect()
    )
    assert (good_doc.bad_lines, bad_doc.bad_lines) == ([], [0, 1, 2, 3])
    assert {5, 6, 7} <= set(mixed_doc.bad_lines) <= {2, 3, 5, 6, 7, 8}
    lines = mixed_doc.text.split("\n")
    good_fraction = sum(
        len(line) for n, line in enumerate(lines) if n not in mixed_doc.bad_lines
    ) / sum(map(len, lines))
    assert mixed_doc.score == pytest.approx(good_fraction, abs=0.1)


def test_handles_edge_case_rows_and_clashing_columns(spark, model):
    text_with_bad_suffix = "\n".join(
        [good(301)] * 300 + [bad(seed) for seed in range(300, 1300)]
    )
    docs = with_clashing_columns(
        documents(spark, [*make_edge_case_rows(), (1, text_with_bad_suffix)])
    )
    result = score_quality(docs, model)
    assert_columns_preserved(result, docs, "score", "bad_lines")
    rows = result.collect()
    assert len(rows) == docs.count() and rows[-1].score < THRESHOLD
    assert all(0 <= row.score <= (1 if (row.text or "").strip() else 0) for row in rows)
    assert filter_by_quality(docs, model).columns == docs.columns


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        score_quality(documents(spark, [(1, "Some text.")]), empty_model).first().score
        == 0.5
    )
    assert score_quality(documents(spark, [(1, None)]), model).first()[2:] == (0, [])
    assert score_quality(documents(spark, []), model).isEmpty()
