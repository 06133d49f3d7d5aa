"""Test language identification on held-out text in three synthetic languages."""

import random

import pytest

from gridflow.llm.language import identify_languages, label_words, train_language_model
from gridflow.llm.samples import collect_texts, sample_per_label
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    with_invalid_utf8,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu"],
    "sch": ["sch", "ung", "ö", "ein"],
    "жи": ["жи", "да", "но", "вы"],
}


def make_sentence(language, count, seed):
    """Generate a sentence in `language` where every fifth word is `no`, which all the languages share."""
    rng = random.Random(seed)
    language_words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    )
    return " ".join(
        "no" if i % 5 == 2 else word for i, word in enumerate(language_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, make_sentence(language, 40, n), language)
        for n, language in enumerate([*SYLLABLES] * 30)
    ]
    return spark.createDataFrame(
        [*rows, (None, None, "ka"), (200, "kari", None), (201, "123", "digits")], SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(with_clashing_columns(labelled))


def test_identifies_language_of_held_out_texts(spark, model):
    languages = [*SYLLABLES] * 20
    docs = documents(
        spark,
        [
            (n, make_sentence(language, 2 + n, 1000 + n).title())
            for n, language in enumerate(languages)
        ],
    )
    predictions = identify_languages(docs, model).orderBy("doc_id").collect()
    assert model.languages == sorted(SYLLABLES)
    assert [(row.lang_pred, row.n_switches) for row in predictions] == [
        (language, 0) for language in languages
    ]
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_detects_code_switching_and_labels_shared_words_from_context(spark, model):
    docs = documents(
        spark,
        [
            (
                1,
                f"{make_sentence('ka', 15, 1)} 42 {make_sentence('sch', 5, 2)}!\n{make_sentence('жи', 5, 3)}",
            )
        ],
    )
    word_labels = label_words(docs, model).orderBy("position").collect()
    assert [row.lang for row in word_labels] == ["ka"] * 15 + ["sch"] * 5 + ["жи"] * 5
    assert {row.lang for row in word_labels if row.word == "no"} == set(SYLLABLES)
    assert identify_languages(docs, model).first()[2:] == (
        "ka",
        pytest.approx(0.6, abs=0.02),
        2,
    )


def test_handles_edge_case_rows_and_clashing_columns(spark, model):
    long_mixed_text = (
        f"{make_sentence('ka', 60_000, 1)} {make_sentence('sch', 70_000, 2)}"
    )
    docs = with_clashing_columns(
        documents(
            spark, [*make_edge_case_rows(), (1, "12 + 3 = 15"), (2, long_mixed_text)]
        )
    )
    result = identify_languages(docs, model)
    assert_columns_preserved(result, docs, "lang_pred", "score", "n_switches")
    rows = result.collect()
    assert len(rows) == docs.count() and rows[-1].lang_pred == "sch"
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in SYLLABLES
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )


def test_ignores_invalid_utf8(spark, model):
    docs = with_invalid_utf8(documents(spark, [(1, make_sentence("sch", 9, 1))]))
    assert identify_languages(docs, model).select("lang_pred").first() == ("sch",)


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(spark.createDataFrame([], SCHEMA))
    assert (
        identify_languages(documents(spark, [(1, "kari")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), model).isEmpty()
    assert identify_languages(documents(spark, [(1, None)]), model).first()[2:] == (
        "und",
        0,
        0,
    )
    assert label_words(documents(spark, [(1, None)]), model).isEmpty()


def test_training_sample_respects_limits_without_truncating_texts(labelled):
    sampled_df = sample_per_label(labelled.withColumnRenamed("lang", "label"), 10)
    assert (
        max(count for _, count in sampled_df.groupBy("label").count().collect()) == 10
    )
    sample = collect_texts(sampled_df, 4000).to_pylist()
    assert {row["text"] for row in sample} <= {row.text for row in labelled.collect()}
    for language in SYLLABLES:
        assert (
            0
            < sum(
                len(row["text"].encode()) for row in sample if row["label"] == language
            )
            <= 1000
        )
