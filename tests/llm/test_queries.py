"""Integration tests for the queries and the corpus pipeline on realistic datasets."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridflow.llm import expected, queries
from gridflow.llm.queries import read_table
from gridflow.operators.columns import union_by_name
from gridflow.session import materialize_as_table
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archive_round_trip, expected.ARCHIVED_RECORDS),
        (queries.repeated_strings, expected.REPEATED_STRINGS),
        (queries.near_duplicate_groups, expected.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["archives", "repeats", "near duplicates"],
)
def test_exact_queries_match_reference_sql(spark, tiny_folder, query, statement):
    assert_matches_sql(query(spark, tiny_folder), statement, tiny_folder)


def test_shards_contain_all_documents_and_are_balanced_by_size(spark, small_folder):
    rows = queries.balanced_shards(spark, small_folder).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, small_folder, "documents").collect()
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (n, len(text) + 8, zlib.crc32(text)) for n, text in texts.items()
    )
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(24)
    ]
    assert shard_sizes == pytest.approx(
        [sum(shard_sizes) / 24] * 24, abs=max(row.size for row in rows)
    )


def test_temperature_mix_preserves_total_token_count(spark, small_folder):
    n_tokens = sum(
        len(row.text.split())
        for row in read_table(spark, small_folder, "documents").collect()
    )
    assert queries.temperature_mix(spark, small_folder).agg(F.sum("n_tokens")).first()[
        0
    ] == pytest.approx(n_tokens, 0.02)


def test_main_text_has_no_markup_or_footer(spark, small_folder):
    texts = [row.text for row in queries.main_text(spark, small_folder).collect()]
    assert len(texts) == read_table(spark, small_folder, "pages").count()
    assert all(
        text and not any(marker in text for marker in ("<", "&amp;", "©", "track("))
        for text in texts
    )


def test_language_accuracy_on_held_out_documents(spark, small_folder):
    predictions_df = queries.document_languages(spark, small_folder).join(
        read_table(spark, small_folder, "documents"), "doc_id"
    )
    held_out = predictions_df.filter("held_out").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in held_out)
    assert (
        sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out) > 0
    )


def test_quality_recall_per_class_on_held_out_documents(spark, small_folder):
    predictions_df = queries.document_quality(spark, small_folder).join(
        read_table(spark, small_folder, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.predicted)
        for row in predictions_df.filter("held_out").collect()
    )
    assert (
        confusion_matrix[1, 1] > 50 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 5 * confusion_matrix[0, 1]
    )


def test_flags_documents_containing_benchmark_items(spark, small_folder):
    items = [row.text for row in read_table(spark, small_folder, "benchmark").collect()]
    docs = read_table(spark, small_folder, "documents").collect()
    exact_match_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_overlaps(spark, small_folder)
        .filter("contaminated")
        .collect()
    }
    assert set() < exact_match_ids <= flagged_ids and len(flagged_ids) < 0.05 * len(
        docs
    )


def test_returns_five_neighbours_per_query_embedding(spark, small_folder):
    query_rows = (
        read_table(spark, small_folder, "embeddings")
        .filter("vec_id % 50 = 0")
        .collect()
    )
    neighbour_counts = Counter(
        row.query_id
        for row in queries.nearest_embeddings(spark, small_folder).collect()
    )
    assert neighbour_counts == {row.vec_id: 5 for row in query_rows}


def test_each_pipeline_filter_stage_removes_rows(spark, small_folder):
    docs = read_table(spark, small_folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize_as_table(stage(spark, docs, small_folder))
        assert (
            filtered_df.dtypes == docs.dtypes
            and 0.75 * docs.count() < filtered_df.count() < docs.count()
        )
        assert filtered_df.exceptAll(docs).isEmpty()
        docs = filtered_df


def test_pipeline_handles_edge_case_rows_and_clashing_columns(
    spark, tiny_folder, tmp_path
):
    base_df = read_table(spark, tiny_folder, "documents")
    duplicate_or_null_id_df = base_df.withColumn(
        "doc_id", F.when(F.col("doc_id") % 2 == 0, F.col("doc_id"))
    ).drop("source")
    docs = with_clashing_columns(
        union_by_name(
            [base_df, duplicate_or_null_id_df, documents(spark, make_edge_case_rows())]
        )
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        with_clashing_columns(read_table(spark, tiny_folder, name)).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    sharded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_columns_preserved(sharded_df, docs, "shard", "slot")
    rows = sharded_df.collect()
    assert (
        len({row.text for row in rows})
        == len({(row.shard, row.slot) for row in rows})
        == len(rows)
        > 100
    )
    assert all(row.text.strip() for row in rows)


def test_pipeline_handles_empty_tables(spark, tiny_folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, tiny_folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
