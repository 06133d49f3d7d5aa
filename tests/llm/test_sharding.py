"""Tests for histogram sort and sharding, using a plain sort as the reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridflow.llm.sharding import histogram_sort, shard_documents, write_shards
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    make_text,
    with_clashing_columns,
)
from tests.plans import get_plan_operators


def assert_contiguous_slots(rows):
    for shard, size in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(size)
        )


@pytest.mark.parametrize(
    "task_bytes", [1 << 30, 9_000], ids=["few ranges", "many ranges per shard"]
)
def test_shards_are_sorted_and_balanced_with_skewed_key(spark, task_bytes):
    rng = random.Random(0)
    keys = [
        7 if n % 3 == 0 else rng.choice([-1, 1]) * rng.getrandbits(rng.randint(1, 63))
        for n in range(6000)
    ]
    input_rows = [(key, n, rng.randint(1, 60)) for n, key in enumerate(keys)]
    df = spark.createDataFrame(input_rows, "k long, n long, b int")
    rows = histogram_sort(
        df, F.col("k"), F.col("n"), F.col("b"), 7, 0.002, task_bytes
    ).collect()

    assert [(row.k, row.n) for row in sorted(rows, key=lambda row: row[3:])] == sorted(
        zip(keys, range(6000))
    )
    assert_contiguous_slots(rows)
    mean_bytes = sum(row.b for row in rows) / 7
    for shard in range(7):
        assert sum(row.b for row in rows if row.shard <= shard) == pytest.approx(
            (shard + 1) * mean_bytes, abs=0.002 * mean_bytes
        )


def test_shards_are_balanced_with_many_duplicate_rows(spark):
    rows = shard_documents(
        documents(spark, [(n % 3 and n, "same size") for n in range(1200)]), 6
    ).collect()
    assert list(Counter(row.shard for row in rows).values()) == [200] * 6
    assert_contiguous_slots(rows)


def test_sharding_uses_single_shuffle(spark):
    sharded_df = shard_documents(
        documents(spark, [(n, make_text(5, n)) for n in range(50)]), 4
    )
    assert get_plan_operators(sharded_df).count("Exchange") == 1


def test_sharding_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    sharded_df = shard_documents(docs_df, 24)
    assert_columns_preserved(sharded_df, docs_df, "shard", "slot")
    rows = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_rows()
    )
    assert {row.shard for row in rows} <= set(range(24))
    assert_contiguous_slots(rows)


def test_sharding_accepts_empty_input_and_rejects_zero_shards(spark):
    assert shard_documents(documents(spark, []), 3).isEmpty()
    with pytest.raises(ValueError, match="at least one shard"):
        shard_documents(documents(spark, []), 0)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        shard_documents(documents(spark, [(n, make_text(5, n)) for n in range(90)]), 3),
        f"{tmp_path}/out",
    )
    assert sorted(folder.name for folder in tmp_path.glob("out/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    slots = [
        row.slot
        for row in spark.read.parquet(
            str(next(tmp_path.glob("out/shard=1/*.parquet")))
        ).collect()
    ]
    assert slots == list(range(slots[0], slots[-1] + 1))
