"""Tests for column operators, filters, joins and computations that split large groups into blocks."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from gridflow.operators import columns, filters, ordered
from gridflow.operators.dedupe import first_per_hour
from gridflow.operators.itemsets import frequent_itemsets
from gridflow.operators.joins import find_hot_keys, lookup
from gridflow.operators.regression import fit_linear
from tests.builders import make_reading, make_typed_readings
from tests.compare import assert_same_rows, collect_rows


def test_require_columns_is_case_sensitive(spark):
    with pytest.raises(ValueError, match="Datetime"):
        columns.require_columns(
            spark.createDataFrame([], "datetime string"), ["Datetime"]
        )


def test_column_operators_handle_special_characters_and_swapped_names(spark):
    df = spark.createDataFrame([(1, 2)], "`site.name` int, `a``b` int")
    swapped = columns.rename_columns(df, {"site.name": "a`b", "a`b": "site.name"})
    derived = columns.derive_columns(
        swapped, ["site.name"], lambda value: value * 10, "ten "
    )
    assert collect_rows(columns.select_columns(derived, ["ten site.name", "a`b"])) == [
        (20, 1)
    ]


def test_union_aligns_by_name_and_keeps_duplicates(spark):
    dfs = [
        spark.createDataFrame([(1, 2), (1, 2)], "a int, b int"),
        spark.createDataFrame([(3, 4)], "c int, a int"),
    ]
    assert_same_rows(
        collect_rows(columns.union_by_name(dfs)),
        [(1, 2, None), (1, 2, None), (4, None, 3)],
    )


def test_filter_positive_excludes_nan(spark):
    df = spark.createDataFrame(
        [(0.25,), (0.0,), (-1.0,), (None,), (float("nan"),)], "c2 double"
    )
    assert collect_rows(filters.filter_positive(df, "c2")) == [(0.25,)]


def test_filter_allow_list_accepts_list_or_dataframe(spark):
    df = spark.createDataFrame(
        [("a", 1), ("b", 2), ("c", None)], "name string, cell long"
    )
    for allowed in ([1, 1, 9], spark.createDataFrame([(1,), (1,), (9,)], "id long")):
        assert collect_rows(filters.filter_allow_list(df, "cell", allowed)) == [
            ("a", 1)
        ]
    assert filters.filter_allow_list(df, "cell", []).isEmpty()


def test_first_per_hour_uses_arrival_order_and_groups_null_timestamps(spark):
    timestamps = [
        "2022-07-01 09:55",
        "2022-07-01 09:00",
        "2022-07-02 09:00",
        "bad",
        None,
    ]
    deduped_once = first_per_hour(
        make_typed_readings(spark, [make_reading(1, ts, 5) for ts in timestamps]),
        ["grid_id"],
        "clock_time",
        "record_id",
    )
    deduped_twice = first_per_hour(deduped_once, ["grid_id"], "clock_time", "record_id")
    for result in (deduped_once, deduped_twice):
        assert sorted(row.record_id for row in result.collect()) == [1, 3, 4]


def test_only_hot_keys_are_replicated_in_proportion_to_frequency(spark):
    facts = spark.createDataFrame(
        [(key,) for key in [0] * 400 + [1] * 150 + list(range(2, 252))], "key int"
    )
    assert sorted(collect_rows(find_hot_keys(facts, ["key"]))) == [(0, 4), (1, 2)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(awkward_spark, how):
    rows = [([1, 1, 2, 3, None][record_id % 5], record_id) for record_id in range(200)]
    facts = awkward_spark.createDataFrame(rows, "key int, record_id long")
    dimension = awkward_spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, label string"
    )
    assert_same_rows(
        collect_rows(lookup(facts, dimension, "key", how)),
        collect_rows(facts.join(dimension, "key", how)),
    )


def test_running_aggregates_carry_across_blocks(spark):
    rng = random.Random(2)
    rows = [
        (key, position, rng.randint(-50, 50))
        for key in "ab"
        for position in rng.sample(range(-200, 200), 60)
    ]
    df = spark.createDataFrame(rows, "key string, position int, value int")
    block = F.when(F.col("key") == "a", F.shiftright("position", 4))
    df = ordered.max_before(df, ["key"], "position", block, "value", "highest")
    df = ordered.sum_before(df, ["key"], "position", block, "value", "total")
    preceding_values = {
        row: [
            value
            for key, position, value in rows
            if key == row[0] and position < row[1]
        ]
        for row in rows
    }
    assert_same_rows(
        collect_rows(df),
        [
            (*row, max(values, default=None), sum(values))
            for row, values in preceding_values.items()
        ],
    )


def test_percentiles_stay_exact_when_blocks_are_subdivided(spark):
    rng = random.Random(3)
    groups = {
        "close": [1 + rng.random() * 1e-9 for _ in range(300)],
        "ties": [2.0] * 99 + [1e300],
        "single": [0.25],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "key string, v double")
    expected = [
        (
            key,
            len(values),
            percent,
            sorted(values)[-(-len(values) * percent // 100) - 1],
        )
        for key, values in groups.items()
        for percent in (1, 50, 99, 100)
    ]
    assert sorted(
        collect_rows(
            ordered.exact_percentiles(df, ["key"], "v", [1, 50, 99, 100], blocks=32)
        )
    ) == sorted(expected)


@pytest.mark.parametrize("task_rows", [1_000, 6])
def test_frequent_itemsets_match_brute_force_counts(spark, task_rows):
    rng = random.Random(4)
    baskets = [
        (rng.sample("abcdefg", rng.randint(1, 5)), rng.randint(1, 4)) for _ in range(80)
    ] + [(["rare", "a"], 1)]
    total = sum(weight for _, weight in baskets)
    subsets = (
        set(subset)
        for size in range(1, 9)
        for subset in itertools.combinations([*"abcdefg", "rare"], size)
    )
    counts = [
        (
            sorted(subset),
            sum(weight for items, weight in baskets if subset <= set(items)),
        )
        for subset in subsets
    ]
    result = frequent_itemsets(
        spark.createDataFrame(baskets, "items array<string>, weight long"), 5, task_rows
    )
    assert_same_rows(
        collect_rows(result.withColumn("items", F.sort_array("items"))),
        [
            (items, count, count / total)
            for items, count in counts
            if count * 20 >= total
        ],
    )


def test_fit_linear_handles_constant_and_all_null_features(spark):
    rows = [(x, 0.1, None, 3.0 + 2 * x) for x in range(7)]
    df = spark.createDataFrame(rows, "x int, flat double, gone double, y double")
    model = fit_linear(df, "y", ["x", "flat", "gone"])
    assert model.slopes == pytest.approx({"x": 2, "flat": 0, "gone": 0}, abs=1e-6)
    assert df.agg(F.max(F.abs(model.predict() - F.col("y")))).first()[0] < 1e-6
    assert fit_linear(df.limit(0), "y", ["x"]) is None
