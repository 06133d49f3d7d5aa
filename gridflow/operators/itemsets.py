"""Frequent itemset mining over weighted baskets.

Uses pattern growth by projection, as in parallel FP-growth (Li et al., 2008), with two differences from MLlib.
First, identical baskets are aggregated into one weighted row, which shrinks the data at every step. Second, a prefix's
baskets are mined locally only if they fit in one task; otherwise Spark projects them again onto longer prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.operators.columns import union_by_name
from gridflow.operators.filters import filter_parsed
from gridflow.session import materialize

_ITEMSET_SCHEMA = "prefix array<int>, weight long"


def frequent_itemsets(
    baskets: DataFrame, min_support_pct: int, max_task_rows: int = 500_000
) -> DataFrame:
    """Return `items, weight, support` for every itemset with weighted support of at least `min_support_pct` percent.

    `baskets` has columns `items`, an array of distinct strings, and an integer `weight`. It should be materialized.
    """
    (total_weight,) = baskets.agg(F.zeroifnull(F.sum("weight"))).first()
    min_weight = max(-(-total_weight * min_support_pct // 100), 1)
    # The number of frequent items is at most 100 / min_support_pct times the mean basket length. Sorting by
    # ascending frequency leaves the most common items with the shortest suffixes to project.
    singletons = materialize(_frequent_items(baskets, "items", [], min_weight))
    names = F.lit(
        [item for _, item in sorted(singletons.select("weight", "item").collect())]
    ).cast("array<string>")
    item_ids = F.transform(
        "items", lambda item: F.array_position(names, item).cast("int")
    )
    pending = baskets.select(
        F.array().cast("array<int>").alias("prefix"),
        F.sort_array(F.array_remove(item_ids, 0)).alias("rest"),
        "weight",
    )
    encoded_itemsets = []
    while True:
        projected = materialize(_project_baskets(pending))
        oversized = materialize(
            projected.groupBy("prefix")
            .count()
            .where(F.col("count") > max_task_rows)
            .select("prefix")
        )
        small_groups = projected.join(oversized, "prefix", "left_anti").groupBy(
            F.col("prefix").cast("string")
        )
        encoded_itemsets.append(
            small_groups.applyInPandas(
                lambda pdf: _mine_extensions(pdf, min_weight), _ITEMSET_SCHEMA
            )
        )
        if oversized.isEmpty():
            break
        large_groups = projected.join(oversized, "prefix")
        extensions = materialize(
            _frequent_items(large_groups, "rest", ["prefix"], min_weight)
        )
        encoded_itemsets.append(
            extensions.select(
                F.array_append("prefix", F.col("item")).alias("prefix"), "weight"
            )
        )
        allowed = extensions.groupBy("prefix").agg(
            F.collect_list("item").alias("allowed")
        )
        pending = large_groups.join(allowed, "prefix").withColumn(
            "rest", F.array_intersect("rest", "allowed")
        )
    items = F.transform("prefix", lambda item_id: F.element_at(names, item_id))
    result = (
        union_by_name(encoded_itemsets)
        .select(items, "weight")
        .union(singletons.select(F.array("item"), "weight"))
    )
    return result.toDF("items", "weight").withColumn(
        "support", F.col("weight") / total_weight
    )


def _total_weight() -> Column:
    return F.sum("weight").alias("weight")


def _frequent_items(
    baskets: DataFrame, items_col: str, keys: list[str], min_weight: int
) -> DataFrame:
    exploded = baskets.select(*keys, F.explode(items_col).alias("item"), "weight")
    return (
        exploded.groupBy(*keys, "item")
        .agg(_total_weight())
        .where(F.col("weight") >= min_weight)
    )


def _project_baskets(baskets: DataFrame) -> DataFrame:
    """Extend the prefix with each item of `rest` in turn, keeping the subsequent items as the new suffix."""
    return (
        filter_parsed(baskets, F.array_size("rest") > 1, "rest")
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.array_size("rest") - 1)))
        .groupBy(
            F.concat("prefix", F.slice("rest", F.col("at"), 1)).alias("prefix"),
            F.slice("rest", F.col("at") + 1, F.array_size("rest")).alias("rest"),
        )
        .agg(_total_weight())
    )


def _mine_extensions(baskets: pd.DataFrame, min_weight: int) -> pd.DataFrame:
    """Find all frequent extensions of one prefix by depth-first search over a basket-item incidence matrix."""
    items, item_indices = np.unique(
        np.concatenate(baskets["rest"].to_list()), return_inverse=True
    )
    incidence = np.zeros((len(baskets), len(items)), bool)
    incidence[
        np.repeat(np.arange(len(baskets)), baskets["rest"].map(len)), item_indices
    ] = True

    def extend(
        prefix: list[int], items: np.ndarray, incidence: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple]:
        counts = np.array(
            [weights[has_item].sum() for has_item in incidence.T], np.int64
        )
        items, incidence = (
            items[counts >= min_weight],
            incidence[:, counts >= min_weight],
        )
        for i, count in enumerate(counts[counts >= min_weight]):
            itemset, has_item = [*prefix, items[i]], incidence[:, i]
            yield itemset, count
            yield from extend(
                itemset, items[i + 1 :], incidence[has_item, i + 1 :], weights[has_item]
            )

    itemsets = extend(
        list(baskets["prefix"].iloc[0]), items, incidence, baskets["weight"].to_numpy()
    )
    return pd.DataFrame(itemsets, columns=["prefix", "weight"])
