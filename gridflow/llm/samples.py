"""Deterministic training samples with a bounded size, regardless of corpus size."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.session import materialize_as_table, scratch_scope


def sample_per_label(labelled: DataFrame, max_per_label: int) -> DataFrame:
    """Sample at most `max_per_label` rows for each non-null `label`, using a hash of `doc_id`.

    Rows are downsampled to about twice that number before the shuffle, so no task has to rank an entire label. The
    broadcast holds only one rate per label, and a model already needs a row of weights per label.
    """
    rates = labelled.groupBy("label").agg(
        (2 * max_per_label / F.count("*")).alias("rate")
    )
    hash_fraction = F.xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        labelled.join(F.broadcast(rates), "label")
        .filter(hash_fraction < F.col("rate"))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("label").orderBy(hash_fraction, *labelled.columns)
            ),
        )
        .filter(F.col("place") <= max_per_label)
        .select(*labelled.columns)
    )


@scratch_scope()
def collect_texts(drawn: DataFrame, total_bytes: int) -> pa.Table:
    """Collect distinct `label, text` rows from `drawn` in hash order, up to an equal share of `total_bytes` per label.

    Texts are never truncated. Those larger than half a label's budget are ordered last so they do not displace the
    others, and those larger than the whole budget are dropped.
    """
    drawn = materialize_as_table(drawn.select("label", "text"))
    bytes_per_label = total_bytes // max(drawn.select("label").distinct().count(), 1)
    size = F.octet_length("text")
    window = Window.partitionBy("label").orderBy(
        size > bytes_per_label / 2, F.xxhash64("text")
    )
    texts = drawn.filter(size.between(1, bytes_per_label)).distinct()
    within_budget = texts.withColumn("so_far", F.sum(size).over(window)).filter(
        F.col("so_far") <= bytes_per_label
    )
    return (
        within_budget.toArrow()
        .sort_by([("label", "ascending"), ("so_far", "ascending")])
        .drop_columns("so_far")
    )
