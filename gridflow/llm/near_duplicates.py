"""Exact Jaccard joins of documents on their word shingles, and the groups of near duplicates that follow from them.

Two documents link if their sets share at least `percent` of their union. Documents with equal sets are one *node*.
Candidates between nodes come from `overlap_join`, and each is verified on the two whole sets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.llm.components import connected_groups
from gridflow.llm.overlap_join import (
    hub_candidates,
    prefix_entries,
    size_aware_candidates,
)
from gridflow.llm.rows import ROW_KEY, pack_row, row_key, unpack_row
from gridflow.llm.shingles import shared_tokens, shingle_set, shingle_summary
from gridflow.operators.joins import lookup
from gridflow.session import keeps_only_result, materialize_as_table


@dataclass(frozen=True)
class JaccardJoin:
    """Join configuration: `words` is the shingle length and `percent` the minimum similarity, which must exceed 50.

    The other settings only affect performance. `boundary` overrides the cutoff between light and heavy prefixes.
    Sets in posting lists longer than `long_list` are first compared with the list's hub, its most central set.
    """

    words: int = 5
    percent: int = 75
    boundary: int | None = None
    long_list: int = 16

    def __post_init__(self) -> None:
        if self.words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word at least, and the similarity must be over 50 and up to 100 percent."
            )


def near_duplicate_groups(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, group_size` for each input row.

    `component_id` is the smallest id in the row's connected component, and `group_size` is the component's row count.

    Text that is null or has no words matches nothing. Duplicate rows count as copies and each gets an output row. Ids
    are not used for matching, so a duplicate id may appear in several groups; a group with only null ids has a null
    `component_id`. Other columns are ignored, and empty input gives an empty result.
    """
    return _assign_groups(docs, join).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("keeper.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest id in each group, unchanged. Rows with the same id and text are deduplicated."""
    canonical_keys = (
        _assign_groups(docs, join).select("keeper.*").select(*ROW_KEY).distinct()
    )
    return unpack_row(
        pack_row(docs, *row_key())
        .dropDuplicates(ROW_KEY)
        .join(canonical_keys, ROW_KEY, "left_semi")
    )


def similar_pairs(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> tuple[DataFrame, DataFrame]:
    """Return all matches between distinct sets as `class_id, other_class_id, jaccard`, and `doc_id, class_id` per row.

    A class contains the documents with the same shingle set and is identified by their smallest id. Unlike the groups
    output, the number of pairs is quadratic in the number of near duplicates.
    """
    corpus = _Corpus(docs, join)
    edges = corpus.verified(
        size_aware_candidates(corpus.entries_by_group(), join.percent, join.boundary)
    )
    class_ids = corpus.nodes.select("node", "keeper.doc_id")
    class_edges = edges.join(class_ids.toDF("node", "one"), "node").join(
        class_ids.toDF("other", "two"), "other"
    )
    pairs = class_edges.select(
        F.least("one", "two").alias("class_id"),
        F.greatest("one", "two").alias("other_class_id"),
        "jaccard",
    )
    members = lookup(corpus.members, corpus.nodes.select("digest", "keeper"), "digest")
    return pairs, members.select(
        "doc_id", F.coalesce("keeper.doc_id", "doc_id").alias("class_id")
    )


class _Corpus:
    """Materialized intermediate tables for a similarity join."""

    def __init__(self, docs: DataFrame, join: JaccardJoin) -> None:
        self._percent = join.percent
        summaries = docs.select(
            *row_key(), "doc_id", shingle_summary(join.words).alias("set")
        )
        self.members = materialize_as_table(
            summaries.select(*ROW_KEY, "doc_id", "set.*")
        )
        classes = (
            self.members.filter(F.col("size") > 0)
            .groupBy("digest", "size")
            .agg(F.min(_row_sort_key()).alias("keeper"), F.count("*").alias("copies"))
            .withColumns({name: F.col("keeper")[name] for name in ROW_KEY})
        )
        texts = (
            docs.select(*row_key(), "text")
            .dropDuplicates(ROW_KEY)
            .join(classes, ROW_KEY)
            .drop(*ROW_KEY)
        )
        self.nodes = materialize_as_table(
            texts.withColumn("node", F.monotonically_increasing_id())
        )
        ordered_sets = shared_tokens(self.nodes, join.words).join(
            self.nodes.select("node", "size"), "node"
        )
        self.entries = materialize_as_table(prefix_entries(ordered_sets, join.percent))
        candidate_nodes = self.nodes.join(
            self.entries.select("node").distinct(), "node", "left_semi"
        )
        self._sets = materialize_as_table(
            candidate_nodes.select("node", shingle_set(join.words).alias("set"))
        )

    def entries_by_group(self, groups: DataFrame | None = None) -> DataFrame:
        """Return the prefix entries with their node's `group`. Nodes missing from `groups` form singleton groups."""
        if groups is None:
            return self.entries.withColumn("group", F.col("node"))
        return _with_group(self.entries, groups)

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return `node, other, jaccard` for the candidate pairs that meet the similarity threshold."""
        with_left_set = materialize_as_table(candidates).join(
            self._sets.toDF("node", "ours"), "node"
        )
        pairs = lookup(
            with_left_set, self._sets.toDF("other", "theirs"), "other", "inner"
        )
        sizes = F.size("ours").cast("long") + F.size("theirs")
        overlap = F.size(F.array_intersect("ours", "theirs")).cast("long")
        pair_stats = materialize_as_table(
            pairs.select("node", "other", overlap.alias("shared"), sizes.alias("sizes"))
        )
        union_size = F.col("sizes") - F.col("shared")
        matches = pair_stats.filter(F.col("shared") * 100 >= union_size * self._percent)
        return matches.select(
            "node", "other", (F.col("shared") / union_size).alias("jaccard")
        )


def _row_sort_key() -> Column:
    """Build a sort key that orders rows by id, nulls last, and breaks ties between texts with the same id."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)


def _with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    return df.join(groups, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )


@keeps_only_result
def _assign_groups(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return each row's `doc_id` and shingle set `size`, with its group's canonical row (`keeper`) and `group_size`.

    Thousands of near duplicates would produce millions of redundant edges. To avoid this, sets in long posting lists
    are first linked to a hub, and the join then only looks for edges between sets that are not yet connected.
    """
    corpus = _Corpus(docs, join)
    hub_edges = corpus.verified(
        hub_candidates(corpus.entries, join.percent, join.long_list)
    )
    entries = materialize_as_table(corpus.entries_by_group(connected_groups(hub_edges)))
    edges = corpus.verified(size_aware_candidates(entries, join.percent, join.boundary))
    nodes = _with_group(
        corpus.nodes.drop("text"), connected_groups(edges.unionByName(hub_edges))
    )
    groups = nodes.groupBy("group").agg(
        F.min("keeper").alias("keeper"), F.sum("copies").alias("group_size")
    )
    groups_by_digest = lookup(nodes.select("digest", "group"), groups, "group").drop(
        "group"
    )
    return lookup(corpus.members, groups_by_digest, "digest").select(
        "doc_id",
        "size",
        F.coalesce("keeper", _row_sort_key()).alias("keeper"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
