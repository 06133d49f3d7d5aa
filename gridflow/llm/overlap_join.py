"""Candidate generation for a Jaccard join, using the size-aware overlap join of Deng, Tao and Li (2018).

Under a global token ordering, two similar sets share two tokens within short prefixes. A *light* prefix enumerates all
its two-token subsets and is joined to other light prefixes on them. This is quadratic in the prefix length, so a
*heavy* prefix instead scans each token's posting list and counts matches. The length cutoff between light and heavy
is chosen by estimated cost.

An *entry* is one token of a prefix: `token, node`, the set's `size`, and `reach`, an upper bound on the overlap with
another set if this token is the second one they share.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.operators.joins import lookup
from gridflow.session import materialize_as_table


def prefix_entries(sets: DataFrame, percent: int) -> DataFrame:
    """Explode `node, size, tokens` rows into prefix entries. `tokens` excludes the set's leading, unshared tokens."""
    n_shared = F.size("tokens")
    min_overlap = F.ceil(F.col("size") * percent / 100).cast("int")
    prefix = F.posexplode(F.slice("tokens", 1, n_shared - min_overlap + 2)).alias(
        "position", "token"
    )
    entries = sets.filter(n_shared >= min_overlap).select(
        "node", "size", n_shared.alias("shared"), prefix
    )
    return entries.select(
        "token",
        "node",
        "size",
        (F.col("shared") - F.col("position") + 1).alias("reach"),
    )


def hub_candidates(
    entries: DataFrame, percent: int, length_threshold: int
) -> DataFrame:
    """Return `node, other` candidates that pair each set in a long posting list with that list's most central set."""
    centrality = F.col("reach") / F.col("size")
    hubs = materialize_as_table(
        entries.groupBy("token")
        .agg(
            F.count("*").alias("length"),
            F.max(F.struct(centrality, "node", "size")).alias("hub"),
        )
        .filter(F.col("length") > length_threshold)
        .select(
            "token",
            F.col("hub.node").alias("other"),
            F.col("hub.size").alias("other_size"),
        )
    )
    pairs = lookup(entries, hubs, "token", "inner").filter(
        F.col("node") != F.col("other")
    )
    return (
        pairs.filter(_meets_jaccard_threshold("reach", "size", "other_size", percent))
        .select("node", "other")
        .distinct()
    )


def size_aware_candidates(
    entries: DataFrame, percent: int, boundary: int | None = None
) -> DataFrame:
    """Return distinct `node, other` pairs for all potentially similar sets with different `group` values.

    Prefixes of up to `boundary` tokens are light. By default, `choose_boundary` selects the cutoff.
    """
    is_indexed = _is_indexed(percent)
    token_stats = materialize_as_table(
        entries.groupBy("token", "group")
        .agg(F.min(F.when(is_indexed, F.col("size"))).alias("least"))
        .groupBy("token")
        .agg(
            F.count("*").alias("groups"),
            F.count("least").alias("length"),
            F.min("least").alias("least"),
        )
        .filter((F.col("groups") > 1) & (F.col("length") > 0))
    )
    prefixes = materialize_as_table(
        lookup(entries, token_stats, "token", "inner")
        .filter(_can_match_smallest(percent))
        .groupBy("node", "size", "group")
        .agg(
            F.sort_array(F.collect_list(F.struct("token", "reach"))).alias("prefix"),
            F.sum("length").alias("scan"),
        )
        .withColumn("tokens", F.size("prefix"))
        .filter(F.col("tokens") > 1)
    )
    is_heavy = F.col("tokens") > (
        choose_boundary(prefixes) if boundary is None else boundary
    )

    postings = prefixes.select(
        "node", "size", "group", is_heavy.alias("seeks"), F.inline("prefix")
    )
    overlap_counts = (
        _join_postings(postings, ["token"], percent).groupBy("node", "other").count()
    )

    first_tokens = prefixes.filter(~is_heavy).select(
        "*", F.posexplode("prefix.token").alias("position", "first")
    )
    second_token = F.inline(F.slice("prefix", F.col("position") + 2, F.col("tokens")))
    subsets = first_tokens.select(
        "node", "size", "group", F.lit(True).alias("seeks"), "first", second_token
    )

    heavy_candidates = overlap_counts.filter(F.col("count") > 1).drop("count")
    return heavy_candidates.unionByName(
        _join_postings(subsets, ["first", "token"], percent).distinct()
    )


def choose_boundary(prefixes: DataFrame) -> int:
    """Choose the cheapest light/heavy cutoff from each prefix's length (`tokens`) and postings to read (`scan`).

    A subset's posting list is as long as its tokens' lists if they always co-occur, and has one entry if they are
    independent. The cost estimate uses the geometric mean of these two cases.
    """
    subset_cost = (
        F.col("tokens")
        / 2
        * (F.col("tokens") - 1)
        * F.sqrt(F.col("scan") / F.col("tokens"))
    )
    # Bucket lengths on a log scale, four buckets per doubling, so at most 124 rows are collected.
    buckets = prefixes.groupBy(F.floor(4 * F.log2("tokens"))).agg(
        F.max("tokens"), F.sum(subset_cost - F.col("scan"))
    )
    cost_deltas = [(0, 0.0), *sorted(row[1:] for row in buckets.collect())]
    return min(
        zip(
            accumulate(delta for _, delta in cost_deltas),
            (length for length, _ in cost_deltas),
        )
    )[1]


def _meets_jaccard_threshold(
    overlap_col: str, size_col: str, other_size_col: str, percent: int
) -> Column:
    """Check whether the given overlap and set sizes would meet the Jaccard threshold."""
    return (
        F.col(overlap_col).cast("long") * (100 + percent)
        >= (F.col(size_col) + F.col(other_size_col)) * percent
    )


def _is_indexed(percent: int) -> Column:
    """Check whether an entry is early enough in the prefix for its set to be the smaller one in a matching pair.

    Only these entries are added to posting lists.
    """
    return _meets_jaccard_threshold("reach", "size", "size", percent)


def _can_match_smallest(percent: int) -> Column:
    """Check whether an entry's set could match the smallest set in a posting list, whose size is `least`."""
    return (F.col("least") <= F.col("size")) & _meets_jaccard_threshold(
        "reach", "size", "least", percent
    )


def _join_postings(
    postings: DataFrame, join_keys: list[str], percent: int
) -> DataFrame:
    """Self-join postings on `join_keys`, returning `node, other` for each match with a smaller set in another group.

    At least one side must have `seeks` set. Posting lists are first probed at the group level, so pairs within a group
    are never generated, however large the group is.
    """
    indexed = postings.filter(_is_indexed(percent)).select(
        *join_keys,
        F.col("node").alias("other"),
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("group", "seeks", "size", "reach")
        ),
    )
    group_keys = [*join_keys, "other_group", "other_seeks"]
    probes = postings.join(
        indexed.groupBy(*group_keys).agg(F.min("other_size").alias("least")), join_keys
    ).filter(
        (F.col("group") != F.col("other_group"))
        & (F.col("seeks") | F.col("other_seeks"))
        & _can_match_smallest(percent)
    )
    candidates = probes.join(indexed, group_keys).filter(
        (
            F.struct("other_size", "other")
            < F.struct(F.col("size").alias("other_size"), F.col("node").alias("other"))
        )
        & _meets_jaccard_threshold("reach", "size", "other_size", percent)
        & _meets_jaccard_threshold("other_reach", "size", "other_size", percent)
    )
    return candidates.select("node", "other")
