"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from gridflow.llm import near_duplicates
from gridflow.llm.components import connected_groups
from gridflow.llm.near_duplicates import (
    JaccardJoin,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from gridflow.llm.overlap_join import choose_boundary
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    make_text,
    with_clashing_columns,
    words,
)


def make_shingles(text):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens
    )


def find_similar_pairs(shingle_sets):
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and 100 * len(left & right) >= 75 * len(left | right)
    ]


def label_connected_components(n_nodes, edges):
    component_ids = list(range(n_nodes))
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def make_near_duplicate_texts():
    """Generate texts through successive random edits, so many pairs are close to the similarity threshold."""
    rng = random.Random(5)
    texts = ["One two", "ONE\ttwo ", "one two three", "É", "é", "a b c d e f", None, ""]
    for group_id, size in enumerate([7, 8, 9, 12, 20, 40, 60, 150]):
        variants = [words(size, group_id)]
        for n in range(25):
            tokens = list(rng.choice(variants))
            position = rng.choice([0, len(tokens), rng.randrange(len(tokens))])
            tokens[position : position + rng.randrange(2)] = words(
                rng.randrange(3), 100 * group_id + n % 9 + 1000
            )
            variants.append(tokens)
        texts += map(" ".join, variants)
    return texts + [
        " ".join(words(400, 77)[start : start + 60]) for start in range(0, 200, 7)
    ]


@pytest.mark.parametrize(
    "boundary", [None, 0, 6, 1000], ids=["by cost", "all heavy", "mixed", "all light"]
)
def test_similar_pairs_match_brute_force_for_any_boundary(spark, boundary):
    shingle_sets = [make_shingles(text) for text in make_near_duplicate_texts()]
    pairs_df, members_df = similar_pairs(
        documents(spark, enumerate(make_near_duplicate_texts())),
        JaccardJoin(boundary=boundary),
    )
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    ]
    assert sorted(map(tuple, members_df.collect())) == list(enumerate(canonical_ids))
    canonical_pairs = [
        (a, b)
        for a, b in find_similar_pairs(shingle_sets)
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    expected = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in canonical_pairs
    ]
    assert sorted(map(tuple, pairs_df.collect())) == expected
    assert any(similarity == 0.75 for _, _, similarity in expected)


@pytest.mark.parametrize("long_list", [2, 1000], ids=["through hubs", "without hubs"])
def test_groups_match_connected_components(awkward_spark, long_list):
    shingle_sets = [make_shingles(text) for text in make_near_duplicate_texts()]
    component_ids = label_connected_components(
        len(shingle_sets), find_similar_pairs(shingle_sets)
    )
    groups_df = near_duplicate_groups(
        documents(awkward_spark, enumerate(make_near_duplicate_texts())),
        JaccardJoin(long_list=long_list),
    )
    expected = [
        (
            n,
            len(shingle_sets[n]),
            component_ids[n],
            component_ids.count(component_ids[n]),
        )
        for n in range(len(shingle_sets))
    ]
    assert sorted(map(tuple, groups_df.collect())) == expected


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    base_words, candidate_counts = words(200, 0), []
    texts = [
        " ".join([*base_words[: n % 200], f"edit{n}", *base_words[n % 200 + 1 :]])
        for n in range(1500)
    ]
    original_verified = near_duplicates._Corpus.verified

    def verified_spy(corpus, candidates):
        candidate_counts.append(candidates.count())
        return original_verified(corpus, candidates)

    monkeypatch.setattr(near_duplicates._Corpus, "verified", verified_spy)
    assert [
        row.doc_id
        for row in drop_near_duplicates(documents(spark, enumerate(texts))).collect()
    ] == [0]
    assert sum(candidate_counts) < 10 * len(texts)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        *make_edge_case_rows(),
        (950, make_text(149_000, 903)),
        (None, make_text(41, 906)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    groups = Counter(
        (row.doc_id, row.component_id, row.group_size)
        for row in near_duplicate_groups(docs).collect()
    )
    singletons = [(doc_id, doc_id, 1) for doc_id in (900, 901, 902, None, None, 907)]
    assert groups == Counter(
        [
            *singletons,
            (903, 903, 2),
            (950, 903, 2),
            *[(905, 905, 2)] * 3,
            (None, 905, 2),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert_columns_preserved(deduplicated_df, docs)
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(set(make_edge_case_rows()))


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_chooses_boundary_by_cost(spark):
    def get_boundary(*prefixes):
        return choose_boundary(spark.createDataFrame(prefixes, "tokens int, scan long"))

    assert get_boundary((3, 6), (40, 80)) == 3
    assert get_boundary((3, 6), (40, 400_000)) == 40
    assert get_boundary((40, 80)) == 0


def test_finds_connected_components_of_path_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(300)] + [(n, 1000) for n in range(1001, 1200)]
    groups = connected_groups(
        spark.createDataFrame(edges, "node long, other long")
    ).collect()
    assert sorted(Counter(row.group for row in groups).values()) == [200, 301]
    assert all((row.node < 1000) == (row.group < 1000) for row in groups)
