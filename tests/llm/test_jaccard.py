"""Tests for the Jaccard join, signature trees and connected components against brute force."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airlens.llm.components import Components
from airlens.llm.jaccard import JaccardJoin, drop_near_duplicates, jaccard_join
from airlens.llm.signature_tree import SignatureTree
from tests.compare import values
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    apply_random_edits,
    generate_text,
    table,
    with_clashing_columns,
)


def build_signature_tree(sets):
    shingles = np.concatenate([sorted(shingle_set) for shingle_set in sets])
    return SignatureTree(
        shingles,
        np.array([len(shingle_set) for shingle_set in sets]),
        np.arange(len(sets)),
    )


def generate_similar_sets(rng, n_clusters, cluster_size):
    base_sets = [rng.sample(range(3000), rng.randint(1, 30)) for _ in range(n_clusters)]
    return [
        {*base[rng.randrange(4) :], *rng.sample(range(3000), rng.randint(1, 2))}
        for base in base_sets
        for _ in range(cluster_size)
    ]


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 60),
    st.sampled_from(["0.3", "0.75", "0.85", "1"]),
)
def test_traversal_matches_brute_force_and_merging_preserves_components(
    seed, n_clusters, min_similarity
):
    sets = generate_similar_sets(random.Random(seed), n_clusters, 120 // n_clusters)
    threshold = Fraction(min_similarity)
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    tree = build_signature_tree(sets)
    assert (
        sorted((*sorted(edge[:2]), edge[2]) for edge in tree.links(threshold))
        == expected
    )
    n_edges = len(list(tree.links(threshold, merge=True)))
    components = brute_force.find_connected_components(
        range(len(sets)), (edge[:2] for edge in expected)
    )
    assert dict(enumerate(tree.group)) == components
    assert n_edges == len(sets) - len(set(components.values()))


def test_pruning_skips_leaf_comparisons_between_disjoint_sets(monkeypatch):
    leaf_comparisons = []
    monkeypatch.setattr(
        SignatureTree,
        "_leaf_candidates",
        lambda *args: leaf_comparisons.append(args) or [],
    )
    sets = [set(range(100 * (n // 64), 100 * (n // 64) + 50)) for n in range(512)]
    list(build_signature_tree(sets).links(Fraction("0.8")))
    assert len(leaf_comparisons) == 8 * 10


def test_connected_components_handle_chain_star_and_incremental_edges():
    chain = random.Random(1).sample(range(100), 24)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(200, 260)), (7, 7)]
    components = Components().joined_by(table("a long, b long", edges))
    components = components.joined_by(table("a long, b long", [(259, 150)]))
    expected = brute_force.find_connected_components(
        [*chain, *range(200, 260), 150, 999], [*edges, (259, 150)]
    )
    non_root_rows = [(node, root) for node, root in expected.items() if node != root]
    assert values(components.roots, "node", "root") == sorted(non_root_rows)


@pytest.mark.parametrize(
    ("width", "threshold", "tile_weight"), [(5, "0.8", 5000), (4, "0.85", 10**6)]
)
def test_join_matches_brute_force_with_many_near_duplicates(
    width, threshold, tile_weight
):
    rng = random.Random(3)
    shared_prefix = generate_text(0, 60)
    texts = [
        apply_random_edits(generate_text(1, 150), rng.randrange(6), rng)
        for _ in range(110)
    ]
    texts += [
        f"{shared_prefix} {generate_text(n, rng.choice([1, 3, 8, 30, 200]))}"
        for n in range(10, 110)
    ]
    texts += [
        apply_random_edits(generate_text(200 + n // 3, 90), n % 3, rng)
        for n in range(60)
    ]
    texts.append(generate_text(2, 120))
    for _ in range(15):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    texts += [None, None, "", " \n", "One two", "one\tTWO ", "one", "É", "é"]
    texts += [
        "a a a a a a",
        "a " * 9,
        generate_text(3, 60_000),
        apply_random_edits(generate_text(3, 60_000), 500, rng),
    ]
    # Boundary cases: pairs with similarity exactly at each threshold, and just below it.
    texts += [
        generate_text(4, 24),
        generate_text(4, 20),
        generate_text(5, 24),
        generate_text(5, 19),
        generate_text(6, 23),
        generate_text(6, 20),
    ]
    texts_by_id = dict(zip(rng.sample(range(-50, 10**6), len(texts)), texts))
    expected_pairs = brute_force.find_similar_pairs(texts_by_id, width, threshold)
    expected_components = brute_force.find_connected_components(
        texts_by_id, expected_pairs
    )

    docs = documents(texts_by_id.items())
    join = jaccard_join(
        docs, width=width, threshold=float(threshold), tile_weight=tile_weight
    )
    assert values(join.groups(), "doc_id", "n_shingles", "component_id") == [
        (
            doc_id,
            len(brute_force.shingles(texts_by_id[doc_id], width)),
            expected_components[doc_id],
        )
        for doc_id in sorted(texts_by_id)
    ]
    representative_ids = set(values(join.members, "representative"))
    assert values(join.pairs(), "id_a", "id_b", "similarity") == [
        (*pair, similarity)
        for pair, similarity in expected_pairs.items()
        if set(pair) <= representative_ids
    ]


def test_link_counts_include_exact_duplicates_of_neighbors():
    text = generate_text(1, 50)
    texts = (
        [text] * 5
        + [f"{text} x"] * 2
        + [f"{text} {generate_text(2, 12)}", *[generate_text(3, 9)] * 2]
    )
    texts_by_id = dict(enumerate([*texts, generate_text(4, 30), None, None, "", ""]))
    expected_pairs = brute_force.find_similar_pairs(texts_by_id, 5, "0.8")
    counts_df = jaccard_join(documents(texts_by_id.items())).link_counts()
    assert values(counts_df, "doc_id", "n_links") == [
        (doc_id, sum(doc_id in pair for pair in expected_pairs))
        for doc_id in texts_by_id
    ]


def test_join_scales_linearly_with_near_duplicates_and_near_misses(monkeypatch):
    base_words = generate_text(1, 200).split()
    cell_row_counts = []
    original_per_cell = JaccardJoin._per_cell

    def spy_per_cell(join, cells, *args):
        cell_row_counts.append(cells.count())
        return original_per_cell(join, cells, *args)

    def make_variant(n):
        edit_positions = [10 + n % 150 + 6 * edit for edit in range(1 if n % 2 else 6)]
        return " ".join(
            f"own{n}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )

    monkeypatch.setattr(JaccardJoin, "_per_cell", spy_per_cell)
    docs = documents((n, make_variant(n)) for n in range(6000))
    groups_df = jaccard_join(docs, tile_weight=30_000).groups()
    assert values(groups_df, "doc_id", "component_id") == [
        (n, 1 if n % 2 else n) for n in range(6000)
    ]
    assert sum(cell_row_counts) < 3 * 6000


def test_deduplication_keeps_all_rows_and_columns_of_first_id_per_cluster():
    text = generate_text(1, 50)
    rows = [
        (5, text),
        (5, text),
        (5, "shorter"),
        (6, text + " x"),
        (6, text + " x"),
        (None, text),
    ]
    docs = with_clashing_columns(
        documents([*rows, (7, None), (8, None), (9, "shorter")])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [5, 5, 5, 7, 8, 9, None]


def test_empty_input_returns_no_groups():
    assert jaccard_join(documents([])).groups().isEmpty()
