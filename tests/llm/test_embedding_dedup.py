"""Test cover trees and embedding deduplication against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from orderlake.llm import queries
from orderlake.llm.cover_tree import (
    CoverTree,
    find_pairs_within_radius,
    cosines_to_distances,
)
from orderlake.llm.embedding_dedup import PAGE_VECTORS, group_similar_embeddings
from tests.helpers import configured, make_df, collect_sorted, collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(width, count):
    """Generate unit vectors: about a third are exact or near duplicates of one; the rest cluster loosely."""
    rng = np.random.default_rng(width)
    cluster_ids = np.maximum(rng.integers(-20, 40, count), 0)
    noise_scale = np.where(
        cluster_ids == 0, rng.choice([0, 0.02], count), cluster_ids / 50
    )
    centres = rng.normal(size=(40, width))
    noise = rng.normal(size=(count, width))
    points = centres[cluster_ids] + noise_scale[:, None] * noise
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_cover_tree_satisfies_nesting_covering_and_radius_invariants():
    tree = CoverTree.build(make_clustered_vectors(3, 600))

    def check_and_collect_points(node):
        if tree.is_leaf(node):
            return [tree.centres[node]]
        children = tree.descend(np.array([node]))
        descendants = [
            point for child in children for point in check_and_collect_points(child)
        ]
        assert tree.centres[children[0]] == tree.centres[node]
        max_distance = cosines_to_distances(
            tree.points[descendants] @ tree.points[tree.centres[node]]
        ).max()
        assert max_distance == pytest.approx(tree.radii[node], abs=1e-6)
        assert (
            tree.radii[children].max()
            <= 2 ** math.floor(math.log2(max_distance + 1e-9)) + 1e-6
        )
        return descendants

    assert sorted(check_and_collect_points(0)) == list(range(600))


@pytest.mark.parametrize("width", [2, 5, 64])
def test_dual_tree_traversal_returns_each_similar_pair_once(width):
    left, right = np.split(make_clustered_vectors(width, 1500), [700])
    batches = find_pairs_within_radius(
        CoverTree.build(left), CoverTree.build(right), cosines_to_distances(0.9)
    )
    pairs = [
        (a, b) for batch in batches for a, b, cosine in zip(*batch) if cosine >= 0.9
    ]
    assert sorted(pairs) == list(map(tuple, np.argwhere(left @ right.T >= 0.9)))


@pytest.mark.parametrize("width", [4, 64])
def test_groups_across_cells_and_pages_match_brute_force(spark, width):
    points = make_clustered_vectors(width, 500) * np.arange(1, 501)[:, None]
    with configured(spark, {PAGE_VECTORS.name: 40}):
        groups = group_similar_embeddings(
            make_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA).coalesce(3)
        )
        assert collect_sorted(groups) == brute_force.embedding_components(points)


def test_sample_embeddings_match_brute_force(spark, data_dir):
    vectors = queries.read_corpus_table(spark, data_dir, "embeddings").orderBy("vec_id")
    points = np.array([vector for (vector,) in collect_tuples(vectors, "embedding")])
    expected = brute_force.embedding_components(points)
    assert (
        collect_sorted(queries.near_duplicate_embeddings(spark, data_dir)) == expected
    )


def test_invalid_or_dimension_mismatched_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    edge_case_vectors = [
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0],
        [1.0, 1.0, 0.0],
        [1.0, 0.3],
    ]
    rows = [*enumerate([*edge_case_vectors, *invalid_vectors]), (None, [1.0, 1.0])]
    rows += [(2, [1.0, 1.0]), (2, [0.0, 1.0])]
    groups = collect_sorted(
        group_similar_embeddings(
            with_clashing_columns(make_df(spark, rows, VECTORS_SCHEMA).coalesce(2))
        )
    )
    assert groups[:3] == [(0, 2, 0, True), (1, 2, 0, False), (2, 2, 0, False)]
    assert groups[3:] == [(n, 0, n, True) for n in range(3, 17)]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(group_similar_embeddings(make_df(spark, [], VECTORS_SCHEMA)))
        == []
    )
