"""Test that multi-index similarity search meets its target recall against a brute-force baseline."""

import numpy as np
import pytest

from aerostrata.llm import queries
from aerostrata.llm.embeddings import SearchConfig, group_similar_vectors
from aerostrata.llm.multi_index import MultiIndex
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    reference_connected_components,
    read_corpus_table,
    table,
    with_conflicting_columns,
)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_groups(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    return adjacency.sum(axis=1) - 1, reference_connected_components(
        len(vectors), np.argwhere(np.triu(adjacency, 1)).tolist()
    )


def collect_vector_groups(spark, rows, config=SearchConfig()):
    vectors_df = with_conflicting_columns(
        table(spark, rows, "vec_id bigint, embedding array<double>")
    )
    return sorted(
        group_similar_vectors(vectors_df, config).collect(),
        key=lambda row: (row.vec_id is None, row.vec_id),
    )


def test_traversal_visits_cells_in_distance_order():
    vectors = normalize_vectors(np.random.default_rng(0).standard_normal((200, 9)))
    index = MultiIndex.fit(vectors, 6)
    centroids = np.array(
        [
            np.concatenate([first, second])
            for first in index.first
            for second in index.second
        ]
    )
    cells_by_distance = (
        ((vectors[:, None] - centroids) ** 2).sum(axis=2).argsort(axis=1)
    )
    for num_probes in (1, 4, 36):
        assert np.array_equal(
            index.traverse(vectors, num_probes), cells_by_distance[:, :num_probes]
        )
    assert np.array_equal(index.cells(vectors), cells_by_distance[:, 0])
    assert index.probes_to_reach(vectors[0], cells_by_distance[0]).tolist() == list(
        range(1, 37)
    )


def test_meets_target_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.standard_normal((1500, 48)))
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors
            + 0.48 * normalize_vectors(rng.standard_normal(base_vectors.shape)),
        ]
    )
    rows = collect_vector_groups(spark, enumerate(vectors.tolist()))
    actual, (expected, _) = np.array([row.n_links for row in rows]), brute_force_groups(
        vectors
    )
    assert (
        600 < expected.sum() < 2800
        and (actual <= expected).all()
        and actual.sum() >= 0.95 * expected.sum()
    )
    assert all(row.recall >= 0.95 for row in rows if row.n_links)


def test_clusters_duplicates_and_chains_match_brute_force_with_small_tiles(
    spark, either_size
):
    rng = np.random.default_rng(2)
    base_vectors = rng.standard_normal((300, 16))
    angles = np.arange(12) * 0.25
    cluster = base_vectors[0] + 0.1 * rng.standard_normal((200, 16))
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (7, 7)))
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, cluster, chain, cluster[[0] * 50], 3 * base_vectors[1:3]]
        )
    )
    rows = collect_vector_groups(
        spark,
        enumerate(vectors.tolist()),
        SearchConfig(target_recall=1.0, tile_values=16 * 40),
    )
    link_counts, components = brute_force_groups(vectors)
    assert [(row.n_links, row.component_id) for row in rows] == list(
        zip(link_counts, components)
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        *[(23, [-1.0, 0.0])] * 2,
    ]
    rows = collect_vector_groups(
        spark,
        [
            *enumerate(invalid_vectors),
            *valid_rows,
            (24, [2.0]),
            (25, [-2.0]),
            (None, [5.0]),
        ],
    )
    expected_invalid = [(vec_id, 0, vec_id, True) for vec_id in range(12)]
    expected_valid = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        *[(23, 1, 23, True)] * 2,
        (24, 1, 24, True),
    ]
    expected = [
        *expected_invalid,
        *expected_valid,
        (25, 0, 25, True),
        (None, 1, 24, False),
    ]
    assert [
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in rows
    ] == expected
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_empty_and_single_row_tables(spark, rows):
    assert [(row.n_links, row.kept) for row in collect_vector_groups(spark, rows)] == [
        (0, True)
    ] * len(rows)


def test_sample_matches_brute_force(spark, sample):
    ids, vectors = zip(
        *sorted(
            (row["vec_id"], row["embedding"])
            for row in read_corpus_table(sample, "embeddings")
        )
    )
    expected = [
        (vec_id, n_links, ids[component])
        for vec_id, n_links, component in zip(
            ids, *brute_force_groups(np.array(vectors))
        )
    ]
    assert (
        sorted(row[:3] for row in queries.embedding_duplicates(spark, sample).collect())
        == expected
    )
