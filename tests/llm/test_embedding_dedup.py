"""Test embedding deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm.embedding_dedup import EmbeddingDedup, spherical_k_means
from tests.llm.support import CONFLICTING_COLUMNS, label_connected_components
from tests.support import collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


@pytest.fixture(scope="module")
def planted(spark):
    """Return loose clusters, a dense cluster and exact duplicates, plus the expected output."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(150, 8))
    loose_clusters = np.repeat(centroids, 4, axis=0) + rng.normal(size=(600, 8)) * 0.14
    dense_cluster = centroids[0] + rng.normal(size=(300, 8)) * 0.07
    vectors = np.vstack(
        [loose_clusters, dense_cluster, loose_clusters[:50], loose_clusters[:20]]
    )
    labels = rng.choice(3, size=len(vectors), p=[0.7, 0.25, 0.05])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    ids = range(len(vectors))
    component_ids = label_connected_components(
        ids, np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in ids
    ]
    return (
        spark.createDataFrame(zip(ids, vectors.tolist(), labels.tolist()), SCHEMA),
        expected,
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"cell_rows": 12, "block_rows": 50}], ids=["one", "many"]
)
def test_finds_all_similar_pairs_regardless_of_cell_count(planted, sizes):
    embeddings_df, expected = planted
    assert (
        collect_sorted_rows(EmbeddingDedup(**sizes).groups(embeddings_df)) == expected
    )


def test_quantization_does_not_affect_matches_near_threshold(spark):
    rng = np.random.default_rng(1)
    rows, expected = [], []
    for pair_id in range(200):
        # One outlier dimension leaves only a few 8-bit quantization levels for the others.
        samples = rng.normal(size=(96, 2))
        samples[0, 0] = 100 if pair_id % 4 > 1 else samples[0, 0]
        base, orthogonal = np.linalg.qr(samples).Q.T
        n_links = pair_id % 2
        angle = math.acos(0.98 + (1e-9 if n_links else -1e-9))
        rotated = math.cos(angle) * base + math.sin(angle) * orthogonal
        rows += [
            (2 * pair_id, base.tolist(), pair_id),
            (2 * pair_id + 1, rotated.tolist(), pair_id),
        ]
        expected += [(2 * pair_id, n_links), (2 * pair_id + 1, n_links)]
    groups_df = EmbeddingDedup().groups(spark.createDataFrame(rows, SCHEMA))
    assert collect_sorted_rows(groups_df.select("vec_id", "n_links")) == expected


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 0.0], None), (13, [1.0, 0.0], None), (14, [1.0, 0.0, 0.0], 1)]
    rows += [(20, [1e300, 0.0], 1), (21, [1e-300, 0.0], 1), (None, [1.0, 0.01], 1)]
    rows += [(30, [0.0, 1.0], 1)] * 2
    embeddings_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: F.lit(0) for name in CONFLICTING_COLUMNS}
    )
    assert collect_sorted_rows(EmbeddingDedup().groups(embeddings_df)) == [
        (None, 2, 20, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(15)],
        *[(20, 2, 20, True), (21, 2, 20, False), (30, 1, 30, True), (30, 1, 30, True)],
    ]


def test_threshold_is_inclusive_and_labels_are_optional(spark):
    embeddings_df = spark.createDataFrame(
        [(1, [1.0, 0.0, 0.0, 0.0], 1), (2, [1.0] * 4, 2)], SCHEMA
    )
    groups_df = EmbeddingDedup(threshold=0.5).groups(embeddings_df, label=None)
    assert collect_sorted_rows(groups_df) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_centroids_match_cluster_mean_directions():
    angles = np.array([-0.1, 0.1, 2.9, 3.1])
    centroids = spherical_k_means(np.column_stack([np.cos(angles), np.sin(angles)]), 2)
    assert sorted(centroids[:, 0]) == pytest.approx([math.cos(3), 1])
