from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from candlemill.llm.cross_polytope import (
    CrossPolytopeLSH,
    SearchSettings,
    hadamard_transform,
    find_nearest_neighbours,
)
from candlemill.llm.projection_forest import (
    ForestSettings,
    ProjectionTrees,
    embedding_components,
)
from candlemill.llm.vectors import l2_normalise
from tests.llm import brute_force
from tests.llm.corpora import collect_multiset

WIDTH = 24
NAN, INF = float("nan"), float("inf")
INVALID_VECTORS = [
    None,
    [],
    [0.0] * WIDTH,
    [NAN] * WIDTH,
    [1.0, INF],
    [1.0, -INF],
    [1.0, None],
    None,
    [0.0] * WIDTH,
]


def make_clustered_rows():
    """Build rows of random vectors, near-duplicates around the threshold, a chain, duplicates and invalid vectors."""
    rng = np.random.default_rng(4)
    base_vectors = rng.normal(size=(500, WIDTH))
    near_duplicates = base_vectors[0] + 0.25 * rng.normal(size=(150, WIDTH))
    angles = np.arange(8)[:, None] * 0.3
    chain = np.cos(angles) * np.eye(WIDTH)[0] + np.sin(angles) * np.eye(WIDTH)[1]
    vectors = [
        *np.vstack(
            [base_vectors, near_duplicates, chain, base_vectors[[1] * 40]]
        ).tolist(),
        *INVALID_VECTORS,
    ]
    return list(zip(rng.permutation(len(vectors)).tolist(), vectors))


ROWS = make_clustered_rows()


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.withColumns(
        {name: lit("extra") for name in ("n_links", "bucket", "score")}
    )


@pytest.mark.parametrize(
    "settings",
    [ForestSettings(), ForestSettings(leaf_rows=16, tile_rows=50, miss_rate=1e-7)],
)
def test_embedding_components_and_link_counts_match_brute_force(small_blocks, settings):
    rows = [*ROWS, ROWS[2], (None, ROWS[0][1])]
    actual = embedding_components(make_embeddings_df(small_blocks, rows), 0.9, settings)
    assert collect_multiset(actual) == Counter(
        brute_force.embedding_components(rows, 0.9)
    )


def test_forest_miss_rate_at_threshold_is_close_to_configured_rate():
    rng = np.random.default_rng(1)
    vectors = l2_normalise(rng.normal(size=(2000, 64)))
    orthogonal = rng.normal(size=(2000, 64))
    orthogonal = l2_normalise(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    trees = ProjectionTrees.grown(10**5, 64, 0.9, ForestSettings(miss_rate=0.02))
    roots = np.arange(trees.n_trees, 2 * trees.n_trees)
    neighbours = 0.9 * vectors + 0.19**0.5 * orthogonal
    left, right = (
        set(zip(*trees.descend(side, roots, trees.depth)))
        for side in (vectors, neighbours)
    )
    assert 0.96 < len({row for row, _ in left & right}) / 2000 < 0.999


def test_similarity_handles_extreme_magnitudes_and_mixed_dimensions(spark):
    rows = [(1, [1e200, 1e200, 0.0]), (2, [1e-200, 1e-200]), (3, [1.0, -1.0, 0.0])]
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert collect_multiset(
        embedding_components(make_embeddings_df(spark, rows))
    ) == Counter(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_vectors_has_no_links_or_neighbours(spark, rows):
    df = make_embeddings_df(spark, rows)
    assert collect_multiset(embedding_components(df)) == Counter(
        (vec_id, 0, vec_id, True) for vec_id, _ in rows
    )
    assert find_nearest_neighbours(df, df).isEmpty()


def test_knn_meets_target_recall_with_exact_scores_for_any_task_size(small_blocks):
    df = make_embeddings_df(small_blocks, [*ROWS, ROWS[2], (None, ROWS[0][1])])
    unsplit_result, split_result = (
        collect_multiset(
            find_nearest_neighbours(df, df.filter("vec_id % 3 = 0"), 5, settings)
        )
        for settings in (
            SearchSettings(4, 8, tuning_queries=60),
            SearchSettings(4, 8, tuning_queries=60, task_rows=40),
        )
    )
    assert unsplit_result == split_result
    brute_force.assert_knn_recall(list(unsplit_result.elements()), ROWS, every=3)


def test_knn_breaks_ties_by_smaller_id_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    df = make_embeddings_df(
        spark,
        [(0, [1.0, 0.0]), (9, [2.0, 2.0]), (4, [1.0, 1.0]), (7, [-1.0]), (8, None)],
    )
    actual = find_nearest_neighbours(df, df.filter("vec_id = 0"), 5)
    assert collect_multiset(actual, "rank", "vec_id") == Counter(
        [(1, 4), (2, 9), (3, 7)]
    )


def test_knn_probes_more_buckets_for_queries_with_too_few_candidates(spark):
    df = make_embeddings_df(spark, ROWS[:200])
    actual = find_nearest_neighbours(
        df, df, 5, SearchSettings(n_tables=1, bucket_rows=1, recall=0)
    )
    assert collect_multiset(actual, "query_id", "rank") == Counter(
        (query_id, rank) for query_id, _ in ROWS[:200] for rank in range(1, 6)
    )


def test_hadamard_transform_is_orthogonal_and_probes_start_at_primary_bucket():
    rotation = hadamard_transform(np.eye(16))
    np.testing.assert_allclose(rotation @ rotation.T, np.eye(16), atol=1e-12)
    assert np.allclose(np.abs(rotation), 0.25)
    lsh = CrossPolytopeLSH(WIDTH, 2, 8, 0)
    vectors = np.random.default_rng(0).normal(size=(20, WIDTH))
    probes = lsh.buckets(vectors, 256)
    assert (probes[:, :, :1] == lsh.buckets(vectors, 1)).all()
    assert (np.sort(probes.reshape(20, -1)) == np.arange(512)).all()
