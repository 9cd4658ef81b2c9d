import math
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import lit

from doiweave.llm import embedding_dedup, vector_codes
from doiweave.llm.embedding_dedup import find_near_duplicate_vectors
from doiweave.llm.multi_index import MultiIndex, normalize_rows
from tests.llm.support import find_connected_components
from tests.support.data import to_multiset, rows


def create_embeddings_df(spark, input_rows):
    return spark.createDataFrame(
        input_rows, "vec_id LONG, embedding ARRAY<DOUBLE>, label INT"
    )


def test_probes_cells_within_radius_in_distance_order():
    vectors = normalize_rows(np.random.default_rng(0).standard_normal((300, 9)))
    index = replace(MultiIndex.fit(vectors, 7, 0.98, 0.9), reach=0.5)
    centroids = np.array(
        [
            np.concatenate([first, second])
            for first in index.first
            for second in index.second
        ]
    )
    row_indices, cells = index.visits(vectors)
    for row, distances in enumerate(((vectors[:, None] - centroids) ** 2).sum(axis=2)):
        expected = [
            cell
            for cell in np.argsort(distances)
            if distances[cell] <= distances.min() + 0.5
        ]
        assert list(cells[row_indices == row]) == expected


@pytest.mark.parametrize("target_recall", [0.9, 0.99])
def test_meets_target_recall_for_held_out_pairs_at_threshold(target_recall):
    sample, vectors, noise = (
        normalize_rows(block)
        for block in np.random.default_rng(1).standard_normal((3, 4000, 32))
    )
    index = MultiIndex.fit(sample, 16, 0.98, target_recall)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    neighbor_cells = index.visits(
        0.98 * vectors + math.sqrt(1 - 0.98**2) * orthogonal
    )[1][: len(vectors)]
    row_indices, cells = index.visits(vectors)
    assert np.count_nonzero(cells == neighbor_cells[row_indices]) / len(
        vectors
    ) == pytest.approx(target_recall, abs=0.03)
    assert len(cells) / len(vectors) < 16 * 16 / 20


@pytest.mark.parametrize("dimension", [1, 3, 64])
def test_quantized_codes_prune_distant_pairs_without_false_negatives(dimension):
    rng = np.random.default_rng(dimension)
    vectors = normalize_rows(rng.standard_normal((30, dimension)))[
        rng.integers(30, size=600)
    ]
    vectors = normalize_rows(
        vectors + 0.14 / math.sqrt(dimension) * rng.standard_normal(vectors.shape)
    )
    codes, error_bounds = vector_codes.encode(vectors, np.full(600, dimension))
    decoded = vector_codes.decode(codes)
    is_candidate = vector_codes.may_meet_cosine_threshold(
        decoded, decoded, error_bounds[:, None] + error_bounds, 0.98
    )
    assert (
        is_candidate[vectors @ vectors.T >= 0.98].all()
        and not is_candidate[vectors @ vectors.T < 0.7].any()
    )
    assert len(codes[0].as_py()) == (dimension + 1) // 2


def test_edges_and_components_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(2)
    cluster_ids = np.concatenate([np.zeros(400, int), rng.integers(300, size=800)])
    vectors = normalize_rows(rng.standard_normal((300, 24)))[
        cluster_ids
    ] + 0.028 * rng.standard_normal((1200, 24))
    vectors[1100:] = vectors[:100]
    labels = rng.integers(2, size=1200)
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    components = find_connected_components(range(1200), np.argwhere(adjacency).tolist())
    embeddings_df = create_embeddings_df(
        spark, list(zip(range(1200), vectors.tolist(), labels.tolist()))
    )

    actual = sorted(
        rows(find_near_duplicate_vectors(embeddings_df, sample_rows=500, block_rows=50))
    )
    n_links = np.array([row[1] for row in actual])
    assert (
        all(n_links <= adjacency.sum(axis=1))
        and n_links.sum() >= 0.99 * adjacency.sum()
    )
    assert all(
        components[n] == components[component_id] and is_kept == (n == component_id)
        for n, _, component_id, is_kept in actual
    )
    assert sum(
        component_id == components[n] for n, _, component_id, _ in actual
    ) >= 0.99 * len(actual)


def test_dense_cluster_is_counted_without_pairwise_comparisons(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate(
        [1 + 0.001 * rng.standard_normal((1000, 24)), rng.standard_normal((2000, 24))]
    )
    embeddings_df = create_embeddings_df(
        spark, [(n, vector, 1) for n, vector in enumerate(vectors.tolist())]
    )
    with mock.patch.object(
        embedding_dedup, "map_tiles", wraps=embedding_dedup.map_tiles
    ) as map_tiles_spy:
        actual = sorted(
            rows(find_near_duplicate_vectors(embeddings_df, block_rows=500))
        )
    assert actual == [(n, 999, 0, n == 0) for n in range(1000)] + [
        (n, 0, n, True) for n in range(1000, 3000)
    ]
    assert map_tiles_spy.call_args.args[0].filter("active AND vec_id < 1000").isEmpty()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    singletons += [(24, [-1.0, -2.0], 1), (25, [1.0], 1), (None, [1.0, 2.0], 1)]
    duplicates = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e200, 2e200], 1),
        (32, [1e-200, 2.1e-200], 1),
    ]
    embeddings_df = create_embeddings_df(spark, singletons + duplicates).withColumns(
        {"digest": lit(0), "n_links": lit(9)}
    )
    expected = [(n, 0, n, True) for n, _, _ in singletons] + [
        (n, 3, 30, n == 30) for n, _, _ in duplicates
    ]
    assert to_multiset(find_near_duplicate_vectors(embeddings_df)) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicate_vectors(create_embeddings_df(spark, []))) == []
