import math

import numpy as np
import pytest

from hirehouse.llm import neighbours
from hirehouse.llm.bit_codes import Quantizer
from tests.llm.corpus import make_docs_df, with_conflicting_columns
from tests.support import rows_of

VECTOR_DDL = "vec_id long, embedding array<double>"


def search(spark, rows, query_filter, **options):
    vectors_df = with_conflicting_columns(
        make_docs_df(spark, rows, VECTOR_DDL), "score", "shard"
    )
    result_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.filter(query_filter), **options
    )
    return rows_of(result_df.orderBy("query_id", "rank"))


def test_distance_estimates_are_unbiased_and_within_error_bounds():
    vectors = np.random.default_rng(0).normal(3, 2, (600, 48))
    quantizer = Quantizer(vectors.mean(axis=0), bits=128)
    codes = quantizer.encode(vectors[100:])
    estimated_sq_distances, deviation = quantizer.estimate(
        *quantizer.rotate(vectors[:100]), codes
    )
    exact_sq_distances = np.square(vectors[:100, None] - vectors[100:]).sum(axis=2)
    z_scores = (estimated_sq_distances - exact_sq_distances) / deviation
    assert codes.signs.shape == (500, 16)
    assert abs(z_scores.mean()) < 0.05
    assert (np.abs(z_scores) < 3).mean() > 0.99


def test_recall_against_brute_force_across_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "COMPONENTS_PER_TASK", 32 * 250)
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(3000, 32)) + 4 * rng.normal(size=(6, 32))[np.arange(3000) % 6]
    )
    results = search(spark, list(enumerate(vectors.tolist())), "vec_id % 10 = 0")

    ground_truth = set()
    for query_id in range(0, 3000, 10):
        nearest_ids = np.argsort(np.linalg.norm(vectors - vectors[query_id], axis=1))[
            1:11
        ]
        ground_truth.update(
            (query_id, neighbour_id) for neighbour_id in nearest_ids.tolist()
        )
    assert len(results) == len(ground_truth)
    assert len(
        ground_truth
        & {(query_id, neighbour_id) for query_id, _, neighbour_id, _ in results}
    ) >= 0.98 * len(ground_truth)
    for query_id, _, neighbour_id, score in results:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-14
        )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [1.0, 3.0]),
        (4, [1.0, -3.0]),
        (7, [1.0, 0.0]),
        (0, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.1])]
    assert search(spark, rows, "vec_id = 0 OR vec_id >= 10") == [
        (0, 1, 7, 0.0),
        (0, 2, 4, 3.0),
        (0, 3, 9, 3.0),
    ]


def test_returns_smallest_ids_among_duplicate_vectors(spark):
    rows = [
        (n, [0.5, 0.25, 1.0] if n % 3 else [float(n), 1.0, 2.0]) for n in range(900)
    ]
    assert [row[2] for row in search(spark, rows, "vec_id = 2", k=4)] == [1, 4, 5, 7]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert search(spark, rows, "true") == []
