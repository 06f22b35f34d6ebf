"""Test that pruned top-k inner product search matches brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from tests.comparison import rows_of
from tests.llm.builders import with_extra_columns
from tillroll.llm import inner_products
from tillroll.llm.inner_products import top_inner_products
from tillroll.sources.tables import create_small_dataframe


def search(spark, rows, queries, k):
    input_dfs = [
        with_extra_columns(
            create_small_dataframe(
                spark, data, "vec_id bigint, embedding array<double>"
            ),
            "vector",
        )
        for data in (rows, queries)
    ]
    return sorted(rows_of(top_inner_products(*input_dfs, k=k)))


def brute_force(rows, queries, k):
    def quantize(pairs):
        return [
            (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in pairs
        ]

    results, rows = [], quantize(rows)
    for query_id, query in quantize(queries):
        scores = [
            (
                -min(
                    max(sum(a * b for a, b in zip(query, vector)), -(2**63)), 2**63 - 1
                ),
                vec_id,
            )
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(results)


def random_vectors(count):
    """Generate vectors with widely varying norms and variance concentrated in a few directions."""
    rng = np.random.default_rng(0)
    rotation, _ = np.linalg.qr(rng.normal(size=(12, 12)))
    samples = rng.normal(size=(count, 12)) * 0.6 ** np.arange(12)
    return samples @ rotation * rng.lognormal(size=(count, 1))


def test_multiple_blocks_with_many_ties_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "QUERY_BLOCK_BYTES", 2000)
    monkeypatch.setattr(inner_products, "SAMPLE_SIZE", 30)
    vectors = random_vectors(6000)
    vectors[::3] = 20 * vectors[1]
    rows = list(enumerate(vectors.tolist()))
    assert search(spark, rows, rows[::100], 10) == brute_force(rows, rows[::100], 10)


def test_bounds_prune_most_candidates_before_exact_scoring():
    vectors = np.floor(1024 * random_vectors(4000)).astype(np.int64)
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    basis = inner_products._Basis.fit(vectors)
    ids = np.arange(4000)
    tracker = inner_products._TopKTracker(
        next(basis.tiles(ids[::40], vectors[::40])), 10
    )
    first_tile, *remaining_tiles = basis.tiles(ids, vectors)
    tracker.offer(first_tile)
    assert basis.depth < 6
    assert (
        sum(len(tracker._within_bounds(tile)[0]) for tile in remaining_tiles)
        < 0.01 * 100 * 4000
    )


@pytest.mark.parametrize("k", [2, 20])
def test_handles_edge_case_rows(spark, k):
    valid_rows = [
        (-1, [1.0, -0.0001]),
        (0, [0.0, 0.0]),
        (1, []),
        (2, [0.5, 0.25, 9.0]),
        (3, [1e6 + 0.001, 2e6]),
        (4, [1e6, 2e6 + 0.0005]),
        (5, [1e12, -1e12]),
        (6, [-1e12, 1e12]),
    ]
    invalid_vectors = [None, [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], [1e30, 1.0]]
    rows = [
        *valid_rows,
        valid_rows[0],
        (2, [0.1]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    assert search(spark, rows, rows, k) == brute_force(valid_rows, valid_rows, k)


def test_empty_inputs_and_single_vector_return_no_matches(spark):
    single_row = [(0, [1.0])]
    assert search(spark, [], single_row, 3) == search(spark, single_row, [], 3) == []
    assert search(spark, single_row, single_row, 3) == []
