import numpy as np
import pytest

from innledger.functions.rows import create_small_dataframe
from innledger.llm import neighbours, queries
from tests.llm.building import with_clashing_columns

NAN, INFINITY = float("nan"), float("inf")


def table(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    )


def recall(results: list, matrix: np.ndarray, query_ids: range, k: int) -> float:
    """Validate the scores and ranking, then return recall@k against an exact search."""
    hits = 0
    for query_id in query_ids:
        top_k = sorted(row for row in results if row.query_id == query_id)
        scores = matrix @ matrix[query_id]
        scores[query_id] = -np.inf
        assert [row.rank for row in top_k] == list(range(1, k + 1))
        assert [row.score for row in top_k] == pytest.approx(
            [scores[row.vec_id] for row in top_k]
        )
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in top_k} & set(np.argsort(-scores)[:k].tolist())
        )
    return hits / k / len(query_ids)


@pytest.mark.parametrize(("degrees", "quantile"), [(1, 3.841), (2, 5.991), (8, 15.507)])
def test_chi_square_quantiles_match_reference_values(degrees, quantile):
    assert neighbours.chi_square_quantile(0.95, degrees) == pytest.approx(
        quantile, abs=1e-3
    )


def test_early_termination_skips_most_of_clustered_index():
    rng = np.random.default_rng(17)
    matrix = rng.standard_normal((100, 64)).repeat(100, 0) + 0.1 * rng.standard_normal(
        (10_000, 64)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    index = neighbours.ProjectedIndex(np.arange(10_000), matrix, projections=8, seed=1)
    stopping_threshold = neighbours.chi_square_quantile(0.97, 8)
    top_k = index.search(np.full(100, -1), matrix[::100], 10, stopping_threshold)
    exact_kth_scores = np.sort(matrix[::100] @ matrix.T)[:, [-10]]
    assert (top_k.scores >= exact_kth_scores - 1e-12).mean() >= 0.95
    assert top_k.verified < 0.1 * 100 * 10_000


def test_recall_with_varying_norms_across_shards_and_blocks(spark):
    rng = np.random.default_rng(18)
    matrix = rng.standard_normal((4000, 16)) * rng.lognormal(0, 0.5, (4000, 1))
    vectors_df = table(spark, enumerate(matrix.tolist()))
    queries_df = vectors_df.filter("vec_id % 40 = 0")
    results = neighbours.find_nearest_neighbours(
        vectors_df, queries_df, k=10, tile_components=16_000
    ).collect()
    assert recall(results, matrix, range(0, 4000, 40), 10) >= 0.95


def test_breaks_ties_by_smallest_id_among_duplicate_vectors(spark):
    vectors_df = table(spark, [(n, [0.1, 0.7, 0.3]) for n in range(3000)])
    result_df = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (1, 2000)"), k=3
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 2, 3, 0, 1, 2]


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [-INFINITY, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [(10, [1.0, 2.0]), (11, [-1.0, 0.0]), (11, [-1.0, 0.0]), (11, [5.0, 0.0])]
    vectors_df = table(spark, [*enumerate(invalid), *rows, (None, [1.0, 1.0])])
    results = neighbours.find_nearest_neighbours(vectors_df, vectors_df).collect()
    assert sorted(results) == [(10, 1, 11, -1.0), (11, 1, 10, -1.0)]
    assert (
        neighbours.find_nearest_neighbours(table(spark, []), vectors_df).collect() == []
    )
    assert (
        neighbours.find_nearest_neighbours(vectors_df, table(spark, [])).collect() == []
    )


def test_recall_on_embeddings_table(spark, data_dir):
    rows = sorted(queries.read_table(spark, data_dir, "embeddings").collect())
    results = queries.embedding_neighbours(spark, data_dir).collect()
    matrix = np.array([row.embedding for row in rows])
    assert recall(results, matrix, range(0, len(rows), 20), 20) >= 0.95
