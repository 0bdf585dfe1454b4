"""Approximate maximum inner product search using a kd-tree over Gaussian random projections.

An extra coordinate maps all vectors onto a sphere, where the largest inner product corresponds to
the smallest distance. Under m Gaussian projections, the ratio of projected to true squared distance
is chi-square with m degrees of freedom. Each query therefore verifies its projected neighbours,
nearest leaves first, and stops once any point closer than its k-th neighbour would have been found
with the requested confidence
(Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries", 2014).
"""

from dataclasses import dataclass
from math import ceil, exp, lgamma, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from innledger.operators.keys import repartition_for_compute

LEAF_SIZE = 256
QUERY_BATCH_SIZE = 2048
PAIR_BATCH_SIZE = 1 << 13
# Approximate number of vector components per task, on each of the index and query sides.
TILE_COMPONENTS = 1 << 21
TILE_KEY = ("dimension", "shard", "block")
# Floating-point error allowed in matrix product scores, relative to the maximum possible score.
ROUNDING_TOLERANCE = 1e-12
NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 0.97,
    projections: int = 8,
    seed: int = 42,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query by inner product.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank``,
    ``vec_id`` and the exact ``score``. Each true neighbour is found with probability at least
    ``confidence``. A query never matches its own id and returns all candidates if there are fewer
    than ``k``. Ties are broken by ``vec_id``.

    Vectors are indexed in shards of bounded size, and every shard is searched by every query
    block. Rows with a null id are dropped, as are vectors that are null, all zero or have a null
    or non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated
    by id, keeping the lexicographically smallest vector.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError("k must be positive and confidence between 0 and 1")
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    num_shards, num_blocks = (
        ceil((df.agg(F.sum(size("embedding"))).first()[0] or 1) / tile_components)
        for df in (vectors, queries)
    )
    num_blocks = max(
        num_blocks,
        ceil(vectors.sparkSession.sparkContext.defaultParallelism / num_shards),
    )
    chi2_threshold = chi_square_quantile(confidence, projections)

    def search_tile(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
        results = [NEIGHBOUR_SCHEMA.empty_table()]
        if len(vector_table) and len(query_table):
            index = ProjectedIndex(
                *_limit_duplicate_vectors(*_matrix(vector_table), k + 1),
                projections,
                seed
            )
            ids, matrix = _matrix(query_table)
            for start in range(0, len(ids), QUERY_BATCH_SIZE):
                batch = slice(start, start + QUERY_BATCH_SIZE)
                top_k = index.search(ids[batch], matrix[batch], k, chi2_threshold)
                query_idx, rank_idx = np.nonzero(top_k.scores > -np.inf)
                columns = (
                    ids[batch][query_idx],
                    top_k.ids[query_idx, rank_idx],
                    top_k.scores[query_idx, rank_idx],
                )
                results.append(pa.table(list(columns), schema=NEIGHBOUR_SCHEMA))
        return pa.concat_tables(results)

    vector_tiles = _assign_tiles(
        vectors, "shard", num_shards, "block", num_blocks
    ).groupBy(*TILE_KEY)
    query_tiles = _assign_tiles(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy(*TILE_KEY)
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        vector_tiles.cogroup(query_tiles)
        .applyInArrow(search_tile, "query_id long, vec_id long, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return df.where(is_valid)


def _assign_tiles(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Deduplicate and hash-bucket rows by id, replicating each for every bucket of the other side."""
    deduplicated = df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    tiles = deduplicated.select(
        # Re-alias to avoid an ambiguous self-join when queries and vectors share a source table.
        col("vec_id").cast("long").alias("vec_id"),
        "embedding",
        size("embedding").alias("dimension"),
        pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int").alias(bucket_col),
        explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
    )
    return repartition_for_compute(tiles, *TILE_KEY)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids and the corresponding embedding matrix."""
    table = table.sort_by("vec_id")
    components = (
        table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    )
    return table["vec_id"].to_numpy(), components.reshape(len(table), -1)


def _limit_duplicate_vectors(
    ids: np.ndarray, matrix: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``max_copies`` smallest ids per distinct vector, as the rest lose the tie-break."""
    vector_bytes = pd.Series([row.tobytes() for row in matrix])
    keep_mask = (
        vector_bytes.groupby(vector_bytes, sort=False).cumcount() < max_copies
    ).to_numpy()
    return ids[keep_mask], matrix[keep_mask]


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    low, high = 0.0, 2.0 * degrees_of_freedom + 100
    shapes = [degrees_of_freedom / 2 + term for term in range(int(2 * high))]
    while high - low > 1e-9:
        half_mid = (low + high) / 4
        cdf = sum(
            exp(shape * log(half_mid) - half_mid - lgamma(shape + 1))
            for shape in shapes
        )
        low, high = (2 * half_mid, high) if cdf < probability else (low, 2 * half_mid)
    return high


@dataclass
class TopKNeighbours:
    """Running top-k ids and scores per query, in rank order, and the number of verified pairs."""

    ids: np.ndarray
    scores: np.ndarray
    verified: int = 0

    def add(self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_rows = np.unique(query_rows)
        k = self.ids.shape[1]
        query_rows = np.append(query_rows, updated_rows.repeat(k))
        ids = np.append(ids, self.ids[updated_rows])
        scores = np.append(scores, self.scores[updated_rows])
        order = np.lexsort((ids, -scores, query_rows))
        top_k_idx = order[
            np.searchsorted(query_rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        self.ids[updated_rows], self.scores[updated_rows] = (
            ids[top_k_idx],
            scores[top_k_idx],
        )


class ProjectedIndex:
    """A kd-tree over projected vectors, represented by its leaves and their bounding boxes."""

    def __init__(
        self, ids: np.ndarray, matrix: np.ndarray, projections: int, seed: int
    ):
        self._ids, self._matrix = ids, matrix
        norms = np.linalg.norm(matrix, axis=1)
        self._radius = norms.max()
        self._axes = np.random.default_rng(seed).standard_normal(
            (matrix.shape[1] + 1, projections)
        )
        extra_coordinate = np.sqrt(1 - (norms / self._radius) ** 2)
        self._points = (
            np.column_stack([matrix / self._radius, extra_coordinate]) @ self._axes
        )
        self._leaves = self._split(np.arange(len(ids)))

    def _split(self, rows: np.ndarray) -> list[np.ndarray]:
        """Recursively split ``rows`` into leaves at the median of the widest dimension."""
        if len(rows) <= LEAF_SIZE:
            return [rows]
        points, mid = self._points[rows], len(rows) // 2
        rows = rows[np.argpartition(points[:, np.ptp(points, axis=0).argmax()], mid)]
        return self._split(rows[:mid]) + self._split(rows[mid:])

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int, chi2_threshold: float
    ) -> TopKNeighbours:
        """Scan leaves nearest first for all queries in lockstep, with per-query early stopping."""
        norms = np.linalg.norm(queries, axis=1)
        points = queries / norms[:, None] @ self._axes[:-1]
        max_scores = norms * self._radius
        leaf_distances = np.column_stack(
            [self._squared_gaps(points, leaf) for leaf in self._leaves]
        )
        top_k = TopKNeighbours(
            np.zeros((len(ids), k), np.int64), np.full((len(ids), k), -np.inf)
        )

        for next_leaf in leaf_distances.argsort(axis=1, kind="stable").T:
            score_cutoff = top_k.scores[:, -1] - ROUNDING_TOLERANCE * max_scores
            distance_cutoff = chi2_threshold * (2 - 2 * score_cutoff / max_scores)
            active = np.flatnonzero(
                leaf_distances[np.arange(len(ids)), next_leaf] <= distance_cutoff
            )
            if not len(active):
                break
            pairs = []
            for leaf in np.unique(next_leaf[active]):
                query_rows = active[next_leaf[active] == leaf]
                vector_rows = self._leaves[leaf]
                candidates = _squared_distances(
                    points[query_rows], self._points[vector_rows]
                )
                candidates = (candidates <= distance_cutoff[query_rows, None]) & (
                    ids[query_rows, None] != self._ids[vector_rows]
                )
                vector_rows = vector_rows[candidates.any(axis=0)]
                candidates = candidates[:, candidates.any(axis=0)]
                top_k.verified += np.count_nonzero(candidates)
                candidates &= (
                    queries[query_rows] @ self._matrix[vector_rows].T
                    >= score_cutoff[query_rows, None]
                )
                query_idx, vector_idx = np.nonzero(candidates)
                pairs.append((query_rows[query_idx], vector_rows[vector_idx]))
            query_rows, vector_rows = np.hstack(pairs)
            top_k.add(
                query_rows,
                self._ids[vector_rows],
                self._scores(queries, query_rows, vector_rows),
            )
        return top_k

    def _squared_gaps(self, points: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        leaf_points = self._points[leaf]
        return (
            (points - points.clip(leaf_points.min(axis=0), leaf_points.max(axis=0)))
            ** 2
        ).sum(axis=1)

    def _scores(
        self, queries: np.ndarray, query_rows: np.ndarray, vector_rows: np.ndarray
    ) -> np.ndarray:
        """Compute inner products in a fixed summation order, so identical vectors tie exactly."""
        scores = np.empty(len(vector_rows))
        for start in range(0, len(vector_rows), PAIR_BATCH_SIZE):
            batch = slice(start, start + PAIR_BATCH_SIZE)
            scores[batch] = (
                queries[query_rows[batch]] * self._matrix[vector_rows[batch]]
            ).sum(axis=1)
        return scores


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
