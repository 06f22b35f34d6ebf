"""Exact top-k inner product search with norm and partial-sum pruning (after Li et al., 2017).

Each task scans its partition in descending order of vector norm. By Cauchy-Schwarz, a query can
stop once its norm times the next vector's norm falls below its k-th best score. For the remaining
queries, a partial inner product is computed over the leading axes of an SVD basis, which capture
most of it, and the same inequality bounds the residual. Only pairs that pass both bounds are
scored, using exact integer arithmetic.

Queries are broadcast in fixed-size blocks, each requiring one scan of the materialized vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    transform,
    xxhash64,
)

from tillroll.llm.arrays import concat_ranges
from tillroll.llm.shipping import broadcast
from tillroll.llm.tables import draw
from tillroll.scaling.expansion import repartition_evenly
from tillroll.sources.scratch import materialize

QUERY_BLOCK_BYTES = 2**24
# Number of vectors sampled to fit the basis. Affects pruning efficiency only, not the results.
SAMPLE_SIZE = 1024
# Fraction of the sample's squared norm that the leading axes must capture.
LEADING_SHARE = 0.9
# Number of queries and of vectors whose bounds are computed in one matrix multiplication.
TILE = 512
# Bounds are widened by this fraction of the product of the norms to absorb floating-point error.
BOUND_TOLERANCE = 1e-9

_INT64_INFO = np.iinfo(np.int64)
_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, excluding the query's own id.

    Both DataFrames need ``vec_id`` and ``embedding`` columns. Each component x is quantized to
    floor(scale * x), so scores are integers. Returns query_id, rank (1-based), vec_id and score,
    with ties broken by ascending vec_id. A query gets fewer than ``k`` rows if there are not
    enough vectors.

    Rows are skipped if the id or vector is null, or if any component is null, non-finite or
    overflows int64 after scaling. Rows are deduplicated by id, keeping the lexicographically
    greatest vector. Vectors with fewer dimensions are zero-padded. Scores are clamped to int64.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    index = _quantize(vectors, scale).withColumn("length", squared_norm)
    index = materialize(
        index.sortWithinPartitions(desc("length"), "vec_id").drop("length")
    )
    queries = materialize(_quantize(queries, scale))
    query_count, query_dim = _matrix_shape(queries)
    dim = max(_matrix_shape(index)[1], query_dim)

    basis = _Basis.fit(_load(draw(index, SAMPLE_SIZE), dim)[1])
    block_count = max(math.ceil(query_count * dim * 8 / QUERY_BLOCK_BYTES), 1)
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    block_results = []
    for block_id in range(block_count):
        block = _load(
            queries.filter(pmod(xxhash64("vec_id"), block_count) == block_id), dim
        )
        query_broadcast = broadcast(vectors.sparkSession, (basis, block))
        ranked = (
            index.mapInArrow(partial(_search_top_k, query_broadcast, k), _SCORES_SCHEMA)
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )
        block_results.append(materialize(ranked))
        query_broadcast.destroy()
    return reduce(DataFrame.unionByName, block_results)


def _quantize(rows: DataFrame, scale: int) -> DataFrame:
    def fits_int64(component: Column) -> Column:
        return F.abs(component.cast("double") * scale) < 2.0**63

    vector = transform(
        "embedding", lambda component: floor(component.cast("double") * scale)
    )
    valid = rows.filter(isnotnull("vec_id") & forall("embedding", fits_int64))
    repartitioned = repartition_evenly(
        valid.select(col("vec_id").cast("bigint"), "embedding"), "vec_id"
    )
    return repartitioned.groupBy("vec_id").agg(F.max(vector).alias("vector"))


def _matrix_shape(rows: DataFrame) -> tuple[int, int]:
    count, dim = rows.agg(F.count("*"), F.max(array_size("vector"))).first()
    return count, dim or 1


def _load(rows: DataFrame, dim: int) -> tuple[np.ndarray, np.ndarray]:
    table = rows.select("vec_id", "vector").toArrow()
    return table["vec_id"].to_numpy(), _to_matrix(table["vector"].combine_chunks(), dim)


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    matrix = np.zeros(len(vectors) * dim, np.int64)
    flat_indices = concat_ranges(
        np.arange(len(vectors)) * dim, vectors.value_lengths().to_numpy()
    )
    matrix[flat_indices] = vectors.flatten().to_numpy()
    return matrix.reshape(-1, dim)


@dataclass(frozen=True)
class _RotatedVectors:
    """Quantized vectors with their leading SVD coordinates, residual norms and full norms."""

    ids: np.ndarray
    exact: np.ndarray
    leading: np.ndarray
    residual: np.ndarray
    length: np.ndarray


@dataclass(frozen=True)
class _Basis:
    """Orthonormal basis by descending singular value; the first ``depth`` are the leading axes."""

    axes: np.ndarray
    depth: int

    @classmethod
    def fit(cls, sample: np.ndarray) -> "_Basis":
        values = sample.astype(float)
        axes, energy, _ = np.linalg.svd(values.T @ values)
        return cls(
            axes,
            int(np.searchsorted(np.cumsum(energy), LEADING_SHARE * energy.sum())) + 1,
        )

    def tiles(self, ids: np.ndarray, matrix: np.ndarray) -> Iterator[_RotatedVectors]:
        for start in range(0, len(ids), TILE):
            rows = slice(start, start + TILE)
            rotated = matrix[rows].astype(float) @ self.axes
            leading, residual = np.hsplit(rotated, [self.depth])
            norms = (np.linalg.norm(coords, axis=1) for coords in (residual, rotated))
            yield _RotatedVectors(ids[rows], matrix[rows], leading, *norms)


class _TopKTracker:
    """Tracks the running top-k vectors and minimum qualifying score for each query in a tile."""

    def __init__(self, queries: _RotatedVectors, k: int):
        self.queries, self.k = queries, k
        self.threshold = np.full(len(queries.ids), _INT64_INFO.min)
        self.entries = np.empty((3, 0), np.int64)

    def offer(self, tile: _RotatedVectors) -> None:
        rows, columns = self._within_bounds(tile)
        scores = _exact_scores(self.queries, rows, tile, columns)
        candidates = np.stack([rows, tile.ids[columns], scores])
        qualifies = (scores >= self.threshold[rows]) & (
            self.queries.ids[rows] != tile.ids[columns]
        )
        if not qualifies.any():
            return
        rows, ids, scores = entries = np.hstack(
            [self.entries, candidates[:, qualifies]]
        )
        rows, _, scores = entries = entries[:, np.lexsort((ids, ~scores, rows))]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        self.entries = entries[:, rank < self.k]
        self.threshold[rows[rank == self.k - 1]] = scores[rank == self.k - 1]

    def _within_bounds(self, tile: _RotatedVectors) -> tuple[np.ndarray, np.ndarray]:
        queries = self.queries
        norm_bound = queries.length * tile.length.max()
        cutoff = np.where(
            self.threshold == _INT64_INFO.min,
            -np.inf,
            self.threshold - BOUND_TOLERANCE * norm_bound,
        )
        active = np.flatnonzero(norm_bound >= cutoff)
        partial_bound = queries.leading[active] @ tile.leading.T
        partial_bound += np.outer(queries.residual[active], tile.residual)
        rows, columns = np.nonzero(partial_bound >= cutoff[active, None])
        return active[rows], columns

    def batch(self) -> pa.RecordBatch:
        rows, ids, scores = self.entries
        return pa.record_batch(
            {"query_id": self.queries.ids[rows], "vec_id": ids, "score": scores}
        )


def _exact_scores(
    queries: _RotatedVectors,
    rows: np.ndarray,
    tile: _RotatedVectors,
    columns: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    for start in range(0, len(rows), TILE):
        chunk = slice(start, start + TILE)
        scores[chunk] = np.einsum(
            "ij,ij->i", queries.exact[rows[chunk]], tile.exact[columns[chunk]]
        )
    for pair in np.flatnonzero(
        queries.length[rows] * tile.length[columns] > _INT64_INFO.max / 2
    ):
        unclamped_score = (
            queries.exact[rows[pair]].astype(object) @ tile.exact[columns[pair]]
        )
        scores[pair] = min(max(unclamped_score, _INT64_INFO.min), _INT64_INFO.max)
    return scores


def _search_top_k(
    shared: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    basis, query_block = shared.value
    trackers = [_TopKTracker(queries, k) for queries in basis.tiles(*query_block)]
    for batch in batches:
        vectors = _to_matrix(batch["vector"], len(basis.axes))
        for tile in basis.tiles(batch["vec_id"].to_numpy(), vectors):
            for tracker in trackers:
                tracker.offer(tile)
    for tracker in trackers:
        yield tracker.batch()
