"""Exact top-k inner product search with norm and coordinate pruning (LEMP; Teflioudi et al., 2015).

An inner product is the product of the two norms and the cosine similarity. Given a lower bound on a query's k-th best
score, a bucket of vectors with similar norms can only contribute vectors whose cosine is at least that bound divided by
the two norms. If this local threshold exceeds 1, the bucket and all buckets with smaller norms are skipped. If it is
high, it restricts each coordinate of a candidate to a narrow interval; otherwise only norm pruning applies. The
remaining candidates are scored exactly.

The same pruning is applied across Spark tasks. Vectors are partitioned by norm (the ``shelf`` column), each query gets
an initial threshold from the largest-norm vectors, and query blocks are routed only to partitions that can reach it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    lit,
    log2,
)

from skyledger.llm.arrays import Ragged, ranges
from skyledger.llm.frames import settle
from skyledger.operators.keyed import deduplicate_by_key, get_top_n_per_key

# Norms are binned into classes spanning a factor of 2 ** (1 / 8), so finite doubles yield at most 8,400 classes.
_CLASSES_PER_OCTAVE = 8
_MIN_NORM = 1e-150
# Bounds are relaxed by this tolerance so that rounding errors never prune a tie.
_PRUNING_TOLERANCE = 1e-7
_FOCUS_COORDINATES = 4
# Apply coordinate pruning when a query's intervals are expected to retain less than this fraction of a bucket.
_SELECTIVITY_THRESHOLD = 0.25
# Above this candidate density, one matrix multiplication is cheaper than gathering individual pairs.
_DENSITY_THRESHOLD = 0.03

_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchLayout:
    """Approximate numbers of vectors per task, queries per task and vectors per pruning bucket."""

    shelf_vectors: int = 16_384
    block_queries: int = 1_024
    bucket_vectors: int = 1_024


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_own: bool = True,
    layout: SearchLayout = SearchLayout(),
) -> DataFrame:
    """Return each query's ``k`` largest inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``; ``exclude_own`` excludes the vector with the query's own id. Ties are
    broken by the smaller id. Scores are doubles, so integer inputs are exact up to ``2 ** 53``, and vectors with fewer
    dimensions are zero-padded. Rows with a null id, vector or component, or a non-finite norm, are dropped. Rows are
    deduplicated by id, keeping the smallest embedding in sort order.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    vectors = settle(_clean_vectors(vectors))
    queries = settle(_clean_vectors(queries))
    partitioned, partition_max_norms = _partition_by_norm(vectors, layout.shelf_vectors)
    seed_vectors = (
        vectors.orderBy(desc("length"), "vec_id")
        .limit(layout.bucket_vectors + k)
        .toArrow()
    )
    num_blocks = max(1, -(-queries.count() // layout.block_queries))

    def add_thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), layout.block_queries):
                block = batch.slice(start, layout.block_queries)
                top_k = _RunningTopK(
                    block, np.full(len(block), -np.inf), k, exclude_own
                )
                top_k.search(seed_vectors, layout.bucket_vectors)
                fanout = pa.array(
                    np.searchsorted(
                        -partition_max_norms, -top_k.least_useful_lengths(), "right"
                    )
                )
                yield block.append_column(
                    "threshold", pa.array(top_k.thresholds)
                ).append_column("reach", fanout)

    def search_partition(block: pa.Table, partition: pa.Table) -> pa.Table:
        top_k = _RunningTopK(block, block["threshold"].to_numpy(), k, exclude_own)
        top_k.search(partition, layout.bucket_vectors)
        return top_k.hits()

    routed_queries = (
        queries.mapInArrow(
            add_thresholds, f"{queries.schema.toDDL()}, threshold double, reach long"
        )
        .filter("reach > 0")
        .selectExpr(
            "*",
            "explode(sequence(0L, reach - 1)) AS shelf",
            f"pmod(xxhash64(vec_id), {num_blocks}) AS block",
        )
    )
    replicated_vectors = partitioned.selectExpr(
        "*", f"explode(sequence(0L, {num_blocks - 1}L)) AS block"
    )
    cogrouped = routed_queries.groupBy("shelf", "block").cogroup(
        replicated_vectors.groupBy("shelf", "block")
    )
    hits = cogrouped.applyInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )
    ranked = get_top_n_per_key(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    with_norm = typed.withColumn(
        "length", expr("sqrt(aggregate(embedding, 0D, (total, x) -> total + x * x))")
    )
    valid = with_norm.filter("vec_id IS NOT NULL AND length < double('Infinity')")
    return deduplicate_by_key(valid, ["vec_id"], ["embedding"])


def _partition_by_norm(
    vectors: DataFrame, partition_size: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the vectors with partition ids, and an upper bound on each partition's norms.

    Partitions are numbered by descending norm class, and large classes are salted across several partitions.
    """
    binned = vectors.withColumn(
        "class", floor(log2(greatest("length", lit(_MIN_NORM))) * _CLASSES_PER_OCTAVE)
    )
    num_partitions = ceil(count("*") / partition_size)
    class_stats = binned.groupBy("class").agg(
        num_partitions.alias("parts"), F.max("length").alias("top")
    )
    classes = class_stats.toArrow().sort_by([("class", "descending")])
    salt_counts = classes["parts"].to_numpy()
    class_offsets = classes.drop_columns("top").append_column(
        "first", pa.array(np.cumsum(salt_counts) - salt_counts)
    )
    lookup = vectors.sparkSession.createDataFrame(
        class_offsets, "class long, parts long, first long"
    )
    partitioned = binned.join(broadcast(lookup), "class").selectExpr(
        "vec_id",
        "embedding",
        "length",
        "first + pmod(xxhash64(vec_id), parts) AS shelf",
    )
    return partitioned, np.repeat(classes["top"].to_numpy(), salt_counts)


def _to_matrix(vectors: Ragged, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims))
    matrix[vectors.owners(), ranges(np.zeros_like(vectors.sizes), vectors.sizes)] = (
        vectors.values
    )
    return matrix


def feasible_intervals(
    coordinates: np.ndarray, cosines: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the coordinate bounds that a unit vector must satisfy to reach ``cosines`` with a unit query.

    ``coordinates`` are the query's. The two vectors' angles to an axis differ by at most the angle between them.
    """
    axis_angle = np.arccos(np.clip(coordinates, -1, 1))
    max_angle = np.arccos(np.clip(cosines, -1, 1))
    return (
        np.cos(np.minimum(axis_angle + max_angle, np.pi)) - _PRUNING_TOLERANCE,
        np.cos(np.maximum(axis_angle - max_angle, 0)) + _PRUNING_TOLERANCE,
    )


def find_bucket_candidates(
    queries: np.ndarray, min_norms: np.ndarray, bucket: np.ndarray
) -> np.ndarray:
    """Return a mask of the bucket vectors that may reach each query's threshold.

    ``min_norms`` expresses each threshold as the norm required at a cosine similarity of 1.
    """
    norms = np.linalg.norm(bucket, axis=1)
    candidates = norms >= min_norms[:, None]
    # A bound derived from the bucket's maximum norm holds for smaller norms only if the threshold is positive.
    prunable_idx = np.flatnonzero(min_norms > 0)
    unit_vectors = bucket / np.maximum(norms, _MIN_NORM)[:, None]
    unit_queries = queries[prunable_idx] / np.linalg.norm(
        queries[prunable_idx], axis=1, keepdims=True
    )
    focus_dims = np.argsort(-np.abs(unit_queries), axis=1)[:, :_FOCUS_COORDINATES]
    cosines = min_norms[prunable_idx, None] / norms.max()
    low, high = feasible_intervals(
        np.take_along_axis(unit_queries, focus_dims, axis=1), cosines
    )

    dim_min = unit_vectors.min(axis=0)[focus_dims]
    dim_max = unit_vectors.max(axis=0)[focus_dims]
    overlap_ratio = (
        np.minimum(high, dim_max) - np.maximum(low, dim_min) + _PRUNING_TOLERANCE
    ) / (dim_max - dim_min + _PRUNING_TOLERANCE)
    is_selective = overlap_ratio.clip(0, 1).prod(axis=1) < _SELECTIVITY_THRESHOLD
    for dims, lower, upper in zip(
        focus_dims[is_selective].T, low[is_selective].T, high[is_selective].T
    ):
        values = unit_vectors.T[dims]
        candidates[prunable_idx[is_selective]] &= (values >= lower[:, None]) & (
            values <= upper[:, None]
        )
    return candidates


class _RunningTopK:
    """Tracks the top ``k`` results for a block of queries and the score ``thresholds`` that new results must meet."""

    def __init__(
        self,
        queries: pa.Table | pa.RecordBatch,
        thresholds: np.ndarray,
        k: int,
        exclude_own: bool,
    ):
        self.thresholds = thresholds.copy()
        self._ids = queries["vec_id"].to_numpy()
        self._lengths = queries["length"].to_numpy()
        self._vectors = Ragged.from_arrow(queries["embedding"])
        self._k, self._exclude_own = k, exclude_own
        self._best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))

    def least_useful_lengths(self) -> np.ndarray:
        """Return the minimum norm that a vector parallel to each query needs to reach its threshold."""
        return (
            np.maximum(self.thresholds, 0)
            / np.maximum(self._lengths, _MIN_NORM)
            * (1 - _PRUNING_TOLERANCE)
        )

    def hits(self) -> pa.Table:
        rows, ids, scores = self._best
        return pa.table([self._ids[rows], ids, scores], schema=_HIT_SCHEMA)

    def search(self, partition: pa.Table, bucket_size: int) -> None:
        partition = partition.sort_by([("length", "descending")])
        ids = partition["vec_id"].to_numpy()
        norms = partition["length"].to_numpy()
        vectors = Ragged.from_arrow(partition["embedding"])
        num_dims = max(vectors.sizes.max(initial=1), self._vectors.sizes.max(initial=1))
        queries = _to_matrix(self._vectors, num_dims)
        matrix = _to_matrix(vectors, num_dims)
        for start in range(0, len(partition), bucket_size):
            min_norms = self.least_useful_lengths()
            rows = np.flatnonzero(min_norms <= norms[start])
            if not len(rows):
                return
            bucket = slice(start, start + bucket_size)
            candidates = find_bucket_candidates(
                queries[rows], min_norms[rows], matrix[bucket]
            )
            if self._exclude_own:
                candidates &= self._ids[rows, None] != ids[bucket]
            query_idx, vec_idx, scores = self._verify(
                queries[rows], self.thresholds[rows], matrix[bucket], candidates
            )
            self._admit(rows[query_idx], ids[bucket][vec_idx], scores)

    @staticmethod
    def _verify(
        queries: np.ndarray,
        thresholds: np.ndarray,
        bucket: np.ndarray,
        candidates: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, vector indices and scores of the candidates that meet their query's threshold."""
        if np.count_nonzero(candidates) > _DENSITY_THRESHOLD * candidates.size:
            products = queries @ bucket.T
            query_idx, vec_idx = np.nonzero(
                candidates & (products >= thresholds[:, None])
            )
            return query_idx, vec_idx, products[query_idx, vec_idx]
        query_idx, vec_idx = np.nonzero(candidates)
        scores = np.einsum("ij,ij->i", queries[query_idx], bucket[vec_idx])
        meets_threshold = scores >= thresholds[query_idx]
        return (
            query_idx[meets_threshold],
            vec_idx[meets_threshold],
            scores[meets_threshold],
        )

    def _admit(self, *new_hits: np.ndarray) -> None:
        rows, ids, scores = map(np.concatenate, zip(self._best, new_hits))
        order = np.lexsort((ids, -scores, rows))
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(rows[order], rows[order])
        top_idx = order[ranks <= self._k]
        kth_idx = order[ranks == self._k]
        self.thresholds[rows[kth_idx]] = scores[kth_idx]
        self._best = (rows[top_idx], ids[top_idx], scores[top_idx])
