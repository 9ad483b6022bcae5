"""Verify the candidate pairs of a Jaccard join in tasks of bounded size.

Sets are partitioned into blocks, co-locating those that share signatures. Two blocks form a tile if they have a
signature in common, so a frequent signature generates block pairs rather than document pairs. One task per tile finds
the pairs that share a signature and computes their overlap.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, expr, greatest, lit

from skyledger.llm.arrays import Ragged, ranges
from skyledger.llm.components import connected_components
from skyledger.llm.frames import settle
from skyledger.operators.keyed import join_lookup

BLOCK_SHINGLES = 1 << 19

# Each document counts as at least this many shingles, which also bounds the number of documents per block.
_MIN_LOAD = 512
# Up to this many blocks, comparing all pairs is cheaper than first searching them for a large connected component.
_SMALL_BLOCK_COUNT = 8
# Tokens shared by fewer than this many pairs in a tile are counted pair by pair; the rest use matrix multiplication.
_DENSE_PAIRS = 32
_DENSE_COLUMNS = 2048

_SET_COLUMNS = ("doc_id", "copies", "n_shingles", "signatures", "shingles")


@dataclass(frozen=True)
class TiledSimilarityJoin:
    """Match sets with a Jaccard similarity of at least ``percent``, in blocks of about ``block_shingles`` shingles.

    Each set is a row of ``doc_id``, the number of ``copies`` it represents, its size ``n_shingles``, its
    ``signatures``, and those of its ``shingles`` that may also occur in another set.
    """

    percent: int
    block_shingles: int = BLOCK_SHINGLES

    def pairs(self, sets: DataFrame) -> DataFrame:
        """Return each matching pair once, as ``doc_id``, a larger ``other_id`` and their ``similarity``."""
        return self._tiles(sets, _assign_leaders(sets)).applyInArrow(
            lambda rows: _Tile(rows, self.percent).pairs(),
            "doc_id long, other_id long, similarity double",
        )

    def counted_forest(self, sets: DataFrame) -> DataFrame:
        """Return edges (``node``, ``root``) that span the components. Summing ``links`` by node gives its degree."""
        return self._forest(self._tiles(sets, _assign_leaders(sets)))

    def spanning_forest(self, sets: DataFrame) -> DataFrame:
        """Like ``counted_forest``, but skip pairs already known to be connected, so ``links`` is not a valid degree.

        When a leader has many blocks, its sets are partitioned with two different salts and compared only within each
        block. This connects a cluster of near-duplicates (a ``family``) in linear time, after which its members are
        compared only with sets outside it.
        """
        assignments = _assign_leaders(sets)
        skewed = self._with_parts(assignments).filter(col("parts") > _SMALL_BLOCK_COUNT)
        if skewed.isEmpty():
            return self._forest(self._tiles(sets, assignments))
        salted = sets.join(skewed, "doc_id").withColumn(
            "deal", expr("explode(array(1, 2))")
        )
        blocked_sets = salted.withColumn(
            "block", expr("xxhash64(leader, deal, pmod(xxhash64(doc_id, deal), parts))")
        )
        initial_forest = self._forest(
            _group_by_tile(blocked_sets.withColumn("other", col("block")))
        )
        return initial_forest.union(
            self._forest(
                self._tiles(sets, self._with_families(assignments, initial_forest))
            )
        )

    def _forest(self, tiles: GroupedData) -> DataFrame:
        schema = "node long, root long, links long"
        return settle(
            tiles.applyInArrow(lambda rows: _Tile(rows, self.percent).forest(), schema)
        )

    def _with_parts(self, assignments: DataFrame) -> DataFrame:
        """Add ``parts``, the number of blocks that each (leader, family) group is salted into."""
        block_counts = assignments.groupBy("leader", "family").agg(
            ceil(F.sum("load") / self.block_shingles).alias("parts")
        )
        return join_lookup(assignments, block_counts, ["leader", "family"])

    def _with_families(self, assignments: DataFrame, forest: DataFrame) -> DataFrame:
        """Set ``family`` and ``leader`` to the component root for each component large enough to fill a block."""
        components = connected_components(forest.filter("root < node"))
        roots = components.union(
            components.select("root").distinct().select("root", "root")
        ).toDF("doc_id", "root")
        with_roots = assignments.join(roots, "doc_id", "left")
        loads = with_roots.groupBy("root").agg(F.sum("load").alias("load"))
        large_components = loads.filter(col("load") >= self.block_shingles).selectExpr(
            "root", "root AS family"
        )
        with_families = join_lookup(
            with_roots.drop("family"), large_components, ["root"]
        )
        return settle(
            with_families.selectExpr(
                "doc_id", "coalesce(family, leader) AS leader", "load", "family"
            )
        )

    def _tiles(self, sets: DataFrame, assignments: DataFrame) -> GroupedData:
        block_expr = "xxhash64(leader, family, pmod(xxhash64(doc_id), parts)) AS block"
        blocked_sets = settle(
            sets.join(
                self._with_parts(assignments).selectExpr(
                    "doc_id", "family", block_expr
                ),
                "doc_id",
            )
        )
        return _group_by_tile(
            blocked_sets.join(_find_block_pairs(blocked_sets), "block")
        )


def _assign_leaders(sets: DataFrame) -> DataFrame:
    """Return ``leader``, ``load`` and a null ``family`` for each set that shares a signature with another.

    The leader is the smallest id among the set and those it shares a signature with.
    """
    postings = sets.select(
        "doc_id", "n_shingles", explode("signatures").alias("signature")
    )
    signature_stats = postings.groupBy("signature").agg(
        F.min("doc_id").alias("leader"), count("*").alias("holders")
    )
    assignments = (
        join_lookup(
            postings, signature_stats.filter("holders > 1"), ["signature"], "inner"
        )
        .groupBy("doc_id")
        .agg(
            F.min("leader").alias("leader"),
            greatest(F.max("n_shingles"), lit(_MIN_LOAD)).alias("load"),
        )
    )
    return settle(assignments).withColumn("family", lit(None).cast("long"))


def _find_block_pairs(blocked_sets: DataFrame) -> DataFrame:
    """Pair each ``block`` with itself and every ``other`` that shares a signature, excluding same-family pairs."""
    index = blocked_sets.select(
        explode("signatures").alias("signature"), "family", "block"
    ).distinct()
    other_index = index.toDF("other_signature", "other_family", "other")
    # Join blocks to families first, to avoid generating every block pair within a family only to filter them out.
    join_condition = expr(
        "signature = other_signature AND coalesce(family != other_family, true)"
    )
    family_matches = index.join(
        other_index.drop("other").distinct(), join_condition
    ).selectExpr("signature", "other_family AS met", "block")
    block_pairs = family_matches.join(
        other_index, expr("signature = other_signature AND met <=> other_family")
    )
    return block_pairs.select("block", "other").distinct()


def _group_by_tile(sets: DataFrame) -> GroupedData:
    tile_key_exprs = "least(block, other) AS low", "greatest(block, other) AS high"
    return sets.selectExpr(*tile_key_exprs, "block", *_SET_COLUMNS).groupBy(
        "low", "high"
    )


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the matrix of intersection sizes between each set in ``left`` and each set in ``right``."""
    tokens, token_ids = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left_tokens, right_tokens = np.split(token_ids, [len(left.values)])
    left_rows = left.owners()
    right_rows = right.owners()
    right_counts = np.bincount(right_tokens, minlength=len(tokens))
    is_dense = (
        np.bincount(left_tokens, minlength=len(tokens)) * right_counts >= _DENSE_PAIRS
    )

    match_counts = np.where(is_dense, 0, right_counts)[left_tokens]
    postings = right_rows[np.argsort(right_tokens)]
    matched_rows = postings[
        ranges((np.cumsum(right_counts) - right_counts)[left_tokens], match_counts)
    ]
    flat_sizes = np.bincount(
        np.repeat(left_rows, match_counts) * len(right) + matched_rows,
        minlength=len(left) * len(right),
    )
    sizes = flat_sizes.reshape(len(left), len(right))

    columns = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    column_count = int(is_dense.sum())
    for offset in range(0, column_count, _DENSE_COLUMNS):
        width = min(_DENSE_COLUMNS, column_count - offset)
        left_matrix = _build_incidence_matrix(
            left_rows, columns[left_tokens] - offset, len(left), width
        )
        right_matrix = _build_incidence_matrix(
            right_rows, columns[right_tokens] - offset, len(right), width
        )
        sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return sizes


def _build_incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> np.ndarray:
    matrix = np.zeros((height, width), np.float32)
    in_bounds = (columns >= 0) & (columns < width)
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix


class _Tile:
    """Verified matches between two blocks, or within one, stored as row indices ``first`` and ``second``."""

    def __init__(self, rows: pa.Table, percent: int):
        rows = rows.sort_by("doc_id")
        self.ids = rows["doc_id"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        blocks = rows["block"].to_numpy()
        low = rows["low"][0].as_py()
        high = rows["high"][0].as_py()
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        signatures = Ragged.from_arrow(rows["signatures"])
        shingles = Ragged.from_arrow(rows["shingles"])

        candidates = (
            intersection_sizes(signatures.take(left), signatures.take(right)) > 0
        )
        if low == high:
            candidates = np.triu(candidates, 1)
        left_mask = candidates.any(axis=1)
        right_mask = candidates.any(axis=0)
        left, right = left[left_mask], right[right_mask]
        pair_indices = np.nonzero(candidates[np.ix_(left_mask, right_mask)])

        first = left[pair_indices[0]]
        second = right[pair_indices[1]]
        overlap = intersection_sizes(shingles.take(left), shingles.take(right))[
            pair_indices
        ]
        sizes = rows["n_shingles"].to_numpy()
        union = sizes[first] + sizes[second] - overlap
        is_match = 100 * overlap >= percent * union
        self.first = first[is_match]
        self.second = second[is_match]
        self.similarity = overlap[is_match] / union[is_match]

    def pairs(self) -> pa.Table:
        smaller = np.minimum(self.first, self.second)
        larger = np.maximum(self.first, self.second)
        return pa.table(
            {
                "doc_id": self.ids[smaller],
                "other_id": self.ids[larger],
                "similarity": self.similarity,
            }
        )

    def forest(self) -> pa.Table:
        """Return each matched document with its component root (smallest id) and degree, both local to this tile."""
        src = np.concatenate([self.first, self.second])
        dst = np.concatenate([self.second, self.first])
        degrees = np.bincount(src, self.copies[dst], len(self.ids)).astype(np.int64)
        roots = np.arange(len(self.ids))
        while (roots[self.first] != roots[self.second]).any():
            np.minimum.at(roots, src, roots[dst])
            roots = roots[roots]
        return pa.table(
            {"node": self.ids, "root": self.ids[roots], "links": degrees}
        ).filter(degrees > 0)
