"""An exact Jaccard self-join on word shingles, using prefix filtering on token combinations.

1. Identical texts are deduplicated, with the smallest ``doc_id`` as their representative.
2. Every shingle's document frequency is counted, and prefix signatures are computed for each representative. Those with
   too many unique shingles get no signatures and are pruned, which in most corpora is nearly all of them.
3. Representatives of equal size that differ only in unique shingles, such as filled-in templates, are equivalent
   ("twins" in column names). They have the same overlap with every other set, so only one per group is compared.
4. Candidate pairs that share a signature are verified in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, sha2, unhex

from skyledger.llm.arrays import Ragged
from skyledger.llm.components import connected_components
from skyledger.llm.frames import (
    broadcast_if_small,
    settle,
    select_texts,
    exclude_documents,
    deduplicate_documents,
)
from skyledger.llm.prefixes import PrefixScheme
from skyledger.llm.shards import Columns, Lookup, Shards, add_up
from skyledger.llm.tiles import BLOCK_SHINGLES, TiledSimilarityJoin
from skyledger.llm.words import hash_in_batches
from skyledger.operators.keyed import join_lookup

# Frequencies are only used to order the shingles, so a hash collision cannot cause a missed match.
_FREQUENCY_COLLISION_RATE = 1e-3


class JaccardJoin:
    """Find links: pairs of documents whose shingle sets have a Jaccard similarity of at least ``scheme.percent``.

    Words are split on ASCII whitespace, with A-Z lowercased, and shingles are compared by 64-bit hashes. A text with
    fewer than ``shingle_words`` words is a single shingle. A null or wordless text has no shingles and never matches.
    Rows with a null ``doc_id`` are ignored. For a duplicate ``doc_id``, the text with the smallest SHA-256 is used.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        scheme: PrefixScheme = PrefixScheme(),
        block_shingles: int = BLOCK_SHINGLES,
    ):
        texts = (
            select_texts(docs)
            .filter("doc_id IS NOT NULL")
            .withColumn("digest", unhex(sha2("text", 256)))
        )
        self._tiling = TiledSimilarityJoin(scheme.percent, block_shingles)
        self._members = settle(_find_exact_duplicates(texts))
        representatives = self._members.filter("doc_id = representative").select(
            "doc_id", "digest", "copies"
        )
        self._sets = settle(
            _build_set_signatures(
                Shards.of(texts).including(representatives), shingle_words, scheme
            )
        )
        self._candidates = self._sets.filter("size(signatures) > 0")

    def members(self) -> DataFrame:
        """Return each ``doc_id`` with its ``representative``, the smallest id that has the same text."""
        return self._members.select("doc_id", "representative")

    def pairs(self) -> DataFrame:
        """Return each linked pair of representatives once: ``doc_id``, a larger ``other_id`` and ``similarity``."""
        return self._tiling.pairs(self._candidates)

    def classes(self) -> DataFrame:
        """Return each document's ``n_shingles``, ``component_id`` (the smallest reachable id) and ``n_links``.

        Links are counted within tiles, including those to exact duplicates and equivalent sets, and only a spanning
        forest is shuffled.
        """
        return self._classes(self._tiling.counted_forest)

    def components(self) -> DataFrame:
        """Return ``classes`` without ``n_links``, avoiding all-pairs comparison in large near-duplicate clusters."""
        return self._classes(self._tiling.spanning_forest).drop("n_links")

    def _classes(self, build_forest: Callable[[DataFrame], DataFrame]) -> DataFrame:
        grouped_sets = _group_equivalent_sets(self._candidates, self._tiling.percent)
        forest = build_forest(
            grouped_sets.filter("doc_id = node").withColumn(
                "copies", col("twin_copies")
            )
        )
        nodes = (
            forest.drop("root")
            .unionByName(
                connected_components(forest.filter("root < node")),
                allowMissingColumns=True,
            )
            .groupBy("node")
            .agg(F.sum("links").alias("links"), F.min("root").alias("root"))
        )
        link_counts = join_lookup(
            grouped_sets.select("doc_id", "node", "twin_links"), nodes, ["node"]
        ).selectExpr(
            "doc_id",
            "coalesce(root, node) AS root",
            "coalesce(links, 0) + twin_links AS links",
        )
        set_stats = self._sets.select("doc_id", "n_shingles").join(
            link_counts.filter("links > 0"), "doc_id", "left"
        )
        representative_stats = set_stats.withColumnRenamed("doc_id", "representative")
        return join_lookup(
            self._members, representative_stats, ["representative"]
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "IF(n_shingles = 0, doc_id, coalesce(root, representative)) AS component_id",
            "IF(n_shingles = 0, 0, copies - 1 + coalesce(links, 0)) AS n_links",
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, scheme: PrefixScheme = PrefixScheme()
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each connected component, plus rows with a null id.

    Rows with the same id and text are deduplicated.
    """
    components = JaccardJoin(docs, shingle_words, scheme).components()
    return exclude_documents(
        deduplicate_documents(docs), components.filter("doc_id != component_id")
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    digests = texts.groupBy("doc_id").agg(F.min("digest").alias("digest"))
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("representative"), F.count("*").alias("copies")
    )
    return join_lookup(digests, groups, ["digest"])


def _group_equivalent_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Group equivalent sets, adding the group's smallest id (``node``), its total copies and each set's links in it."""
    groups = sets.groupBy("profile", "n_shingles").agg(
        F.min("doc_id").alias("node"),
        F.sum("copies").alias("twin_copies"),
        F.count("*").alias("twins"),
    )
    meets_threshold = (
        f"100L * size(shingles) >= {percent} * (2 * n_shingles - size(shingles))"
    )
    return (
        sets.join(
            broadcast_if_small(groups.filter("twins > 1").drop("twins")),
            ["profile", "n_shingles"],
            "left",
        )
        .withColumns(
            {
                "node": coalesce("node", "doc_id"),
                "twin_copies": coalesce("twin_copies", "copies"),
            }
        )
        .withColumn(
            "twin_links", expr(f"IF({meets_threshold}, twin_copies - copies, 0)")
        )
    )


class _ShardSets:
    """The shingle sets of a shard's representatives, identified by the rows with non-null ``copies``."""

    def __init__(self, shard: pa.Table, shingle_words: int, bits: int):
        row_indices, copies = {}, {}
        columns = (shard[name].to_pylist() for name in ("doc_id", "digest", "copies"))
        for row, (doc_id, digest, count) in enumerate(zip(*columns)):
            if count is None:
                row_indices[doc_id, digest] = row
            else:
                copies[doc_id, digest] = count
        self.ids = np.array([doc_id for doc_id, _ in copies], np.int64)
        self.copies = np.array(list(copies.values()), np.int64)
        texts = shard["text"].take(
            np.array([row_indices[key] for key in copies], np.int64)
        )
        self.sets = hash_in_batches(
            texts, lambda words: words.shingle_sets(shingle_words)
        )
        self.keys = self.sets.values >> (64 - bits)


def _build_set_signatures(
    shards: Shards, shingle_words: int, scheme: PrefixScheme
) -> DataFrame:
    """Return every representative with the size of its shingle set.

    Join candidates also get prefix signatures, the ``shingles`` they share with other documents, and a digest of
    those shingles as ``profile``.
    """
    bits = shards.key_bits(_FREQUENCY_COLLISION_RATE)

    def build_lookups(shard: pa.Table) -> list[Lookup]:
        keys, counts = np.unique(
            _ShardSets(shard, shingle_words, bits).keys, return_counts=True
        )
        return [Lookup(keys, bits, [counts])]

    def compute_signatures(
        shard: pa.Table, lookup_results: dict[int, Columns]
    ) -> pa.Table:
        shard_sets = _ShardSets(shard, shingle_words, bits)
        sets, (totals,) = shard_sets.sets, lookup_results.get(
            0, [np.empty(0, np.int64)]
        )
        frequencies = Ragged(
            totals[np.unique(shard_sets.keys, return_inverse=True)[1]], sets.bounds
        )
        candidate_mask = (sets.sizes > 0) & (
            sets.sums(frequencies.values > 1) >= scheme.least_overlap(sets.sizes)
        )
        signatures = [
            scheme.signatures(sets[i], frequencies[i]) if eligible else sets.values[:0]
            for i, eligible in enumerate(candidate_mask)
        ]
        shared = sets.keep(
            np.repeat(candidate_mask, sets.sizes) & (frequencies.values > 1)
        )
        profiles = [
            blake2b(shared[i], digest_size=16).digest() if eligible else None
            for i, eligible in enumerate(candidate_mask)
        ]
        return pa.table(
            {
                "doc_id": shard_sets.ids,
                "copies": shard_sets.copies,
                "n_shingles": sets.sizes,
                "signatures": Ragged.from_rows(signatures, np.uint64).to_arrow(),
                "shingles": shared.to_arrow(),
                "profile": pa.array(profiles, pa.binary()),
            }
        )

    schema = "doc_id long, copies long, n_shingles long, signatures array<long>, shingles array<long>, profile binary"
    return shards.resolve(
        shards.pool(build_lookups, add_up), compute_signatures, schema
    )
