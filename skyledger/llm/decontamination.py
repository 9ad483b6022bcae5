"""Benchmark decontamination using size-partitioned MinHash containment search.

A short benchmark item has near-zero Jaccard similarity with a long document that contains it, so no single sketch size
suits all documents. As in LSH Ensemble (Zhu et al., 2016), documents are partitioned by size and the search is tuned to
each partition's upper bound. Sketches are one-permutation MinHashes: the leading bits of a shingle hash select a bin,
and each bin keeps its minimum. Each partition uses the fewest bins, with a matching-bin threshold per item, that keep
the false negative rate below a given bound. Candidate pairs are verified against their full shingle sets.

Items are shingled on the executors. If the benchmark is small, its index is broadcast to avoid shuffling the corpus.
Otherwise the sketches of both sides are joined, so that no process has to hold the whole benchmark in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, monotonically_increasing_id, when

from skyledger.llm.arrays import HashIndex, Ragged, bit_lengths
from skyledger.llm.frames import (
    broadcast_if_small,
    map_text_batches,
    sanitise_text,
    settle,
    select_texts,
    exclude_documents,
)
from skyledger.llm.words import TokenBatch, ngram_hashes

ITEM_BLOCK_CHARACTERS = 8 << 20

_MATCH_COLUMNS = ("doc_id", "item_id", "shared_shingles", "item_shingles")
_MATCH_SCHEMA = pa.schema(dict.fromkeys(_MATCH_COLUMNS, pa.int64()))


@dataclass(frozen=True)
class ContainmentSearch:
    """Search settings: a match needs ``percent`` of an item's shingles, and ``miss_rate`` bounds false negatives."""

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.miss_rate < 1):
            raise ValueError(
                "percent must be above 0 and at most 100, and miss_rate between 0 and 1."
            )

    def least_shared(self, item_size: int) -> int:
        return -(-item_size * self.percent // 100)

    def bins_to_agree(self, item_size: int, document_size: int, bin_bits: int) -> int:
        """Return the matching-bin threshold met by all but ``miss_rate`` of contained items, or 0 with too few bins.

        A bin matches when its minimum over the union of both sets is a shared shingle.
        """
        min_shared = self.least_shared(item_size)
        load_factor = (document_size + item_size - min_shared) / 2**bin_bits
        match_prob = min(-math.expm1(-load_factor) / load_factor, 1 - 1e-15)
        k = np.arange(min_shared)
        log_ratios = np.log((min_shared - k) / (k + 1) * match_prob / (1 - match_prob))
        log_pmf = min_shared * math.log1p(-match_prob) + np.concatenate(
            [[0], np.cumsum(log_ratios)]
        )
        return int(np.searchsorted(np.cumsum(np.exp(log_pmf)), self.miss_rate, "right"))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
    block_characters: int = ITEM_BLOCK_CHARACTERS,
) -> DataFrame:
    """Return one row per document and contained item (``item_id``, ``text``), with shingle counts and ``containment``.

    Case and ASCII punctuation are ignored. Texts that are null or have no words never match, and an item shorter than
    a shingle matches documents that contain its words consecutively. IDs are passed through even if null, and duplicate
    rows produce duplicate matches. Items are broadcast only if their total length is at most ``block_characters``.
    """
    shingled_df = _shingle_items(items, search.shingle_words)
    total_chars, item_sizes, short_lengths = shingled_df.agg(
        F.sum("characters"),
        collect_set(F.size("wanted")),
        collect_set(when(col("words") < search.shingle_words, col("words"))),
    ).first()
    match_fn = (
        _match_by_broadcast
        if (total_chars or 0) <= block_characters
        else _match_by_join
    )
    matches_df = match_fn(
        select_texts(docs), shingled_df, _Sketcher(search, item_sizes, short_lengths)
    )
    return matches_df.selectExpr("*", "shared_shingles / item_shingles AS containment")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch = ContainmentSearch()
) -> DataFrame:
    """Drop every row whose ``doc_id`` is flagged as contaminated. Rows with a null ID are kept."""
    return exclude_documents(docs, find_contamination(docs, items, search))


def _shingle_items(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return items that have words, with their shingles in ``wanted`` and a unique ``item_row``, as IDs may repeat."""

    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = TokenBatch.normalised(batch["text"])
        with_counts = batch.select(["item_id", "characters"]).append_column(
            "words", pa.array(tokens.hashes.sizes)
        )
        return with_counts.append_column(
            "wanted", tokens.shingle_sets(shingle_words).to_arrow()
        )

    texts = items.select(
        items["item_id"].cast("long"), sanitise_text("text")
    ).withColumn("characters", F.length("text"))
    shingled_df = map_text_batches(
        texts,
        shingle_batch,
        "item_id long, characters int, words long, wanted array<long>",
    )
    return settle(
        shingled_df.filter("words > 0").withColumn(
            "item_row", monotonically_increasing_id()
        )
    )


def _match_by_broadcast(
    texts: DataFrame, items: DataFrame, sketcher: _Sketcher
) -> DataFrame:
    index = _ItemIndex(items.select("item_id", "wanted").toArrow(), sketcher)
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)
    try:
        schema = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
        return settle(
            map_text_batches(
                texts, lambda batch: broadcast_index.value.matches(batch), schema
            )
        )
    finally:
        broadcast_index.unpersist()


def _match_by_join(
    texts: DataFrame, items: DataFrame, sketcher: _Sketcher
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = TokenBatch.normalised(batch["text"])
        doc_shingles = sketcher.with_short_runs(
            tokens.shingle_sets(sketcher.search.shingle_words), tokens
        )
        return batch.select(["doc_row", "doc_id"]).append_column(
            "held", doc_shingles.to_arrow()
        )

    texts = settle(texts.withColumn("doc_row", monotonically_increasing_id()))
    candidates_df = settle(_find_candidate_pairs(texts, items, sketcher))
    candidate_docs_df = texts.join(
        broadcast_if_small(candidates_df.select("doc_row").distinct()),
        "doc_row",
        "semi",
    )
    doc_shingles_df = map_text_batches(
        candidate_docs_df, shingle_batch, "doc_row long, doc_id long, held array<long>"
    )
    pairs_df = candidates_df.join(items.hint("merge"), "item_row").join(
        doc_shingles_df.hint("merge"), "doc_row"
    )
    count_exprs = (
        "bigint(size(array_intersect(held, wanted))) shared_shingles",
        "bigint(size(wanted)) item_shingles",
    )
    is_contained = 100 * col("shared_shingles") >= sketcher.search.percent * col(
        "item_shingles"
    )
    return settle(
        pairs_df.selectExpr("doc_id", "item_id", *count_exprs).filter(is_contained)
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, sketcher: _Sketcher
) -> DataFrame:
    """Return the (``doc_row``, ``item_row``) pairs whose sketches meet the matching-bin threshold."""

    def sketch_documents(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = TokenBatch.normalised(batch["text"])
        shingle_sets = tokens.shingle_sets(sketcher.search.shingle_words)
        partitions, shifts, sketches = sketcher.sketches(shingle_sets)
        minima = sketcher.with_short_runs(sketches, tokens).to_arrow()
        columns = {
            "doc_row": batch["doc_row"],
            "part": partitions,
            "shift": shifts.astype(np.int32),
            "minima": minima,
        }
        return pa.record_batch(columns)

    def sketch_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = _to_hash_sets(batch["wanted"])
            yield batch.append_column(
                "contrast",
                Ragged(_contrasts(shingle_sets), shingle_sets.bounds).to_arrow(),
            )

    def filter_by_threshold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partitions, item_sizes, match_counts = (
                batch[name].to_numpy() for name in ("part", "size", "count")
            )
            for partition in np.unique(partitions).tolist():
                mask = (partitions == partition) & (
                    match_counts >= sketcher.quotas(partition, item_sizes)
                )
                yield batch.select(["doc_row", "item_row"]).filter(mask)

    doc_sketches_df = map_text_batches(
        texts, sketch_documents, "doc_row long, part int, shift int, minima array<long>"
    )
    item_sketches_df = (
        items.select("item_row", "wanted")
        .mapInArrow(
            sketch_items, "item_row long, wanted array<long>, contrast array<long>"
        )
        .selectExpr(
            "item_row",
            "size(wanted) size",
            "inline(arrays_zip(wanted, contrast)) AS (shingle, contrast)",
        )
    )
    return (
        doc_sketches_df.selectExpr(
            "doc_row", "part", "shift", "explode(minima) shingle"
        )
        .join(item_sketches_df.hint("merge"), "shingle")
        .filter("shiftrightunsigned(contrast, shift) != 0")
        .groupBy("doc_row", "item_row", "part", "size")
        .count()
        .mapInArrow(filter_by_threshold, "doc_row long, item_row long")
    )


def _to_hash_sets(column: pa.Array | pa.ChunkedArray) -> Ragged:
    signed = Ragged.from_arrow(column)
    return Ragged(signed.values.view(np.uint64), signed.bounds)


def _contrasts(hash_sets: Ragged) -> np.ndarray:
    """XOR each hash with its predecessor in the same sorted set.

    A hash is its bin's minimum if any bin-selecting bit differs, so this one array encodes sketches of every size.
    """
    xor_deltas = hash_sets.values ^ np.roll(hash_sets.values, 1)
    xor_deltas[hash_sets.row_starts()] = np.iinfo(np.uint64).max
    return xor_deltas


class _Sketcher:
    """Builds document sketches for items of ``item_sizes`` shingles and short items of ``short_lengths`` words."""

    def __init__(
        self, search: ContainmentSearch, item_sizes: list[int], short_lengths: list[int]
    ):
        self.search = search
        self.short_lengths = sorted(short_lengths)
        self._sizes = np.array(sorted(item_sizes), np.int64)
        self._tunings: dict[int, tuple[int, np.ndarray]] = {}

    def _tuning(self, partition: int) -> tuple[int, np.ndarray]:
        """Return the bin bit count and thresholds by item size for documents under ``2 ** partition`` shingles."""
        if partition not in self._tunings:
            for bin_bits in range(1, 65):
                thresholds = [
                    self.search.bins_to_agree(size, 2**partition, bin_bits)
                    for size in self._sizes.tolist()
                ]
                if all(thresholds):
                    break
            self._tunings[partition] = bin_bits, np.array(thresholds, np.int64)
        return self._tunings[partition]

    def quotas(self, partition: int, item_sizes: np.ndarray) -> np.ndarray:
        """Return the matching-bin threshold for each item size against documents in ``partition``."""
        return self._tuning(partition)[1][np.searchsorted(self._sizes, item_sizes)]

    def sketches(self, hash_sets: Ragged) -> tuple[np.ndarray, np.ndarray, Ragged]:
        """Return each document's size partition, the bit shift that maps a hash to its bin, and its bin minima."""
        partitions = bit_lengths(hash_sets.sizes)
        shifts = np.array(
            [64 - self._tuning(partition)[0] for partition in partitions.tolist()],
            np.uint64,
        )
        return (
            partitions,
            shifts,
            hash_sets.keep(
                _contrasts(hash_sets) >> np.repeat(shifts, hash_sets.sizes) > 0
            ),
        )

    def with_short_runs(self, hash_sets: Ragged, tokens: TokenBatch) -> Ragged:
        """Add each document's n-gram hashes for every n in ``short_lengths``, to match items shorter than a shingle."""
        if not self.short_lengths:
            return hash_sets
        token_rows = tokens.hashes.owners()
        tokens_remaining = tokens.words_left()
        rows = [hash_sets.owners()]
        hashes = [hash_sets.values]
        for length in self.short_lengths:
            positions = np.flatnonzero(tokens_remaining >= length)
            rows.append(token_rows[positions])
            hashes.append(ngram_hashes(tokens.hashes.values, length)[positions])
        rows = np.concatenate(rows)
        hashes = np.concatenate(hashes)
        return Ragged.from_sizes(
            hashes[np.argsort(rows)], np.bincount(rows, minlength=len(hash_sets))
        ).distinct()


class _ItemIndex:
    """Inverted index from shingle hashes to the item sketches in which they are bin minima."""

    def __init__(self, items: pa.Table, sketcher: _Sketcher):
        self._sketcher = sketcher
        self._search = sketcher.search
        self._ids = items["item_id"].to_pylist()
        self._sets = _to_hash_sets(items["wanted"])
        self._sizes = self._sets.sizes
        self._contrasts = _contrasts(self._sets)
        hashes, item_counts = np.unique(self._sets.values, return_counts=True)
        self._hashes = HashIndex(hashes)
        self._postings = Ragged.from_sizes(np.argsort(self._sets.values), item_counts)

    def matches(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = TokenBatch.normalised(batch["text"])
        shingle_sets = tokens.shingle_sets(self._search.shingle_words)
        matches = [
            (batch["doc_id"][row].as_py(), self._ids[item], 1, 1)
            for row, item in self._short_items(tokens)
        ]
        for row, item in self._candidates(shingle_sets):
            doc_hashes = shingle_sets[row]
            item_hashes = self._sets[item]
            overlap = int(
                (
                    doc_hashes.take(
                        np.searchsorted(doc_hashes, item_hashes), mode="clip"
                    )
                    == item_hashes
                ).sum()
            )
            if overlap >= self._search.least_shared(len(item_hashes)):
                matches.append(
                    (
                        batch["doc_id"][row].as_py(),
                        self._ids[item],
                        overlap,
                        len(item_hashes),
                    )
                )
        return pa.RecordBatch.from_pylist(
            [dict(zip(_MATCH_COLUMNS, match)) for match in matches], _MATCH_SCHEMA
        )

    def _short_items(self, tokens: TokenBatch) -> Iterator[tuple[int, int]]:
        """Yield matching (document, item) index pairs for items shorter than a shingle.

        Documents with exactly the item's words are skipped, since they already match on its single shingle.
        """
        for length in self._sketcher.short_lengths:
            positions, hash_indices = self._hashes.find(
                ngram_hashes(tokens.hashes.values, length)
            )
            rows = tokens.hashes.owners_of(positions)
            mask = (positions + length <= tokens.hashes.bounds[rows + 1]) & (
                tokens.hashes.sizes[rows] > length
            )
            for row, hash_idx in np.unique(
                np.column_stack([rows, hash_indices])[mask], axis=0
            ).tolist():
                yield from (
                    (row, item)
                    for item in self._sets.owners_of(self._postings[hash_idx]).tolist()
                )

    def _candidates(self, shingle_sets: Ragged) -> Iterator[tuple[int, int]]:
        """Yield the (document, item) index pairs whose sketches meet the matching-bin threshold."""
        partitions, shifts, sketches = self._sketcher.sketches(shingle_sets)
        positions, hash_indices = self._hashes.find(sketches.values)
        hits = Ragged(hash_indices, np.searchsorted(positions, sketches.bounds))
        for row in np.flatnonzero(hits.sizes).tolist():
            postings = self._postings.take(hits[row]).values
            minima = postings[self._contrasts[postings] >> shifts[row] > 0]
            items, match_counts = np.unique(
                self._sets.owners_of(minima), return_counts=True
            )
            thresholds = self._sketcher.quotas(int(partitions[row]), self._sizes[items])
            yield from (
                (row, item) for item in items[match_counts >= thresholds].tolist()
            )
