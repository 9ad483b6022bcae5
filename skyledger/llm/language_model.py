"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of each order.
The weights are bucketed by the length of the longest context seen in training and the log2 of its frequency. To fit
them, some training documents are held out from the counts and their likelihood is maximised by
expectation-maximisation. Scoring then uses the counts of all training documents. No n-gram is pruned and the counts
stay distributed, so the model scales with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from skyledger.llm.arrays import GOLDEN_RATIO_64, Ragged, bit_lengths, mix64
from skyledger.llm.frames import settle, select_texts
from skyledger.llm.shards import Columns, Lookup, Shards, add_up, nonzero_keys
from skyledger.llm.words import TokenBatch

FREQUENCY_LEVELS = 16
MAX_ORDER = 5

_START, _END = np.uint64(1), np.uint64(2)
# Words use full 64-bit hashes. For longer n-grams, at most this fraction collides with another n-gram.
_NGRAM_COLLISION_RATE = 1e-5
_SHARE_LEVELS = 32
_MAX_EM_STEPS = 500
_WEIGHT_DIGITS = 7


class InterpolatedModel:
    """An n-gram model that is trained on the rows of ``docs`` where ``training`` is true and can score every row.

    Tokens are words split on ASCII whitespace, with A-Z lowercased, plus one end token per text. A null or empty text
    has only the end token. Rows with a null or duplicate ``doc_id`` are still counted and scored. A null ``training``
    value is treated as false. Without training rows, every token maps to the unknown word and has probability 1.

    One in ``held_out_every`` training documents, chosen by id hash, is held out to fit ``weights``. That array has a
    row per bucket, ``FREQUENCY_LEVELS`` for each context length, and a column per order, the uniform one first.
    """

    def __init__(
        self, docs: DataFrame, training: Column, order: int = 3, held_out_every: int = 8
    ):
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 1 to {MAX_ORDER}.")
        texts = select_texts(docs, coalesce(training, lit(False)).alias("training"))
        self.order = order
        # The shard count is a multiple of held_out_every, so the held-out documents fill the first shards.
        self._shards = Shards.of(texts, multiple_of=held_out_every)
        self._bits = self._shards.key_bits(_NGRAM_COLLISION_RATE)
        n_held_out_shards = self._shards.count // held_out_every
        self._counts = settle(self._count(n_held_out_shards))
        self.vocabulary_size = nonzero_keys(self._counts, family=1)
        self.weights = self._fit_weights(n_held_out_shards)

    def scores(self) -> DataFrame:
        """Return each row's ``training``, ``n_tokens`` and ``n_known``, the model's ``train_tokens``, and two scores.

        Both are log10 probabilities: ``score`` under the interpolated model, and ``unigram_score`` under an add-one
        smoothed unigram baseline.
        """
        order = self.order
        bits = self._bits
        vocabulary_size = self.vocabulary_size
        weights = self.weights

        def score_shard(
            shard: pa.Table, lookup_results: dict[int, Columns]
        ) -> pa.Table:
            tokens = _Tokens(shard, order, bits)
            counts = tokens.counts(
                {length: total for length, (total, _) in lookup_results.items()}
            )
            buckets, estimates = tokens.estimates(counts, vocabulary_size)
            probabilities = sum(
                column[buckets] * estimate
                for column, estimate in zip(weights.T, estimates)
            )
            train_tokens = counts[0][0]
            unigram_probabilities = (counts[1] + 1) / (
                train_tokens + vocabulary_size + 1
            )
            return pa.table(
                {
                    "doc_id": shard["doc_id"],
                    "training": shard["training"],
                    "n_tokens": tokens.texts.sizes,
                    "n_known": tokens.texts.sums(counts[1] > 0),
                    "train_tokens": np.full(len(shard), train_tokens),
                    "unigram_score": tokens.texts.sums(np.log10(unigram_probabilities)),
                    "score": tokens.texts.sums(np.log10(probabilities)),
                }
            )

        schema = (
            "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, "
            "unigram_score double, score double"
        )
        return self._shards.resolve(self._counts, score_shard, schema)

    def _count(self, n_held_out_shards: int) -> DataFrame:
        """Count how often each shard's n-grams occur across all training documents."""
        order, bits = self.order, self._bits

        def build_lookups(shard: pa.Table) -> Iterator[Lookup]:
            tokens = _Tokens(shard, order, bits)
            is_held_out = shard["shard"][0].as_py() < n_held_out_shards
            for keys, key_bits in tokens.ngrams():
                unique_keys, inverse = np.unique(keys, return_inverse=True)
                counts = np.bincount(
                    inverse[tokens.training], minlength=len(unique_keys)
                )
                yield Lookup(
                    unique_keys, key_bits, [counts, np.full(len(counts), is_held_out)]
                )

        return self._shards.pool(build_lookups, _combine_ngram_counts)

    def _fit_weights(self, n_held_out_shards: int) -> np.ndarray:
        order = self.order
        bits = self._bits
        vocabulary_size = self.vocabulary_size
        share_cols = [f"share_{length}" for length in range(order + 1)]

        def compute_held_out_cells(
            shard: pa.Table, lookup_results: dict[int, Columns]
        ) -> pa.Table:
            tokens = _Tokens(shard, order, bits)
            retained_counts = tokens.counts(
                {n: total - held_out for n, (total, held_out) in lookup_results.items()}
            )
            buckets, estimates = tokens.estimates(retained_counts, vocabulary_size)
            columns = _aggregate_held_out_counts(
                buckets[tokens.training],
                [column[tokens.training] for column in estimates],
            )
            return pa.table(columns, ["bucket", "cell", *share_cols])

        def fit_bucket(cells: pa.Table) -> pa.Table:
            bucket = cells["bucket"][0].as_py()
            usable_cols = share_cols[: bucket // FREQUENCY_LEVELS + 1]
            bucket_weights = fit_mixture_weights(
                np.column_stack([cells[name].to_numpy() for name in usable_cols])
            )
            return pa.table({"bucket": [bucket], "weights": [bucket_weights]})

        is_held_out = col("shard") < n_held_out_shards
        held_out_shards = replace(
            self._shards, rows=self._shards.rows.filter(is_held_out)
        )
        schema = ", ".join(
            ["bucket long", "cell long", *(f"{name} double" for name in share_cols)]
        )
        cells = held_out_shards.resolve(
            self._counts.filter(is_held_out), compute_held_out_cells, schema
        )
        cell_totals = cells.groupBy("bucket", "cell").agg(
            *(F.sum(name).alias(name) for name in share_cols)
        )

        # A bucket with no held-out tokens gives its usable orders equal weight.
        weights = np.repeat(np.tri(order + 1), FREQUENCY_LEVELS, axis=0)
        fitted_weights = cell_totals.groupBy("bucket").applyInArrow(
            fit_bucket, "bucket long, weights array<double>"
        )
        for bucket, bucket_weights in fitted_weights.collect():
            weights[bucket, : len(bucket_weights)] = bucket_weights
        return weights / weights.sum(axis=1, keepdims=True)


def _combine_ngram_counts(groups: np.ndarray, values: Columns) -> Columns:
    """Return each n-gram's total count and, for held-out shards only, its count in the held-out documents."""
    counts, is_held_out = values
    total, held_out = add_up(groups, [counts, counts * is_held_out])
    return [total, held_out * is_held_out]


def fit_mixture_weights(shares: np.ndarray) -> np.ndarray:
    """Fit the mixture weights that maximise the likelihood of held-out tokens, using expectation-maximisation.

    Each row holds a token's component probabilities, scaled to sum to the number of such tokens. Each component gets
    a pseudocount of one, so that no weight is zero. Rounding removes floating-point noise from the summation order.
    """
    token_counts = shares.sum(axis=1)
    weights = np.full(shares.shape[1], 1 / shares.shape[1])
    epsilon = 10.0**-_WEIGHT_DIGITS
    for _ in range(_MAX_EM_STEPS):
        expected_counts = weights * ((token_counts / (shares @ weights)) @ shares) + 1
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < epsilon:
            break
    return np.maximum(weights.round(_WEIGHT_DIGITS), epsilon)


def _aggregate_held_out_counts(
    buckets: np.ndarray, estimates: Columns
) -> list[np.ndarray]:
    """Aggregate tokens by bucket and quantised component shares.

    Only the ratios of a token's estimates affect the weights, so a table of bounded size can summarise all tokens.
    """
    total = sum(estimates)
    shares = [estimate / total for estimate in estimates]
    cells = buckets
    for share in shares:
        # Quantise on a fourth-root scale to keep enough resolution for both tiny and large shares.
        cells = cells * _SHARE_LEVELS + np.ceil(
            share**0.25 * (_SHARE_LEVELS - 1)
        ).astype(np.int64)
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    sums = [np.bincount(inverse, share).astype(float) for share in shares]
    return [unique_cells // _SHARE_LEVELS ** len(shares), unique_cells, *sums]


class _Tokens:
    """The tokens of a shard's texts, concatenated in row order."""

    def __init__(self, shard: pa.Table, order: int, bits: int):
        words = TokenBatch(shard["text"]).hashes
        self.texts = Ragged.from_sizes(
            np.insert(words.values, words.bounds[1:], _END), words.sizes + 1
        )
        self.training = np.repeat(shard["training"].to_numpy(), self.texts.sizes)
        self._order, self._bits = order, bits

    def _previous(self, values: np.ndarray, start_value: np.generic) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.texts.row_starts()] = start_value
        return shifted

    def ngrams(self) -> Iterator[tuple[np.ndarray, int]]:
        """For each length from 0 up, yield the keys of the n-grams ending at each token and the key width in bits."""
        tokens = ngram_hashes = self.texts.values
        yield np.zeros_like(tokens), 64
        yield tokens, 64
        for _ in range(self._order - 1):
            ngram_hashes = mix64(
                self._previous(ngram_hashes, _START) * GOLDEN_RATIO_64 + tokens
            )
            yield ngram_hashes >> (64 - self._bits), self._bits

    def counts(self, key_counts: dict[int, np.ndarray]) -> list[np.ndarray]:
        """For each length, map the counts of the distinct n-grams back to token positions."""
        return [
            key_counts[n][np.unique(keys, return_inverse=True)[1]]
            for n, (keys, _) in enumerate(self.ngrams())
        ]

    def estimates(
        self, counts: Columns, vocabulary_size: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's bucket and its probability under each order, which is 0 after an unseen context.

        Every text has an end token, so a context's count equals that of the matching lower-order n-gram, and the
        start-of-text count equals that of the end token.
        """
        text_count = counts[1][-1]
        buckets = np.zeros(len(counts[0]), np.int64)
        estimates = [np.full(len(buckets), 1 / (vocabulary_size + 1))]
        for length in range(1, self._order + 1):
            contexts = (
                counts[0]
                if length == 1
                else self._previous(counts[length - 1], text_count)
            )
            estimates.append(
                counts[length]
                / np.maximum(contexts, np.maximum(counts[length], 1))
                * (contexts > 0)
            )
            levels = np.minimum(bit_lengths(contexts), FREQUENCY_LEVELS) - 1
            buckets = np.where(
                contexts > 0, length * FREQUENCY_LEVELS + levels, buckets
            )
        return buckets, estimates
