from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from skyledger.llm import queries
from skyledger.llm.language_model import (
    FREQUENCY_LEVELS,
    InterpolatedModel,
    fit_mixture_weights,
)
from tests.comparing import to_sorted_records
from tests.llm.corpus import documents, reference_tokenize, run_sql

START, END = " start", " end"


def extract_trigrams(text):
    tokens = [START, START, *reference_tokenize(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceLanguageModel:
    """Reference model that computes maximum likelihood n-gram estimates from a list of texts."""

    def __init__(self, texts):
        ngrams = [
            trigram[start:]
            for text in texts
            for trigram in extract_trigrams(text)
            for start in range(3)
        ]
        self.ngrams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.vocabulary = [ngram[0] for ngram in self.ngrams if len(ngram) == 1]

    def estimates(self, trigram):
        bucket = 0
        estimates = [1 / (len(self.vocabulary) + 1), 0, 0, 0]
        for order in (1, 2, 3):
            if context_count := self.contexts[trigram[-order:-1]]:
                bucket = (
                    order * FREQUENCY_LEVELS
                    + min(context_count.bit_length(), FREQUENCY_LEVELS)
                    - 1
                )
                estimates[order] = self.ngrams[trigram[-order:]] / context_count
        return bucket, estimates

    def probability(self, trigram, weights):
        bucket, estimates = self.estimates(trigram)
        return weights[bucket] @ estimates


@pytest.fixture(scope="module")
def chained():
    """Generate Markov chain texts in which each word usually depends on the previous one."""
    rng, texts = random.Random(0), []
    for _ in range(400):
        words = [rng.randrange(200)]
        for _ in range(rng.randrange(100)):
            use_context = rng.random() < 0.7
            words.append(
                (3 * words[-1] + rng.randrange(2)) % 200
                if use_context
                else rng.randrange(900)
            )
        texts.append(" ".join(f"W{word}" for word in words))
    return texts


def test_scores_and_weights_match_reference_implementation(
    spark, small_shards, chained
):
    docs_df = documents(spark, chained)
    model = InterpolatedModel(docs_df, col("doc_id") < 350)
    reference_model = ReferenceLanguageModel(chained[:350])
    expected = [
        sum(
            math.log10(reference_model.probability(trigram, model.weights))
            for trigram in extract_trigrams(text)
        )
        for text in chained
    ]
    assert [
        score for _, score in to_sorted_records(model.scores(), "doc_id", "score")
    ] == pytest.approx(expected)

    for context in [(START, START), ("w1", "w3"), ("unseen", "w3"), ("w1", "unseen")]:
        total_probability = sum(
            reference_model.probability((*context, word), model.weights)
            for word in [*reference_model.vocabulary, "unknown"]
        )
        assert total_probability == pytest.approx(1)

    held_out_df = docs_df.filter(
        "doc_id < 350 AND shiftrightunsigned(xxhash64(doc_id), 61) = 0"
    )
    held_out_ids = {row.doc_id for row in held_out_df.collect()}
    retained_model = ReferenceLanguageModel(
        chained[doc_id] for doc_id in range(350) if doc_id not in held_out_ids
    )
    retained_model.vocabulary = reference_model.vocabulary
    held_out_estimates = [
        retained_model.estimates(trigram)
        for doc_id in held_out_ids
        for trigram in extract_trigrams(chained[doc_id])
    ]
    for bucket, _ in Counter(bucket for bucket, _ in held_out_estimates).most_common(4):
        estimates = np.array(
            [
                row[: bucket // FREQUENCY_LEVELS + 1]
                for row_bucket, row in held_out_estimates
                if row_bucket == bucket
            ]
        )
        expected_weights = fit_mixture_weights(
            estimates / estimates.sum(axis=1, keepdims=True)
        )
        assert model.weights[bucket, : len(expected_weights)] == pytest.approx(
            expected_weights, abs=0.03
        )


def test_expectation_maximisation_recovers_a_known_mixture():
    components = np.array([[0.7, 0.1], [0.2, 0.3], [0.1, 0.6]])
    token_counts = 1e6 * components @ [0.25, 0.75]
    fractional_counts = (
        components / components.sum(axis=1, keepdims=True) * token_counts[:, None]
    )
    assert fit_mixture_weights(fractional_counts) == pytest.approx(
        [0.25, 0.75], abs=1e-4
    )


def test_handles_edge_case_rows(spark):
    docs_df = documents(
        spark, [None, "", "a b", "a b", "A " * 300_000, "c"], [0, 1, 2, 2, 3, None]
    )
    scores_df = InterpolatedModel(docs_df, col("doc_id") != 3).scores()
    assert to_sorted_records(
        scores_df, "doc_id", "training", "n_tokens", "n_known", "train_tokens"
    ) == [
        (None, False, 2, 1, 8),
        (0, True, 1, 1, 8),
        (1, True, 1, 1, 8),
        (2, True, 3, 3, 8),
        (2, True, 3, 3, 8),
        (3, False, 300_001, 300_001, 8),
    ]
    assert all(
        -math.inf < score < 0 for (score,) in to_sorted_records(scores_df, "score")
    )


def test_handles_empty_training_set(spark):
    scores_df = InterpolatedModel(documents(spark, ["a b"]), lit(False)).scores()
    assert to_sorted_records(scores_df, "n_known", "unigram_score", "score") == [
        (0, 0.0, 0.0)
    ]
    assert InterpolatedModel(documents(spark, []), lit(True)).scores().isEmpty()


def test_query_computes_exact_unigram_baseline_and_outperforms_it_on_held_out_texts(
    spark, medium_sample
):
    texts = dict(
        to_sorted_records(run_sql("SELECT doc_id, text FROM documents", medium_sample))
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    unigram_counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in [*reference_tokenize(texts[doc_id]), END]
    )
    total_tokens = unigram_counts.total()
    rows = queries.language_model_scores(spark, medium_sample).collect()
    assert len(rows) == len(texts)
    for row in rows:
        frequencies = np.array(
            [
                unigram_counts[token]
                for token in [*reference_tokenize(texts[row.doc_id]), END]
            ]
        )
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(frequencies),
            np.count_nonzero(frequencies),
            total_tokens,
        )
        assert row.base_score == pytest.approx(
            np.log10((frequencies + 1) / (total_tokens + len(unigram_counts) + 1)).sum()
        )
    assert np.median([row.score - row.base_score for row in rows if row.held_out]) > 0
