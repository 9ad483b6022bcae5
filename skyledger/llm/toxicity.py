"""Toxicity classification with multiple-instance learning: documents are labelled bags of sentences.

Each sentence is scored by a logistic function of its features (``cues``), which are words and word stems. A document is
toxic if any sentence is, so its score is the noisy-OR of its sentence scores and a leak term for toxicity that no
feature explains. The weights maximise the likelihood of the document labels, so no sentence-level labels are needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    log,
    octet_length,
)

from skyledger.llm.arrays import HashIndex, Ragged
from skyledger.llm.descent import minimise, sigmoid
from skyledger.llm.frames import (
    bounded_sample,
    map_text_batches,
    sanitise_text,
    settle,
    select_texts,
)
from skyledger.llm.words import TokenBatch, split_text_batches

STEM_BYTES = (3, 4, 5, 6, 7, 8)

# The logit of a sentence with no features. Its contribution is subtracted from every sentence, so document length
# alone does not raise the score.
_BASELINE_LOGIT = -4.0
_COUNT_BUFFER_SIZE = 1 << 21
_SENTENCE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_PREDICTION_DDL = (
    "score double, sentences array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Training uses a reproducible random sample of at most ``max_documents`` labelled texts and ``max_text_bytes``.

    Among the features that occur in at least ``min_toxic_documents`` toxic documents, the ``max_cues`` most strongly
    associated with the toxic class are selected. ``sparsity`` is the L1 penalty on the weights.
    """

    max_documents: int = 30_000
    max_text_bytes: int = 256 << 20
    min_toxic_documents: int = 2
    max_cues: int = 2_000
    sparsity: float = 0.5
    steps: int = 300


class _Sentences:
    """Splits a batch of texts into sentences at line breaks, and at ``.``, ``!`` or ``?`` followed by whitespace."""

    def __init__(self, texts: pa.Array):
        self.words = tokens = TokenBatch.normalised(texts)
        raw = tokens.raw
        delimiters = np.flatnonzero(
            (raw == ord("."))
            | (raw == ord("!"))
            | (raw == ord("?"))
            | (raw == ord("\n"))
        )
        boundaries = delimiters[
            (raw[delimiters] == ord("\n"))
            | (raw.take(delimiters + 1, mode="clip") <= ord(" "))
        ]
        is_start = np.zeros(len(tokens.starts) + 1, bool)
        is_start[0] = is_start[np.searchsorted(tokens.starts, boundaries)] = True
        self._by_sentence = Ragged(tokens.starts, np.flatnonzero(is_start))

    def cues(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token positions and feature hashes, first for whole words and then for each stem length."""
        yield np.arange(len(self.words.starts)), self.words.hashes.values
        yield from map(self.words.stems, STEM_BYTES)

    def holding(self, index: HashIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (sentence index, feature index) pairs for the features in ``index``, sorted by sentence."""
        num_features = max(1, len(index.hashes))
        pairs = []
        for positions, hashes in self.cues():
            matches, feature_idx = index.find(hashes)
            pairs.append(
                self._by_sentence.owners_of(positions[matches]) * num_features
                + feature_idx
            )
        return np.divmod(np.unique(np.concatenate(pairs)), num_features)

    def texts(self, sentence_idx: np.ndarray) -> np.ndarray:
        """Return the index of the row that contains each sentence."""
        return self.words.hashes.owners_of(self._by_sentence.bounds[sentence_idx])

    def spans(self, sentence_idx: np.ndarray) -> list[np.ndarray]:
        """Return the start of each sentence's first token and the end of its last, in code points within its text."""
        tokens = self.words
        bounds = self._by_sentence.bounds
        first = bounds[sentence_idx]
        last = bounds[sentence_idx + 1] - 1
        text_starts = tokens.text_starts[self.texts(sentence_idx)]
        offsets = (
            text_starts,
            tokens.starts[first],
            tokens.starts[last] + tokens.lengths[last],
        )
        continuation_bytes = np.flatnonzero(tokens.raw >> 6 == 2)
        origin, start, end = (
            offset - np.searchsorted(continuation_bytes, offset) for offset in offsets
        )
        return [start - origin, end - origin]


def _compute_hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Compute each sentence's hazard ``-log(1 - p)`` from its summed feature weights. Hazards add up under noisy-OR."""
    return np.logaddexp(0, _BASELINE_LOGIT + weight_sums) - np.logaddexp(
        0, _BASELINE_LOGIT
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model with sorted feature hashes (``cues``), positive ``weights`` and a base hazard (``leak``)."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def score(self, docs: DataFrame, sentence_threshold: float = 0.5) -> DataFrame:
        """Return each row's ``doc_id``, a ``score`` from 0 to 1, and the flagged ``sentences`` with span and score.

        A sentence is flagged if it meets the threshold, or scores highest in a document that meets it. Spans are in
        code points, end exclusive. A null or empty text gets only the leak's score. Ids are passed through unchanged.
        """
        return docs.select(
            "doc_id", self._verdict(sentence_threshold).alias("verdict")
        ).select("doc_id", "verdict.*")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``."""
        return docs.filter(self._verdict(threshold)["score"] < threshold)

    def _verdict(self, threshold: float) -> Column:
        @arrow_udf(_PREDICTION_DDL)
        def predict(texts: pa.Array) -> pa.Array:
            index = HashIndex(self.cues)
            batches = split_text_batches([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [self._judge(batch["text"], index, threshold) for batch in batches]
            )

        return predict(sanitise_text("text"))

    def _judge(self, texts: pa.Array, index: HashIndex, threshold: float) -> pa.Array:
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = sentences.holding(index)
        matched, inverse_idx = np.unique(sentence_idx, return_inverse=True)
        hazards = _compute_hazards(np.bincount(inverse_idx, self.weights[feature_idx]))
        rows = sentences.texts(matched)
        scores = -np.expm1(-self.leak - np.bincount(rows, hazards, len(texts)))

        probs = -np.expm1(-hazards)
        max_probs = np.zeros(len(texts))
        np.maximum.at(max_probs, rows, probs)
        flagged = (probs >= threshold) | (probs == max_probs[rows]) & (
            scores[rows] >= threshold
        )
        spans = pa.StructArray.from_arrays(
            [*sentences.spans(matched[flagged]), probs[flagged]], fields=_SENTENCE_TYPE
        )
        bounds = pa.array(
            np.searchsorted(rows[flagged], np.arange(len(texts) + 1)), pa.int32()
        )
        return pa.StructArray.from_arrays(
            [scores, pa.ListArray.from_arrays(bounds, spans)], ["score", "sentences"]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> ToxicityModel:
    """Train a model on the ``docs`` that have an entry in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null labels and null ids are ignored, and conflicting labels resolve to the higher one. Without toxic examples
    the model has no features and scores everything close to 0.
    """
    sample, toxic_count, clean_count = _sample_labelled_texts(
        select_texts(docs), labels, settings
    )
    features = _select_cues(sample, toxic_count, clean_count, settings)
    index = HashIndex(features)

    def encode_bags(batch: pa.RecordBatch) -> pa.RecordBatch:
        sentences = _Sentences(batch["text"])
        sentence_idx, feature_idx = sentences.holding(index)
        bounds = np.searchsorted(
            sentences.texts(sentence_idx), np.arange(len(batch) + 1)
        )
        is_start = np.diff(sentence_idx, prepend=-1) > 0
        arrays = {
            "cues": Ragged(feature_idx.astype(np.int32), bounds),
            "opens": Ragged(is_start.astype(np.int8), bounds),
        }
        columns = {name: values.to_arrow() for name, values in arrays.items()}
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "toxic": batch["toxic"], **columns}
        )

    encoded = map_text_batches(
        sample,
        encode_bags,
        "doc_id long, toxic boolean, cues array<int>, opens array<byte>",
    )
    weights, leak = _fit_noisy_or(
        encoded.toArrow().sort_by("doc_id"), len(features), settings
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], leak)


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, settings: ToxicityTrainingSettings
) -> tuple[DataFrame, int, int]:
    """Return a sample of labelled texts and its toxic and clean counts. Only ids and sizes are shuffled."""
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("bool_or(boolean(toxic)) AS toxic"))
    )
    sizes = texts.groupBy("doc_id").agg(
        F.sum(octet_length("text") + 1).alias("size"), count("*").alias("rows")
    )
    sample = bounded_sample(
        sizes.join(doc_labels, "doc_id"), settings.max_documents, "doc_id"
    ).toArrow()
    sample = sample.filter(
        np.cumsum(sample["size"].to_numpy()) <= settings.max_text_bytes
    )
    clean_count, toxic_count = np.bincount(
        sample["toxic"].to_numpy().astype(int), sample["rows"].to_numpy(), 2
    )
    sample_labels = texts.sparkSession.createDataFrame(
        sample.select(["doc_id", "toxic"]), "doc_id long, toxic boolean"
    )
    return (
        settle(texts.join(broadcast(sample_labels), "doc_id")),
        int(toxic_count),
        int(clean_count),
    )


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean texts containing each feature, pre-aggregating as many batches as fit in memory."""

    def aggregate_counts(buffer: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, is_toxic = map(np.concatenate, zip(*buffer))
        features, total = np.unique(hashes, return_counts=True)
        toxic = np.bincount(
            np.searchsorted(features, np.sort(hashes[is_toxic])),
            minlength=len(features),
        )
        return pa.record_batch(
            {"cue": features.view(np.int64), "toxic": toxic, "clean": total - toxic}
        )

    buffer = []
    for batch in split_text_batches(batches):
        sentences = _Sentences(batch["text"])
        labels = batch["toxic"].to_numpy(zero_copy_only=False)
        for positions, hashes in sentences.cues():
            by_text = Ragged(
                hashes, np.searchsorted(positions, sentences.words.hashes.bounds)
            ).distinct()
            buffer.append((by_text.values, np.repeat(labels, by_text.sizes)))
        if sum(len(hashes) for hashes, _ in buffer) >= _COUNT_BUFFER_SIZE:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _select_cues(
    sample: DataFrame,
    toxic_count: int,
    clean_count: int,
    settings: ToxicityTrainingSettings,
) -> np.ndarray:
    """Return the sorted hashes of the features most associated with the toxic class by a likelihood-ratio test."""
    counts = sample.mapInArrow(_count_cues, "cue long, toxic long, clean long")
    totals = counts.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    prior = (toxic_count + 1) / (toxic_count + clean_count + 2)
    toxic_rate = toxic / (toxic + clean)
    llr = toxic * log(toxic_rate / prior) + coalesce(
        clean * log((1 - toxic_rate) / (1 - prior)), lit(0.0)
    )
    candidates = totals.filter(
        (toxic >= settings.min_toxic_documents) & (toxic_rate > prior)
    )
    top_features = (
        candidates.orderBy(llr.desc(), "cue").limit(settings.max_cues).collect()
    )
    return np.sort(
        np.array([row.cue for row in top_features], np.int64).view(np.uint64)
    )


def _fit_noisy_or(
    bags: pa.Table, num_features: int, settings: ToxicityTrainingSettings
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and the leak by minimising the L1-regularised log loss of the document labels."""
    is_toxic = bags["toxic"].to_numpy().astype(bool)
    doc_features = Ragged.from_arrow(bags["cues"])
    is_start = Ragged.from_arrow(bags["opens"]).values.astype(bool)
    feature_idx = doc_features.values.astype(np.int64)
    sentence_idx = np.cumsum(is_start) - 1
    doc_idx = doc_features.owners()[is_start]

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, leak = params[:-1], np.exp(params[-1])
        weight_sums = np.bincount(sentence_idx, weights[feature_idx])
        hazards = leak + np.bincount(
            doc_idx, _compute_hazards(weight_sums), len(is_toxic)
        )
        doc_grad = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        sentence_grad = doc_grad[doc_idx] * sigmoid(_BASELINE_LOGIT + weight_sums)
        weight_grad = (
            np.bincount(feature_idx, sentence_grad[sentence_idx], num_features)
            + settings.sparsity
        )
        # A pseudo-count of one clean document keeps the leak low when there is no training data.
        return np.append(weight_grad, leak * (doc_grad.sum() + 1))

    initial_params = np.append(np.zeros(num_features), _BASELINE_LOGIT)
    params = minimise(
        compute_gradient,
        initial_params,
        settings.steps,
        rate=0.3,
        floor=np.append(np.zeros(num_features), -12.0),
    )
    return params[:-1], float(np.exp(params[-1]))
