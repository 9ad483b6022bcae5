"""Finding and redacting personal data by weak supervision, without hand-labelled spans.

Labelers vote on every candidate span in the corpus. Spark counts the patterns of votes, and expectation-maximisation
estimates from their agreements how reliable each labeler is (Dawid and Skene, 1979). The resulting probabilities
label the candidates, and a logistic regression learns from them to judge a span by its votes, shape, words and
context. Well-formed mail addresses, IP addresses, card numbers and international phone numbers are kept regardless.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, when, xxhash64

from skyledger.llm.arrays import Ragged
from skyledger.llm.descent import minimise, sigmoid
from skyledger.llm.frames import map_text_batches, sanitise_text, settle
from skyledger.llm.pii_labelers import (
    KINDS,
    LABELERS,
    Candidate,
    find_candidate_spans,
    votes,
)
from skyledger.llm.pii_lexicon import Gazetteer
from skyledger.operators.keyed import get_top_n_per_key

# What is believed of a labeler beforehand, and how many contested votes that belief is worth.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 20
# A labeler is assumed to be better than chance and never to be infallible.
RELIABILITY_RANGE = (0.6, 0.99)
# The label of a candidate on which all labelers abstain.
UNSUPPORTED_SPAN_PROBABILITY = 0.05

_EM_STEPS = 200
_RIDGE_PENALTY = 0.1
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "certain": pa.bool_(),
    }
)
_SPANS_DDL = "array<struct<kind: string, start: long, end: long, score: double, certain: boolean>>"
_EXAMPLE_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "votes": pa.list_(pa.int8()),
        "features": pa.list_(pa.int64()),
    }
)
_SHAPE_PARTS = re.compile(r"(?P<digits>[0-9]+)|[^\W\d]+")


@dataclass(frozen=True)
class PiiModel:
    """Each labeler's estimated reliability by name, and the span classifier's weights by hashed feature."""

    gazetteer: Gazetteer
    reliabilities: dict[str, float]
    weights: dict[int, float]
    threshold: float = 0.6

    def find(self, docs: DataFrame) -> DataFrame:
        """Per row, ``doc_id`` and its ``spans``, ordered by kind and start; none for a null or empty text.

        A span has a ``kind``, ``start`` and exclusive ``end`` in code points, the classifier's ``score``, and whether
        it is ``certain`` by its form alone. Certain spans of different kinds may overlap, and no others do.
        """

        @arrow_udf(_SPANS_DDL)
        def spans(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.spans(text.as_py()) for text in texts], pa.list_(_SPAN_TYPE)
            )

        return docs.select("doc_id", spans(sanitise_text("text")).alias("spans"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """``docs`` with each span of ``text`` replaced by its kind, as in ``[EMAIL]``. A null text stays null."""

        @arrow_udf("string")
        def redacted(texts: pa.Array) -> pa.Array:
            return pa.array(
                ("".join(self._redacted(text.as_py())) for text in texts),
                pa.string(),
                size=len(texts),
            )

        return docs.withColumn(
            "text", when(col("text").isNotNull(), redacted(sanitise_text("text")))
        )

    def spans(self, text: str) -> list[tuple[str, int, int, float, bool]]:
        scored = [
            (span.certain, self._score(span), span)
            for span in find_candidate_spans(text)
        ]
        found, covered = [], bytearray(len(text))
        for certain, score, span in sorted(
            scored, key=lambda entry: entry[:2], reverse=True
        ):
            if (
                certain
                or score >= self.threshold
                and not any(covered[span.start : span.end])
            ):
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                found.append((span.kind, span.start, span.end, score, certain))
        return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1]))

    def _score(self, span: Candidate) -> float:
        features = _extract_features(span, votes(span, self.gazetteer))
        return float(
            sigmoid(sum(self.weights.get(feature, 0.0) for feature in features))
        )

    def _redacted(self, text: str) -> Iterator[str]:
        resume = 0
        for kind, start, end, *_ in sorted(self.spans(text), key=lambda span: span[1]):
            if start >= resume:
                yield f"{text[resume:start]}[{kind.upper()}]"
            resume = max(resume, end)
        yield text[resume:]


def fit_pii(
    docs: DataFrame, gazetteer: Gazetteer = Gazetteer(), max_examples: int = 20_000
) -> PiiModel:
    """Learn from the candidates in all of ``docs``; repeated rows count as often as they occur.

    The reliabilities come from every candidate. The classifier is fitted on about ``max_examples`` distinct ones at
    most, drawn evenly from the patterns of votes so that rare patterns are learned too. A corpus without candidates
    gives a model that finds only what is certain.
    """

    def examples_in(batch: pa.RecordBatch) -> pa.RecordBatch:
        cast = (
            (span, votes(span, gazetteer))
            for text in batch["text"].to_pylist()
            for span in find_candidate_spans(text)
        )
        rows = [
            {"kind": span.kind, "votes": own, "features": _extract_features(span, own)}
            for span, own in cast
        ]
        return pa.RecordBatch.from_pylist(rows, _EXAMPLE_SCHEMA)

    schema = "kind string, votes array<byte>, features array<long>"
    examples = settle(
        map_text_batches(docs.select(sanitise_text("text")), examples_in, schema)
    )
    # There are at most three to the power of the labelers for each kind.
    patterns = (
        examples.groupBy("kind", "votes").count().orderBy("kind", "votes").toArrow()
    )
    reliabilities = estimate_reliabilities(
        _vote_matrix(patterns), patterns["count"].to_numpy()
    )

    drawn = (
        examples.distinct()
        .withColumn("draw", xxhash64("features"))
        .withColumn("salt", expr("draw & 255"))
    )
    per_pattern = max(1, max_examples // max(1, len(patterns)))
    # Ranking in salted groups first keeps the commonest pattern from gathering in one task.
    salted = get_top_n_per_key(drawn, ["kind", "votes", "salt"], ["draw"], per_pattern)
    sample = (
        get_top_n_per_key(
            salted.drop("place"), ["kind", "votes"], ["draw"], per_pattern
        )
        .toArrow()
        .sort_by("draw")
    )
    weights = _fit_classifier(
        Ragged.from_arrow(sample["features"]),
        compute_soft_labels(_vote_matrix(sample), reliabilities),
    )
    names = (labeler.__name__ for labeler in LABELERS)
    return PiiModel(gazetteer, dict(zip(names, reliabilities.tolist())), weights)


def estimate_reliabilities(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each labeler is right when it votes, from rows of votes (1, -1 or 0) and how often each occurs.

    A lone vote says nothing about its labeler, so only rows with several take part.
    """
    counts = counts * (np.abs(patterns).sum(axis=1) > 1)
    reliabilities = np.full(patterns.shape[1], PRIOR_RELIABILITY)
    for _ in range(_EM_STEPS):
        personal = compute_soft_labels(patterns, reliabilities)
        right = (counts * personal) @ (patterns > 0) + (counts * (1 - personal)) @ (
            patterns < 0
        )
        estimates = (right + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            counts @ (patterns != 0) + PRIOR_VOTES
        )
        reliabilities = estimates.clip(*RELIABILITY_RANGE)
    return reliabilities


def compute_soft_labels(patterns: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """The probability that a span with each row of votes is personal, if labelers err independently."""
    return np.where(
        patterns.any(axis=1),
        sigmoid(patterns @ np.log(reliabilities / (1 - reliabilities))),
        UNSUPPORTED_SPAN_PROBABILITY,
    )


def _vote_matrix(rows: pa.Table) -> np.ndarray:
    return Ragged.from_arrow(rows["votes"]).values.reshape(-1, len(LABELERS))


def _extract_features(span: Candidate, cast: list[int]) -> list[int]:
    shape = _SHAPE_PARTS.sub(
        lambda part: str(len(part[0])) if part["digits"] else "a", span.value
    )
    named = [
        "bias",
        span.kind,
        f"{span.kind} shape {shape}",
        *(
            f"{span.kind} word {word}"
            for word in span.words[:1] + span.words[-1:]
            if word.isalpha()
        ),
        *(f"{span.kind} before {word}" for word in span.before),
        *(f"{span.kind} after {word}" for word in span.after[:1]),
        *(
            f"{prefix} vote {number} {vote}"
            for number, vote in enumerate(cast)
            if vote
            for prefix in ("", span.kind)
        ),
    ]
    return [zlib.crc32(name.encode()) for name in dict.fromkeys(named)]


def _fit_classifier(examples: Ragged, labels: np.ndarray) -> dict[int, float]:
    """Ridge logistic regression against soft labels."""
    features, columns = np.unique(examples.values, return_inverse=True)
    rows = examples.owners()

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = sigmoid(examples.sums(weights[columns])) - labels
        return (
            np.bincount(columns, errors[rows], len(features)) + _RIDGE_PENALTY * weights
        )

    return dict(
        zip(
            features.tolist(),
            minimise(gradient, np.zeros(len(features)), steps=300, rate=0.1).tolist(),
        )
    )
