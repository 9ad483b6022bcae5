from __future__ import annotations

import math
import random

import pytest

from skyledger.llm import queries
from skyledger.llm.toxicity import ToxicityTrainingSettings, fit_toxicity
from tests.comparing import assert_tables_equal, to_sorted_records
from tests.llm.corpus import documents, generate_words, run_sql

# Nonsense words are placeholders for insults. STEM gets a different suffix on each use.
INSULT, STEM = "grobnik", "zarfel"


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def labelled(spark):
    rng, texts = random.Random(0), []
    for doc_id in range(300):
        sentences = [
            generate_words(rng, 8, vocabulary=500) for _ in range(rng.randrange(1, 30))
        ]
        if doc_id % 5 == 0:
            rng.choice(sentences).insert(
                3, INSULT if doc_id % 10 else f"{STEM}{doc_id}"
            )
        texts.append(". ".join(map(" ".join, sentences)))
    return documents(spark, texts), labels(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


def test_locates_toxic_sentences_from_document_level_labels(spark, model):
    text = f"Ça va 😀 w1. You {INSULT.upper()}, w2! Version 1.5 is w3?\n{STEM}ine w4\nw5 w6."
    (row,) = model.score(documents(spark, [text])).collect()
    assert [text[start:end] for start, end, _ in row.sentences] == [
        f"You {INSULT.upper()}, w2",
        f"{STEM}ine w4",
    ]
    non_toxic_prob = math.exp(-model.leak) * math.prod(
        1 - sentence.score for sentence in row.sentences
    )
    assert 1 - row.score == pytest.approx(non_toxic_prob, rel=0.05)


def test_handles_edge_case_rows(spark, model):
    long_text = "w1 w2 w3. " * 200_000
    texts = [None, "", "?!", long_text, f"{long_text}{INSULT}", INSULT, INSULT, INSULT]
    docs = documents(spark, texts, [0, 1, 2, 3, 4, 5, 5, None])
    scores = to_sorted_records(model.score(docs), "doc_id", "score")
    assert [doc_id for doc_id, score in scores if 0.5 < score <= 1] == [None, 4, 5, 5]
    assert [doc_id for doc_id, score in scores if 0 <= score < 0.1] == [0, 1, 2, 3]
    assert_tables_equal(model.drop_toxic(docs), docs.filter("doc_id < 4"))
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "rows", [[], [(0, None), (None, 1), (99, 1)], [(0, 0), (0, 0), (1, 0)]]
)
def test_drops_nothing_when_trained_without_toxic_examples(spark, rows):
    docs = documents(spark, [INSULT, None])
    assert_tables_equal(fit_toxicity(docs, labels(spark, rows)).drop_toxic(docs), docs)


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled):
    (docs, labels_df), training_settings = labelled, ToxicityTrainingSettings(
        max_documents=150
    )
    original_model, coalesced_model = (
        fit_toxicity(df, labels_df, training_settings)
        for df in (docs, docs.coalesce(1))
    )
    assert original_model.weights.tolist() == coalesced_model.weights.tolist() != []
    assert not len(
        fit_toxicity(docs, labels_df, ToxicityTrainingSettings(max_text_bytes=10)).cues
    )


def test_query_predicts_held_out_labels(spark, medium_sample):
    true_labels = dict(
        to_sorted_records(run_sql("SELECT doc_id, toxic FROM labels", medium_sample))
    )
    rows = queries.toxicity_scores(spark, medium_sample).filter("held_out").collect()
    preds_on_toxic, preds_on_non_toxic = (
        [row.predicted for row in rows if true_labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert sum(preds_on_toxic) >= 0.5 * len(preds_on_toxic)
    assert sum(preds_on_non_toxic) <= 0.03 * len(preds_on_non_toxic)
