from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from skyledger.llm.tables import read_table
from tests.comparing import to_sorted_records
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, generate_words

TOXIC, COPY, NEAR_COPY, LEAK, PERSONAL = range(100, 105)
REPEATED = 3


def write_corpus(data_dir, rows=None):
    """Write 100 labelled documents plus one per edge case. The toxic word and email address are synthetic."""
    rng = random.Random(0)
    texts = [
        " ".join(generate_words(rng, 80, 300) + ["grobnik"] * (i % 5 == 0))
        for i in range(101)
    ]
    benchmark_text = " ".join(generate_words(rng, 20))
    texts += [
        texts[1],
        f"{texts[2]} more",
        f"see {benchmark_text} here",
        "mail kim@example.org",
        None,
        "",
        "w1 w2. " * 100_000,
    ]
    ids, texts = [*range(len(texts)), REPEATED, None], [
        *texts,
        texts[REPEATED],
        "no id",
    ]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": pa.nulls(len(ids), pa.string()),
            "source": [[None, "a", "b"][i % 3] for i in range(len(ids))],
            "n_chars": [None if text is None else len(text) for text in texts],
            **{name: ["extra"] * len(ids) for name in CONFLICTING_COLUMN_NAMES},
        },
        "labels": {
            "doc_id": range(100),
            "toxic": [int(i % 5 == 0) for i in range(100)],
        },
        "benchmark": {"item_id": [0], "text": [benchmark_text]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns)[:rows], data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    docs = original_docs = read_table(spark, data_dir, "documents")
    dropped_ids = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        stage_input, docs = docs, spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == original_docs.dtypes
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in to_sorted_records(
                    stage_input.select("doc_id").exceptAll(docs.select("doc_id"))
                )
            ]
        )
    assert dropped_ids == [
        [*range(0, 100, 5), TOXIC],
        [REPEATED, COPY, NEAR_COPY],
        [LEAK],
        [],
    ]
    assert to_sorted_records(
        docs.exceptAll(original_docs), "doc_id", "text", "n_chars"
    ) == [(PERSONAL, "mail [EMAIL]", 12)]

    mixed_docs = corpus_pipeline.run_pipeline(spark, data_dir)
    assert mixed_docs.drop("copy_").subtract(docs).isEmpty()
    small_source_filter = "source = 'a'"
    assert (
        mixed_docs.filter(small_source_filter).count()
        == 2 * docs.filter(small_source_filter).count()
    )


@pytest.mark.parametrize("rows", [0, 1])
def test_handles_empty_and_single_document_corpora(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, rows)).count()
        <= 2 * rows
    )
