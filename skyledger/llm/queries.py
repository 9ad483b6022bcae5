"""Corpus operators with their production settings, exposed as functions of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    sha2,
    size,
    transform,
)

from skyledger.llm.decontamination import find_contamination
from skyledger.llm.html_text import extract_text
from skyledger.llm.jaccard import JaccardJoin
from skyledger.llm.language_model import InterpolatedModel
from skyledger.llm.mixing import allocate_copies, assign_cyclic_weights
from skyledger.llm.pii import fit_pii
from skyledger.llm.pii_labelers import CERTAIN_KINDS
from skyledger.llm.tables import read_table
from skyledger.llm.top_k import top_inner_products
from skyledger.llm.toxicity import fit_toxicity

SOURCE_WEIGHTS = (3, 1, 2)
QUANTISATION_STEPS = 64
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold using a deterministic hash that other tools can reproduce."""
    return crc32(col("doc_id").cast("string")) % num_folds


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the ``certain`` spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, folder, "documents")
    certain_spans = F.filter("spans", lambda span: span.certain)
    return (
        fit_pii(docs)
        .find(docs)
        .select(
            "doc_id",
            *map(count_certain_spans, CERTAIN_KINDS),
            sha2(format_spans(certain_spans), 256).alias("base_sha256"),
            format_spans(col("spans")).alias("spans"),
        )
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, after quantising to steps of 1/64."""
    # floor() turns NaN and infinities into integers; adding x - x makes them NaN, so their vectors are excluded.
    quantised = transform(
        col("embedding").cast("array<double>"),
        lambda x: floor(QUANTISATION_STEPS * x) + (x - x),
    )
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantised.alias("embedding")
    )
    neighbours = top_inner_products(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )
    return neighbours.withColumn("score", col("score").try_cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document contains 80% or more of the item's 5-word shingles."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under trigram and add-one unigram models trained on 6 of 7 folds."""
    model = InterpolatedModel(
        read_table(spark, folder, "documents"), training=_assign_fold(7) != 2
    )
    return model.scores().selectExpr(
        "doc_id",
        "NOT training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score base_score",
        "score",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the visible text from each HTML page."""
    return extract_text(read_table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document contributes to a mix of 150% of the corpus.

    Source weights cycle through 3, 1, 2.
    """
    docs = read_table(spark, folder, "documents")
    allocations = allocate_copies(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return allocations.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and degree at a Jaccard threshold of 0.8 on 5-word shingles."""
    return JaccardJoin(read_table(spark, folder, "documents")).classes()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and offending sentence count, training on 4 of 5 label folds."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _assign_fold(5) == 0
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("sentences").alias("n_offending_sentences"),
    )
