"""Build a training mix from raw documents: remove toxic text, near-duplicates and benchmark leaks, redact PII, then mix.

Each stage takes the SparkSession, the previous stage's output, and the corpus directory containing its auxiliary tables.
"""

from __future__ import annotations

from argparse import ArgumentParser
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.jaccard import drop_near_duplicates
from skyledger.llm.mixing import mix, assign_cyclic_weights
from skyledger.llm.pii import fit_pii
from skyledger.llm.queries import SOURCE_WEIGHTS
from skyledger.llm.tables import read_table
from skyledger.llm.toxicity import fit_toxicity
from skyledger.session import build_session, new_scratch_folder
from skyledger.sources.files import staged


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop all documents it flags."""
    return fit_toxicity(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping the smallest ``doc_id`` in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``."""
    return fit_pii(docs).redact(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its target weight, adding a ``copy`` index column."""
    return mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, staging intermediate results as Parquet, and return the final result.

    The result is written to ``output``, which must not already exist, or to the shared scratch directory by default.
    Intermediate files are deleted afterwards.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = output or new_scratch_folder(spark, "corpus")
    *intermediate_stages, (_, last_stage) = PIPELINE_STAGES
    with ExitStack() as stack:
        for name, stage in intermediate_stages:
            docs = stack.enter_context(staged(stage(spark, docs, sf_dir), name))
        result = last_stage(spark, docs, sf_dir)
        result.write.parquet(output)
    return spark.read.schema(result.schema).parquet(output)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the mix")
    given = parser.parse_args()
    run_pipeline(build_session(), given.corpus, given.output)
