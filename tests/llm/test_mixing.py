from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, expr, lit

from skyledger.llm import queries
from skyledger.llm.mixing import (
    Mixture,
    allocate_copies,
    mix,
    assign_cyclic_weights,
    compute_source_targets,
)
from tests.comparing import assert_tables_equal, to_sorted_records
from tests.llm.corpus import documents


def create_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sources = spark.createDataFrame(
        [(10, 3.0), (120, 2.0), (170, 1.0), (0, 5.0)], "source_size long, weight double"
    )
    targets = to_sorted_records(
        compute_source_targets(sources, Mixture()), "source_size", "target"
    )
    assert targets == [(0, 0), (10, 20), (120, 240), (170, 190)]


def test_sample_matches_prefix_of_full_pareto_ordering(spark):
    rng = random.Random(0)
    texts = ["w " * int(rng.paretovariate(1.2)) for _ in range(3000)]
    docs = documents(spark, texts).withColumn("source", lit("a"))
    df = allocate_copies(
        docs, create_weights_df(spark, a=1), Mixture(total_share=1.3, seed=7)
    )
    df = df.selectExpr(
        "*", "(shiftrightunsigned(xxhash64(7, doc_id), 12) + 0.5D) / pow(2, 52) AS draw"
    )
    df = df.selectExpr("*", "log2(size + 2) AS priority").toPandas()
    target_size = 0.3 * df["size"].sum()
    inclusion_probs = target_size * df["priority"] / (df["priority"] * df["size"]).sum()
    df["odds_ratio"] = (
        df["draw"] / (1 - df["draw"]) * (1 - inclusion_probs) / inclusion_probs
    )
    ordered = df.sort_values("odds_ratio")
    assert (
        ordered["copies"]
        == 1 + (ordered["size"].cumsum() - ordered["size"] / 2 <= target_size)
    ).all()


def test_sampling_by_document_count_is_fixed_size_and_weighted_by_priority(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'a' AS source", "1 + 2 * (id % 2) AS quality"
    )
    mixture = Mixture(
        total_share=0.4, size=lambda: lit(1), priority=lambda _: col("quality")
    )
    (_, low_quality_count), (_, high_quality_count) = to_sorted_records(
        mix(docs, create_weights_df(spark, a=1), mixture).groupBy("quality").count()
    )
    assert low_quality_count + high_quality_count == 8000
    assert (low_quality_count, high_quality_count) == pytest.approx(
        (2000, 6000), abs=150
    )


def test_handles_edge_case_rows(spark):
    texts = [None, "", "a\tb", "a\tb", "c d e", "w " * 300_000, "unweighted", " "]
    source_col = expr(
        "CASE WHEN doc_id = 3 THEN 'long' WHEN doc_id = 4 THEN 'other' WHEN doc_id = 5 THEN 'blank' END"
    )
    docs = documents(spark, texts, [0, 1, 2, 2, None, 3, 4, 5]).withColumn(
        "source", source_col
    )
    weights = assign_cyclic_weights(docs.where("NOT source <=> 'other'"), (3, 1))
    mixture = Mixture(total_share=2)
    assert to_sorted_records(weights) == [(None, 3), ("blank", 3), ("long", 1)]
    assert to_sorted_records(
        allocate_copies(docs, weights, mixture), "doc_id", "size", "copies"
    ) == [
        (None, 3, 2),
        (0, 0, 2),
        (1, 0, 2),
        (2, 2, 2),
        (2, 2, 2),
        (3, 300_000, 2),
        (4, 1, 0),
        (5, 0, 0),
    ]
    expected = docs.where("doc_id IS NULL OR doc_id < 4").selectExpr(
        "*", "explode(array(1, 2)) AS copy_"
    )
    assert_tables_equal(mix(docs, weights, mixture), expected)
    assert mix(docs.limit(0), weights).isEmpty()


def test_query_is_deterministic_and_within_half_a_document_of_each_target(
    spark, medium_sample
):
    result = queries.source_mix(spark, medium_sample)
    assert_tables_equal(result, queries.source_mix(spark, medium_sample))
    pdf = result.toPandas()
    sources = (
        pdf.groupby(["source_size", "target"])
        .agg(taken=("taken", "sum"), largest=("size", "max"))
        .reset_index()
    )
    assert sources["target"].sum() == pytest.approx(1.5 * pdf["size"].sum())
    assert (
        (sources["taken"] - sources["target"]).abs() <= sources["largest"] / 2
    ).all()
    assert (pdf["taken"] <= 2 * pdf["size"]).all()
