from __future__ import annotations

import random
from collections import Counter
from itertools import product

import duckdb
import pytest

from skyledger.llm import queries, queries_sql
from skyledger.llm.decontamination import (
    ContainmentSearch,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import assert_tables_equal, to_sorted_records
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_words,
    run_sql,
    shingles,
)


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    ("percent", "item_words"), [(80, [5, 6, 14, 60]), (50, [200, 400])]
)
def test_finds_contamination_across_document_sizes(spark, percent, item_words):
    rng = random.Random(percent)
    items = [generate_words(rng, rng.choice(item_words)) for _ in range(30)]
    texts = [
        generate_words(rng, rng.choice([0, 10, 300, 8000]))
        + apply_random_edits(rng, item, rng.randrange(2 + len(item) // 6))
        for item in items * 6
    ]
    benchmark_shingles = [shingles(item) for item in items]
    overlaps = [
        (doc_id, item_id, len(doc_shingles & item_shingles), len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in enumerate(benchmark_shingles)
    ]
    expected = [
        overlap for overlap in overlaps if 100 * overlap[2] >= percent * overlap[3]
    ]
    assert 30 < len(expected) < len(texts)

    docs_df = documents(spark, map(" ".join, texts))
    benchmark_df = benchmark(spark, map(" ".join, items))
    matches_df = find_contamination(
        docs_df,
        benchmark_df,
        ContainmentSearch(percent=percent),
        block_characters=60 * item_words[-1],
    )
    assert to_sorted_records(matches_df.drop("containment")) == expected


def test_finds_items_shorter_than_a_shingle_in_longer_documents(spark):
    rng = random.Random(0)
    items = [
        " ".join(generate_words(rng, size, vocabulary=4))
        for size in (1, 2, 3, 4, 5) * 4
    ]
    texts = [
        " ".join(generate_words(rng, size, vocabulary=4))
        for size in (0, 1, 2, 3, 4, 5, 6, 200) * 5
    ]
    pairs = product(enumerate(texts), enumerate(items))
    expected = [
        (doc_id, item_id, 1, 1, 1.0)
        for (doc_id, text), (item_id, item) in pairs
        if f" {item} " in f" {text} "
    ]
    docs_df = documents(spark, texts)
    benchmark_df = benchmark(spark, items)
    assert to_sorted_records(find_contamination(docs_df, benchmark_df)) == expected
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.select("doc_id", "text").toArrow())
        connection.register(
            "benchmark", benchmark_df.select("item_id", "text").toArrow()
        )
        assert (
            sorted(connection.sql(queries_sql.BENCHMARK_LEAKS).fetchall()) == expected
        )


def test_large_benchmark_returns_same_matches_without_collect_or_broadcast(
    spark, monkeypatch
):
    rng = random.Random(1)
    items = [generate_words(rng, size) for size in (1, 2, 3, 4, 5, 14, 60, 300) * 2]
    texts = [
        generate_words(rng, size) + apply_random_edits(rng, item, size % 2)
        for item in items
        for size in (0, 1, 10, 3001)
    ]
    edge_case_texts = [None, "", "?!", *[" ".join(items[6]).upper()] * 3]
    docs_df = documents(
        spark,
        [*edge_case_texts, *map(" ".join, texts)],
        [-1, -2, -3, -4, -4, None, *range(len(texts))],
    )
    benchmark_df = benchmark(
        spark,
        [*edge_case_texts, *map(" ".join, items)],
        [-1, -2, -3, -4, -4, None, *range(len(items))],
    )
    expected_df = find_contamination(docs_df, benchmark_df)
    assert expected_df.count() > 2 * len(items)

    def fail_if_called(*_):
        pytest.fail("The items were gathered in one process.")

    with monkeypatch.context() as patch:
        patch.setattr(type(benchmark_df), "toLocalIterator", fail_if_called)
        patch.setattr(type(benchmark_df), "toArrow", fail_if_called)
        patch.setattr(type(spark.sparkContext), "broadcast", fail_if_called)
        matches_df = find_contamination(docs_df, benchmark_df, block_characters=100)
    assert Counter(matches_df.collect()) == Counter(expected_df.collect())
    assert find_contamination(
        documents(spark, []), benchmark_df, block_characters=100
    ).isEmpty()


def test_larger_documents_and_shorter_items_need_more_bins():
    def find_min_bits(item_size, document_size):
        return next(
            bits
            for bits in range(1, 65)
            if ContainmentSearch().bins_to_agree(item_size, document_size, bits)
        )

    assert (
        find_min_bits(300, 2**10)
        < find_min_bits(300, 2**16)
        < 16
        < find_min_bits(10, 2**16)
        < find_min_bits(1, 2**16)
    )


def test_handles_edge_case_rows(spark):
    item = "Où est la clé de la maison?"
    contaminated_text = "filler " * 300_000 + "(OÙ EST, la clé de\nla maison)"
    docs_df = documents(
        spark,
        [None, "", contaminated_text, item, item, item, "yes", "yes indeed"],
        [0, 1, 2, 3, 3, None, 4, 5],
    )
    benchmark_df = benchmark(spark, [None, "", "?!", item, "Yes."])
    matches = to_sorted_records(
        find_contamination(docs_df, benchmark_df), "doc_id", "item_id"
    )
    assert matches == [(None, 3), (2, 3), (3, 3), (3, 3), (4, 4), (5, 4)]
    assert_tables_equal(
        drop_contaminated(docs_df, benchmark_df),
        docs_df.filter("doc_id IS NULL OR doc_id IN (0, 1)"),
    )
    assert find_contamination(docs_df, benchmark(spark, [])).isEmpty()
    assert find_contamination(documents(spark, []), benchmark_df).isEmpty()


def test_rejected_documents_above_row_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr("skyledger.llm.frames.MAX_BROADCAST_ROWS", 1)
    clean_df = drop_contaminated(
        documents(spark, ["a", "a", "b"]), benchmark(spark, ["a"])
    )
    assert "broadcast" not in clean_df._jdf.queryExecution().analyzed().toString()
    assert to_sorted_records(clean_df, "text") == [("b",)]


def test_query_matches_reference_sql(spark, medium_sample):
    assert_tables_equal(
        queries.benchmark_leaks(spark, medium_sample),
        run_sql(queries_sql.BENCHMARK_LEAKS, medium_sample),
    )
