from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from skyledger.llm import queries, queries_sql
from skyledger.llm.arrays import Ragged, mix64
from skyledger.llm.components import connected_components
from skyledger.llm.jaccard import JaccardJoin, drop_near_duplicates
from skyledger.llm.prefixes import PrefixScheme
from skyledger.llm.tiles import TiledSimilarityJoin, intersection_sizes
from tests.comparing import assert_tables_equal, to_sorted_records
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    reference_tokenize,
    generate_words,
    run_sql,
    shingles,
)


def brute_force_jaccard(texts, threshold_percent=80):
    """Return the pairs that meet the Jaccard threshold and the expected rows of ``JaccardJoin.classes``."""
    sets = [shingles(reference_tokenize(text)) for text in texts]
    pairs = [
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if sets[left]
        and 100 * len(sets[left] & sets[right])
        >= threshold_percent * len(sets[left] | sets[right])
    ]
    labels = list(range(len(sets)))
    for pair in pairs:
        min_label, max_label = sorted(labels[doc_id] for doc_id in pair)
        labels = [min_label if label == max_label else label for label in labels]
    degrees = np.bincount(np.array(pairs, int).ravel(), minlength=len(sets))
    return pairs, [
        (doc_id, len(sets[doc_id]), labels[doc_id], degrees[doc_id])
        for doc_id in range(len(sets))
    ]


@pytest.fixture(scope="module")
def families():
    """Generate texts on both sides of the similarity threshold.

    Includes one large cluster, small clusters, a chain of successive edits and texts with shared boilerplate.
    """
    rng = random.Random(1)
    large_base = generate_words(rng, 120)
    footer = generate_words(rng, 60)
    chain_words = generate_words(rng, 90)
    texts = [apply_random_edits(rng, large_base, rng.randrange(4)) for _ in range(120)]
    for _ in range(40):
        small_base = generate_words(rng, rng.choice([1, 4, 5, 9, 30, 300]))
        texts += [
            apply_random_edits(rng, small_base, rng.randrange(3)) for _ in range(3)
        ]
        texts += [
            chain_words := apply_random_edits(rng, chain_words, 1),
            generate_words(rng, rng.randrange(15)) + footer,
        ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("scheme", [PrefixScheme(80, (2, 30)), PrefixScheme(55, (4,))])
def test_join_finds_all_similar_pairs_across_shards_and_blocks(
    spark, small_shards, families, scheme
):
    join = JaccardJoin(documents(spark, families), scheme=scheme, block_shingles=10_000)
    pairs, classes = brute_force_jaccard(families, scheme.percent)
    assert to_sorted_records(join.classes()) == classes
    assert to_sorted_records(join.members()) == [
        (doc_id, families.index(text)) for doc_id, text in enumerate(families)
    ]
    representatives = set(map(families.index, families))
    assert to_sorted_records(join.pairs(), "doc_id", "other_id") == [
        pair for pair in pairs if representatives.issuperset(pair)
    ]


def test_components_are_exact_when_skipping_comparisons_within_known_clusters(
    spark, families
):
    join = JaccardJoin(documents(spark, families), block_shingles=4_000)
    assert to_sorted_records(join.components()) == [
        row[:3] for row in brute_force_jaccard(families)[1]
    ]


def test_texts_with_same_shared_shingles_cluster_directly_transitively_or_not_at_all(
    spark,
):
    rng = random.Random(3)
    direct_base, transitive_base, unmatched_base = (
        generate_words(rng, 104) for _ in range(3)
    )
    texts = [
        base + generate_words(rng, suffix_length)
        for base, suffix_length in [
            (direct_base, 12),
            (transitive_base, 13),
            (unmatched_base, 13),
        ]
        for _ in range(5)
    ]
    texts = [
        " ".join(words)
        for words in [
            *texts,
            transitive_base,
            direct_base + generate_words(rng, 13),
            *texts[1::5],
        ]
    ]
    join, (pairs, classes) = JaccardJoin(documents(spark, texts)), brute_force_jaccard(
        texts
    )
    assert [row[2] for row in classes[:15]] == [0] * 5 + [5] * 5 + [10, 11, 12, 13, 14]
    assert to_sorted_records(join.classes()) == classes
    assert to_sorted_records(join.pairs(), "doc_id", "other_id") == [
        pair for pair in pairs if max(pair) < 17
    ]


def test_large_cluster_is_connected_with_two_tiles_per_member(spark):
    shared_columns = "array(7L) AS signatures", "sequence(1L, 19L) AS shingles"
    sets_df = spark.range(2_000).selectExpr(
        "id AS doc_id", "1L AS copies", "20L AS n_shingles", *shared_columns
    )
    forest_df = TiledSimilarityJoin(80, block_shingles=25_000).spanning_forest(sets_df)
    assert forest_df.count() == 2 * 2_000
    assert to_sorted_records(connected_components(forest_df.filter("root < node"))) == [
        (node, 0) for node in range(1, 2_000)
    ]


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_sets_at_threshold_share_a_signature_when_rarest_tokens_differ(percent):
    scheme = PrefixScheme(percent, (3, 6))
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 150), 1000, 4097]:
        tokens = mix64(rng.integers(1 << 62, size=union_size).astype(np.uint64))
        frequencies = rng.integers(rng.integers(2, 9), 10, size=union_size)
        order = np.lexsort((tokens, frequencies))
        difference, intersection = np.split(
            order, [union_size - scheme.least_overlap(union_size)]
        )
        for left_mask in (
            np.ones(len(difference), bool),
            rng.random(len(difference)) < 0.5,
        ):
            sets = [
                np.append(difference[mask], intersection)
                for mask in (left_mask, ~left_mask)
            ]
            assert len(
                np.intersect1d(
                    *(
                        scheme.signatures(tokens[indices], frequencies[indices])
                        for indices in sets
                    )
                )
            )


def test_single_frequent_token_yields_no_candidate_and_signature_count_is_linear():
    tokens = np.sort(mix64(np.arange(1, 40_000, dtype=np.uint64)))
    sets = tokens[:20_000], np.append(tokens[:1], tokens[20_000:])
    rare_signatures, frequent_signatures = (
        [
            PrefixScheme().signatures(token_set, np.full(20_000, frequency))
            for token_set in sets
        ]
        for frequency in (2, 10**6)
    )
    assert len(np.intersect1d(*rare_signatures)) == 1
    assert len(np.intersect1d(*frequent_signatures)) == 0
    assert len(frequent_signatures[0]) < 3 * 20_000


def test_intersection_sizes_match_numpy_for_rare_and_frequent_tokens():
    rng = np.random.default_rng(0)
    sets = [
        np.unique(rng.integers(rng.choice([3000, 50_000]), size=2500))
        for _ in range(50)
    ]
    sizes = intersection_sizes(
        Ragged.from_rows(sets[:30], np.int64), Ragged.from_rows(sets[20:], np.int64)
    )
    assert sizes.tolist() == [
        [len(np.intersect1d(left, right)) for right in sets[20:]] for left in sets[:30]
    ]


def test_connected_components_handles_long_shuffled_path(spark):
    nodes = random.Random(0).sample(range(-50, 4950), 5000)
    edges = [sorted(pair, reverse=True) for pair in zip(nodes, nodes[1:])] + [
        (5001, 5000)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    )
    assert to_sorted_records(components_df) == [
        *((node, -50) for node in range(-49, 4950)),
        (5001, 5000),
    ]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(random.Random(2), 200_000))
    texts = [
        None,
        "",
        "",
        " \n",
        "A b",
        "a\tB",
        "a b",
        "a b",
        "a b",
        long_text,
        f"{long_text} more",
        "one",
        "two",
    ]
    docs_df = documents(spark, texts, [0, 1, 2, 3, 4, 5, 6, 6, None, 7, 8, 9, 9])
    empty_doc_rows = [(doc_id, 0, doc_id, 0) for doc_id in range(4)]
    nonempty_doc_rows = [
        (4, 1, 4, 2),
        (5, 1, 4, 2),
        (6, 1, 4, 2),
        (7, 199_996, 7, 1),
        (8, 199_997, 7, 1),
        (9, 1, 9, 0),
    ]
    assert (
        to_sorted_records(JaccardJoin(docs_df).classes())
        == empty_doc_rows + nonempty_doc_rows
    )
    assert_tables_equal(
        drop_near_duplicates(docs_df),
        docs_df.filter("doc_id IS NULL OR doc_id NOT IN (5, 6, 8)"),
    )


def test_deduplicates_rows_with_same_id_and_text(spark):
    rows = [
        (None, "no id"),
        (None, "no id"),
        (1, "same"),
        (2, None),
        (2, "other"),
        (3, "alone"),
    ]
    ids, texts = zip(*rows, *[(1, "same"), (2, None)] * 50)
    docs_df = documents(spark, texts, ids).withColumn(
        "notes", expr("map('part', spark_partition_id())")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_sorted_records(deduplicated_df, "doc_id", "text") == rows


def test_handles_empty_input(spark):
    assert JaccardJoin(documents(spark, [])).classes().isEmpty()


def test_query_matches_reference_sql(spark, medium_sample):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_CLASSES, medium_sample)
    assert_tables_equal(queries.near_duplicate_classes(spark, medium_sample), expected)
