"""Helpers for building small synthetic text corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "shard digest copies copy plan size score spans verdict values cuts training toxic rejected_id weight length "
    "threshold start count place repeated_id"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(
    rng: random.Random, count: int, vocabulary: int = 10**6
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        num_removed, num_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        words[index : index + num_removed] = generate_words(rng, num_added)
    return words


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_ASCII_LOWER))


def shingles(words: Sequence[str], length: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + length])
        for start in range(max(1, len(words) - length + 1))
    } - {()}


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create documents in three partitions with all conflicting columns. IDs start at 0 unless ``ids`` is given."""
    texts = pa.array(list(texts), pa.string())
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": texts,
        }
    )
    return add_conflicting_columns(spark.createDataFrame(table).repartition(3))


def add_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark", "labels", "pages"):
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, f'{name}.parquet')}'"
            )
        return connection.sql(sql).to_arrow_table()
