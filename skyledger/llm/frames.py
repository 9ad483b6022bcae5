"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    sha2,
    struct,
    to_json,
    xxhash64,
)

from skyledger.llm.words import split_text_batches
from skyledger.session import materialize
from skyledger.sources.files import staged

MAX_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitise_text(column: str) -> Column:
    """Cast ``column`` to string, filling nulls with an empty string and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, sanitised ``text`` and ``extra_cols`` to avoid name collisions with temporary columns."""
    return docs.select(col("doc_id").cast("long"), sanitise_text("text"), *extra_cols)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def map_text_batches(
    rows: DataFrame, batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to Arrow batches that hold a bounded amount of ``text``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(batch_fn, split_text_batches(batches))

    return rows.mapInArrow(process_partition, schema)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    A DataFrame reads this setting at creation time and deletes its shuffle files after its action completes.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and delete the upstream shuffle files, which are no longer needed."""
    with _enable_shuffle_cleanup(rows.sparkSession):
        return materialize(rows.select("*"))


@contextmanager
def settled(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``settle``, but stage ``rows`` as temporary Parquet files that are deleted when the context exits."""
    with ExitStack() as stack:
        with _enable_shuffle_cleanup(rows.sparkSession):
            staged_df = stack.enter_context(staged(rows.select("*"), purpose))
        yield staged_df


def bounded_sample(rows: DataFrame, size: int, *key_cols: str) -> DataFrame:
    """Return the first ``size`` rows ordered by ``draw``, a hash of the unique key ``key_cols``.

    Prefilter to roughly twice ``size`` rows; otherwise every partition would send ``size`` rows to a single task.
    """
    hashed_df = settle(rows.withColumn("draw", xxhash64(*key_cols)))
    fraction = (2 * size + 100) / max(1, hashed_df.count())
    return (
        hashed_df.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
        .orderBy("draw")
        .limit(size)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows.

    Only the row count is checked, so ``df`` should have just a few small columns.
    """
    df = settle(df)
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded_df``."""
    join_key = unique_column_name(docs, "rejected_id")
    return docs.join(
        broadcast_if_small(excluded_df.select(col("doc_id").alias(join_key))),
        col("doc_id") == col(join_key),
        "left_anti",
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deterministically deduplicate rows with the same non-null ``doc_id`` and the same ``text``.

    IDs are counted first so that only rows with duplicate IDs need to be ranked.
    """
    duplicate_ids_df = settle(
        docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    if duplicate_ids_df.isEmpty():
        return docs
    join_key = unique_column_name(docs, "repeated_id")
    row_num_col = unique_column_name(docs, "place")
    candidates_df = docs.join(
        broadcast_if_small(duplicate_ids_df.select(col("doc_id").alias(join_key))),
        col("doc_id") == col(join_key),
        "semi",
    )
    dedup_window = Window.partitionBy("doc_id", sha2("text", 256)).orderBy(
        xxhash64(to_json(struct("*")))
    )
    deduplicated_df = (
        candidates_df.withColumn(row_num_col, row_number().over(dedup_window))
        .filter(col(row_num_col) == 1)
        .drop(row_num_col)
    )
    return exclude_documents(docs, duplicate_ids_df).union(deduplicated_df)
