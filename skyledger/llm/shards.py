"""Corpus-wide lookups for every n-gram of every document, without shuffling one row per n-gram.

Documents are hash-partitioned by id into shards of a few megabytes. Each shard reduces its n-grams to sorted distinct
keys and sends one compressed message per key range to the task that aggregates that range. Results come back in key
order, so replies omit the keys. A hot key found in a third of the corpus costs one entry per shard, like any other.

The numbers of shards and ranges both grow with the corpus, so one message per (shard, range) pair would eventually hold
a single key. With more than ``FAN_OUT`` ranges, messages are routed through relays instead. A relay merges the requests
of a group of senders for one wide range, forwards them split into narrower ranges, and routes the replies back. The
results are the same either way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.arrays import run_start_mask

SHARD_BYTES_SETTING = "spark.skyledger.shardBytes"
SHARD_BYTES = 6 << 20
SHARDS_PER_RANGE = 2
# Maximum messages per sender and key family. At this limit, a full shard still has a few hundred keys per message.
FAN_OUT = 4096

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "family": pa.int32(),
        "key_range": pa.int32(),
        "key_bits": pa.int32(),
        "entries": pa.int32(),
        "nonzero_keys": pa.int64(),
        "columns": pa.list_(pa.binary()),
    }
)
_MESSAGE_SPARK_SCHEMA = from_arrow_schema(_MESSAGE_ARROW_SCHEMA)

Columns = Sequence[np.ndarray]
Combine = Callable[[np.ndarray, Columns], Columns]


class Lookup(NamedTuple):
    """A shard's request for one key family: sorted distinct keys below ``2 ** bits`` and their shard-local values."""

    keys: np.ndarray
    bits: int
    values: Columns


def add_up(groups: np.ndarray, values: Columns) -> Columns:
    """Sum each value column by key and return the key's totals for every entry."""
    return [np.bincount(groups, column).astype(np.int64)[groups] for column in values]


def _compress_column(column: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit values, so that small values take little space."""
    width = max(1, (int(column.view(np.uint64).max()).bit_length() + 7) // 8)
    planes = column.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return bytes([width]) + pa.compress(planes, "zstd", asbytes=True)


def _decompress_column(compressed: bytes, length: int) -> np.ndarray:
    width = compressed[0]
    planes = np.frombuffer(
        pa.decompress(compressed[1:], width * length, "zstd"), np.uint8
    ).reshape(width, length)
    column = np.zeros((length, 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        column[:, byte_index] = plane
    return column.view(np.int64).ravel()


def _decode_message(parcel: dict) -> list[np.ndarray]:
    return [
        _decompress_column(column, parcel["entries"]) for column in parcel["columns"]
    ]


def _encode_message(shard: int, family: int, key_range: int, columns: Columns) -> dict:
    header = {"shard": shard, "family": family, "key_range": key_range}
    return {
        **header,
        "entries": len(columns[0]),
        "columns": [_compress_column(column) for column in columns],
    }


def _build_requests(
    shard: int, lookups: Iterable[tuple[int, Lookup]], range_count: int
) -> pa.Table:
    messages = []
    for family, (keys, bits, values) in lookups:
        key_ranges = family * range_count + ((keys >> (bits - 32)) * range_count >> 32)
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(key_ranges)), len(keys)]
        ):
            key_deltas = np.diff(keys[start:end], prepend=np.uint64(0))
            columns = [
                key_deltas,
                *(column[start:end].astype(np.int64) for column in values),
            ]
            messages.append(
                {
                    **_encode_message(shard, family, int(key_ranges[start]), columns),
                    "key_bits": bits,
                }
            )
    return pa.Table.from_pylist(messages, _MESSAGE_ARROW_SCHEMA)


class _MergedRequests:
    """Decoded request entries for one key range, ordered by sender regardless of arrival order."""

    def __init__(self, requests: pa.Table):
        self._parcels = requests.sort_by("shard").to_pylist()
        key_deltas, *values = zip(*map(_decode_message, self._parcels))
        self._keys = np.concatenate([np.cumsum(column) for column in key_deltas]).view(
            np.uint64
        )
        self._values = [np.concatenate(column) for column in values]

    def answer(self, combine: Combine) -> pa.Table:
        keys, groups = np.unique(self._keys, return_inverse=True)
        results = combine(groups, self._values)
        is_nonzero = np.zeros(len(keys), bool)
        is_nonzero[groups[results[0] != 0]] = True
        return self._replies(results, int(is_nonzero.sum()))

    def send_on(self, fan_out: int, range_count: int) -> pa.Table:
        """Forward all entries as requests from a single sender, partitioned into ``range_count`` narrower ranges."""
        first_message = self._parcels[0]
        order = np.argsort(self._keys, kind="stable")
        merged = Lookup(
            self._keys[order],
            first_message["key_bits"],
            [column[order] for column in self._values],
        )
        return _build_requests(
            first_message["shard"] // fan_out,
            [(first_message["family"], merged)],
            range_count,
        )

    def hand_back(self, replies: pa.Table) -> pa.Table:
        """Convert replies to the forwarded requests into replies to the original senders."""
        inverse_order = np.argsort(np.argsort(self._keys, kind="stable"))
        (results,) = _decode_replies(replies).values()
        return self._replies(
            [column[inverse_order] for column in results],
            pc.sum(replies["nonzero_keys"]).as_py(),
        )

    def _replies(self, results: Columns, nonzero_count: int | None) -> pa.Table:
        offsets = np.cumsum([0, *(message["entries"] for message in self._parcels)])
        replies = [
            _encode_message(
                message["shard"],
                message["family"],
                message["key_range"],
                [column[start:end] for column in results],
            )
            for message, (start, end) in zip(self._parcels, pairwise(offsets))
        ]
        replies[0]["nonzero_keys"] = nonzero_count
        return pa.Table.from_pylist(replies, _MESSAGE_ARROW_SCHEMA)


def plan_routing(range_count: int) -> tuple[int, int]:
    """Return the minimum number of relay hops needed to reach ``range_count`` ranges, and the fan-out per sender."""
    hops = 0
    while FAN_OUT ** (hops + 1) < range_count:
        hops += 1
    return hops, next(
        fan_out
        for fan_out in range(1, FAN_OUT + 1)
        if fan_out ** (hops + 1) >= range_count
    )


def _exchange_requests(
    requests: DataFrame, combine: Combine, hops: int, fan_out: int, range_count: int
) -> DataFrame:
    """Route requests for ``range_count`` ranges through ``hops`` remaining relay hops and return the replies."""
    if not hops:
        return _group_round_robin(requests, "key_range").applyInArrow(
            lambda rows: _MergedRequests(rows).answer(combine), _MESSAGE_SPARK_SCHEMA
        )
    next_range_count = range_count * fan_out
    grouped_requests = _group_by_relay(requests, f"shard div {fan_out}", "key_range")
    forwarded = grouped_requests.applyInArrow(
        lambda rows: _MergedRequests(rows).send_on(fan_out, next_range_count),
        _MESSAGE_SPARK_SCHEMA,
    )
    grouped_replies = _group_by_relay(
        _exchange_requests(forwarded, combine, hops - 1, fan_out, next_range_count),
        "shard",
        f"key_range div {fan_out}",
    )
    return grouped_requests.cogroup(grouped_replies).applyInArrow(
        lambda rows, replies: _MergedRequests(rows).hand_back(replies),
        _MESSAGE_SPARK_SCHEMA,
    )


def _group_by_relay(
    messages: DataFrame, sender_group_expr: str, wide_range_expr: str
) -> GroupedData:
    keyed = messages.selectExpr(
        "*",
        f"int({sender_group_expr}) AS senders",
        f"int({wide_range_expr}) AS wide_range",
    )
    return keyed.groupBy("senders", "wide_range")


def _decode_replies(replies: pa.Table) -> dict[int, Columns]:
    parts_by_family: dict[int, list[Columns]] = {}
    for message in replies.sort_by("key_range").to_pylist():
        parts_by_family.setdefault(message["family"], []).append(
            _decode_message(message)
        )
    return {
        family: [np.concatenate(column) for column in zip(*parts)]
        for family, parts in parts_by_family.items()
    }


def nonzero_keys(replies: DataFrame, family: int) -> int:
    """Count the distinct keys in a family whose first result column is nonzero."""
    return (
        replies.where(col("family") == family).agg(F.sum("nonzero_keys")).first()[0]
        or 0
    )


@dataclass(frozen=True)
class Shards:
    """Rows with ``doc_id`` and ``text`` in ``count`` shards. Each ``shard`` covers an equal range of id hashes."""

    rows: DataFrame
    count: int
    text_bytes: int

    @classmethod
    def of(cls, texts: DataFrame, multiple_of: int = 1) -> Shards:
        """Compute the total text size and create enough shards to bound shard size and use every core."""
        spark = texts.sparkSession
        shard_bytes = int(spark.conf.get(SHARD_BYTES_SETTING, str(SHARD_BYTES)))
        # Add a fixed per-row overhead so that empty texts cannot accumulate in one shard.
        text_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
        min_shards = min(
            2 * spark.sparkContext.defaultParallelism,
            math.ceil(16 * text_bytes / shard_bytes),
        )
        num_shards = multiple_of * math.ceil(
            max(text_bytes / shard_bytes, min_shards) / multiple_of
        )
        return cls(_with_shard(texts, num_shards), num_shards, text_bytes)

    def including(self, annotations: DataFrame) -> Shards:
        """Add annotation rows to the same shards as their documents. Columns missing from either side are null."""
        return replace(
            self,
            rows=self.rows.unionByName(
                _with_shard(annotations, self.count), allowMissingColumns=True
            ),
        )

    def key_bits(self, collision_rate: float) -> int:
        """Return the hash width (32 to 64 bits) for a per-n-gram collision probability below ``collision_rate``."""
        max_words = self.text_bytes / 2
        return min(64, max(32, math.ceil(math.log2(max_words / collision_rate))))

    def each(
        self, func: Callable[[pa.Table], pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to each shard and return the resulting rows."""
        return _group_round_robin(self.rows, "shard").applyInArrow(
            lambda shard: func(shard), schema
        )

    def pool(
        self, build_lookups: Callable[[pa.Table], Iterable[Lookup]], combine: Combine
    ) -> DataFrame:
        """Aggregate the lookups that ``build_lookups`` produces for each shard and return the replies.

        ``combine`` receives each entry's key index and the values that all shards sent for a key range, and returns
        columns with one result per entry.
        """
        hops, fan_out = plan_routing(math.ceil(self.count / SHARDS_PER_RANGE))
        requests = _group_round_robin(self.rows, "shard").applyInArrow(
            lambda key, shard: _build_requests(
                key[0].as_py(), enumerate(build_lookups(shard)), fan_out
            ),
            _MESSAGE_SPARK_SCHEMA,
        )
        return _exchange_requests(requests, combine, hops, fan_out, range_count=fan_out)

    def resolve(
        self,
        replies: DataFrame,
        func: Callable[[pa.Table, dict[int, Columns]], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func`` to each shard and its lookup results, in key order, for each family in which it had keys."""
        cogrouped = _group_round_robin(self.rows, "shard").cogroup(
            _group_round_robin(replies, "shard")
        )
        return cogrouped.applyInArrow(
            lambda shard, messages: func(shard, _decode_replies(messages)), schema
        )


def _with_shard(rows: DataFrame, num_shards: int) -> DataFrame:
    return rows.withColumn(
        "shard",
        expr(
            f"int(shiftright(shiftrightunsigned(xxhash64(doc_id), 32) * {num_shards}, 32))"
        ),
    )


def _group_round_robin(rows: DataFrame, group_column: str) -> GroupedData:
    """Assign numbered groups to partitions round-robin, avoiding the skew that hash partitioning would cause."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionById(num_partitions, group_column).groupBy(group_column)
