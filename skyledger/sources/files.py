"""File system helpers and atomic writes for any Hadoop-compatible storage."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass
from typing import Any

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from skyledger.session import new_scratch_folder, get_shared_folder

_COMMIT_NAME_PATTERN = re.compile(
    r"(?P<number>\d{10})\.(?P<kind>[a-z]+)\.(?P<token>[\w-]+)"
)

# By default, a file stream skips files over a week older than the latest one seen, which can drop copied files.
ALL_FILES_OPTIONS = {"maxFileAge": "3650d"}

# Preserve microseconds; the default JSON timestamp format truncates to milliseconds.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class Folder:
    """A file system path accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(self.location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        child = copy(self)
        child.location, child._path = f"{self.location}/{name}", self._new_path(
            self._path, name
        )
        return child

    def absolute(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> Iterator[str]:
        """Lazily list entry names, skipping those that Spark treats as hidden."""
        entries = self._system.listStatusIterator(self._path) if self.exists() else None
        while entries is not None and entries.hasNext():
            if not (name := entries.next().getPath().getName()).startswith(("_", ".")):
                yield name

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def rename(self, target: Folder) -> None:
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.location} to {target.location}.")

    def write_json(self, name: str, content: Any) -> None:
        stream = self._system.create(self._new_path(self._path, name), False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()


@dataclass(frozen=True)
class Commit:
    """A completed write, identified by its sequence number, operation type and idempotency token."""

    number: int
    kind: str
    token: str

    @classmethod
    def parse(cls, name: str) -> Commit | None:
        match = _COMMIT_NAME_PATTERN.fullmatch(name)
        return match and cls(int(match["number"]), match["kind"], match["token"])

    @property
    def name(self) -> str:
        return f"{self.number:010d}.{self.kind}.{self.token}"


class CommitFolder:
    """An append-only log of atomic commits, stored as subfolders numbered from 1.

    Each write is staged in a hidden subfolder and then renamed. Commits are never modified or
    deleted, so readers are isolated from writers. Assumes a single writer at a time.

    Just before the rename, the commit is indexed by number and token. Lookups use this index, so
    neither reads nor writes need to list the full commit history.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.folder = Folder(spark, location)
        self._noted = 0

    def commits(self) -> list[Commit]:
        """Return all commits in order. Requires a full directory listing."""
        return list(filter(None, map(Commit.parse, sorted(self.folder.names()))))

    def numbered(self, number: int) -> Commit | None:
        return self._look_up(f"number-{number}") if number > 0 else None

    def with_token(self, token: str | None) -> Commit | None:
        return None if token is None else self._look_up(f"token-{token}")

    def latest(self) -> Commit | None:
        """Return the latest commit, using an exponential search over the index."""
        last_indexed, step = self._noted, 1
        while step:
            if (self.folder / f"_index/number-{last_indexed + step}").exists():
                last_indexed, step = last_indexed + step, 2 * step
            else:
                step //= 2
        self._noted = last_indexed
        return self.numbered(last_indexed) or self.numbered(last_indexed - 1)

    @contextmanager
    def commit(self, kind: str, token: str | None = None) -> Iterator[Folder]:
        """Yield a hidden staging folder and commit it if the block succeeds."""
        previous_commit = self.latest()
        commit = Commit(
            previous_commit.number + 1 if previous_commit else 1,
            kind,
            token or uuid.uuid4().hex,
        )
        if Commit.parse(commit.name) is None:
            raise ValueError(
                f"A token may hold only letters, digits, hyphens and underscores, unlike {token!r}."
            )
        staging_folder = self.folder / f"_draft-{uuid.uuid4().hex}"
        yield staging_folder
        if self.numbered(commit.number):
            raise RuntimeError(
                f"Another writer changed {self.folder.location} meanwhile; run the job again."
            )
        (self.folder / f"_index/number-{commit.number}/{commit.name}").create()
        if token:
            (self.folder / f"_index/token-{token}/{commit.name}").create()
        staging_folder.rename(self.folder / commit.name)

    def _look_up(self, key: str) -> Commit | None:
        """Look up a commit by index key, ignoring orphaned entries from writes that failed before the rename."""
        indexed_names = (self.folder / f"_index/{key}").names()
        return next(
            (
                Commit.parse(name)
                for name in indexed_names
                if (self.folder / name).exists()
            ),
            None,
        )


def write_files(
    rows: DataFrame,
    location: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``rows`` to a location that must not exist yet."""
    options = _JSON_OPTIONS if file_format == "json" else {}
    rows.write.save(
        location, file_format, partitionBy=list(partition_by) or None, **options
    )


def compute_fingerprint(spark: SparkSession, location: str) -> str:
    """Return a fingerprint that changes when any file under ``location`` is added, removed or rewritten."""
    files_df = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    return "{}-{}".format(
        *files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path in the shared folder and delete it on exit."""
    folder = Folder(spark, new_scratch_folder(spark, purpose))
    try:
        yield folder.location
    finally:
        folder._system.delete(folder._path, True)


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet and yield the result, so repeated reads benefit from column pruning.

    The data is written to a unique path in the shared folder and deleted on exit.
    """
    spark = rows.sparkSession
    with temporary_folder(spark, purpose) as location:
        write_files(rows, location)
        yield spark.read.schema(rows.schema).parquet(location)


class PeriodicCheckpointer:
    """Cache an iterative job's RDD and checkpoint it at intervals of ``every`` updates.

    Spark retains checkpoints by default, so this class deletes its own once a newer one is written.
    """

    def __init__(
        self, spark: SparkSession, rows: RDD, storage_level: StorageLevel, every: int
    ):
        get_shared_folder(spark)
        self.rows = rows.persist(storage_level)
        self._spark = spark
        self._level = storage_level
        self._every = every
        self._changes = 0
        self._cached: list[RDD] = []
        self._checkpoints: list[Folder] = []

    def change(self, partition_func: Callable) -> None:
        """Apply ``partition_func`` to each partition. An action must have materialized the RDD since the last update."""
        self._retire_rows(keep=1)
        self.rows, self._changes = (
            self.rows.mapPartitions(partition_func).persist(self._level),
            self._changes + 1,
        )
        if self._changes % self._every == 0:
            self.rows.checkpoint()

    def close(self) -> None:
        self._retire_rows(keep=0)

    def _retire_rows(self, keep: int) -> None:
        self._cached.append(self.rows)
        if self._changes and self.rows.isCheckpointed():
            self._checkpoints.append(Folder(self._spark, self.rows.getCheckpointFile()))
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpoints) > keep:
            folder = self._checkpoints.pop(0)
            folder._system.delete(folder._path, True)
