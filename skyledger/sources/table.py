"""Parquet-backed tables with atomic appends and upserts.

The jobs need row-level updates and isolation from partial writes, and plain Parquet provides neither.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, desc, expr, lit

from skyledger.functions.times import month_span, month_sql
from skyledger.operators.keyed import TimeRanges, deduplicate_by_key
from skyledger.schemas import TableSchema
from skyledger.sources.files import Commit, CommitFolder, Folder, write_files
from skyledger.sources.landed import create_file_stream_reader, stream_landed

ADOPT = "adopt"
APPEND = "append"
UPSERT = "upsert"
# Compaction commits, which supersede a range of earlier commits.
MERGED_APPENDS = "appends"
MERGED_UPSERTS = "upserts"

# Partition column for tables whose schema defines a time column.
MONTH_COLUMN = "month"
# An upserted row with this flag set deletes its key instead of updating it.
TOMBSTONE_COLUMN = "withdrawn"

MAX_OPEN_WRITES = 32
# Recompact a commit only once later commits total this multiple of its row count, to avoid rewriting large ones.
COMPACTION_GROWTH_FACTOR = 4

_MANIFEST_FILE = "_commit.json"


@dataclass(frozen=True)
class CommitMetadata(Commit):
    """A commit with its row count and month partitions, or the external Parquet path it references."""

    rows: int = 0
    months: Sequence[int] = ()
    source: str | None = None

    @property
    def replaces(self) -> bool:
        return self.kind in (UPSERT, MERGED_UPSERTS)


@dataclass(frozen=True)
class WriteResult:
    """The rows of one write, read back from the table's files."""

    rows: DataFrame
    count: int


class Table:
    """A table that commits each write to a new subfolder, partitioned by month if it has a time column.

    Writes accept an idempotency ``token``. Repeating a write with the same token is a no-op, so
    micro-batches are safe to replay. A plain Parquet file or folder can also be opened, but is
    read-only. ``on_write`` is called after each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: TableSchema,
        on_write: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.layout = layout
        self._log = CommitFolder(spark, location)
        self.location = self._log.folder.location
        self._on_write = on_write
        self._partitions = {MONTH_COLUMN: "int"} if layout.time else {}

    def create(self, starting_from: str | None = None) -> Table:
        """Create the table if it has no commits yet.

        ``starting_from`` is the path of existing Parquet data to bootstrap from. Those files are
        never copied or modified, so the cost does not depend on the amount of history.
        """
        if self._log.latest() is None:
            self._require_writable()
            self._log.folder.create()
            if starting_from:
                self._require_columns(str(starting_from))
                with self._log.commit(ADOPT) as staging_folder:
                    metadata = {
                        "source": Folder(self.spark, starting_from).absolute(),
                        "months": [],
                    }
                    staging_folder.write_json(
                        _MANIFEST_FILE, {"write": metadata, "earlier": []}
                    )
        return self

    def read(
        self, before: str | None = None, during: TimeRanges | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the commit with the token ``before``.

        ``during`` filters rows to the given time ranges and prunes the other month partitions.
        """
        df = self.by_month(before)
        if during is not None:
            df = df.filter(during.cover(self.layout.time) & during.touch(MONTH_COLUMN))
        return df.drop(MONTH_COLUMN)

    def by_month(self, before: str | None = None) -> DataFrame:
        """Read a snapshot including its partition column, so callers can apply partition filters later."""
        token_commit = self._log.with_token(before)
        snapshot_commit = (
            self._log.numbered(token_commit.number - 1)
            if token_commit
            else self._log.latest()
        )
        if snapshot_commit is None and not self._is_created():
            self._require_columns(self.location)
            return self._scan_plain(self.location)
        return _drop_tombstones(self._combine(self._open_after(snapshot_commit)))

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits, as with plain Parquet."""
        latest_commit = self._log.latest()
        return latest_commit.number if latest_commit else 0

    def written_since(self, version: int) -> DataFrame:
        """Return current rows inserted or updated after ``version``, plus any older rows compacted with them."""
        return _drop_tombstones(
            self._combine(
                [commit for commit in self.open_writes() if commit.number > version]
            )
        ).drop(MONTH_COLUMN)

    def appended(self) -> DataFrame:
        """Return all rows written by ``append``, ignoring later updates and deletes."""
        return self._scan(
            [commit for commit in self._log.commits() if commit.kind == APPEND]
        ).drop(MONTH_COLUMN, TOMBSTONE_COLUMN)

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream the table's initial data, then each append in full as it is committed.

        ``batch_bytes`` splits a backlog into micro-batches by file. Use it only when ordering does not matter.
        """
        if not self._is_created():
            self._require_columns(self.location)
            return stream_landed(
                self.spark, self.location, self.layout, batch_bytes=batch_bytes
            )
        reader = create_file_stream_reader(self.spark, batch_bytes).option(
            "recursiveFileLookup", True
        )
        appends_df = reader.load(
            f"{self.location}/*.{APPEND}.*", self.layout.file_format, self.layout.ddl
        )
        if external_path := _get_external_source(
            self._open_after(self._log.numbered(1))
        ):
            return stream_landed(
                self.spark, external_path, self.layout, batch_bytes=batch_bytes
            ).unionByName(appends_df)
        return appends_df

    def append(self, rows: DataFrame, token: str | None = None) -> WriteResult:
        """Append rows. Missing columns are filled with null, except the serial column, which is auto-generated."""
        return self._write_once(APPEND, rows, token)

    def upsert(self, rows: DataFrame, token: str | None = None) -> WriteResult:
        """Insert or fully replace rows by key. ``rows`` must contain at most one row per key."""
        return self._write_once(UPSERT, rows, token)

    def compact(self) -> None:
        """Rewrite all current rows, including external data, as a single commit sorted by time."""
        if self.open_writes():
            self._write(MERGED_APPENDS, self._arranged(self.read()), None, earlier=[])

    def has_write(self, token: str | None) -> bool:
        return self._log.with_token(token) is not None

    def open_writes(self) -> list[CommitMetadata]:
        """Return the active commits that make up the current snapshot."""
        return self._open_after(self._log.latest())

    def _open_after(self, commit: Commit | None) -> list[CommitMetadata]:
        if commit is None:
            return []
        manifest = self._manifest(commit)
        entries = (
            CommitMetadata(**fields)
            for fields in [*manifest["earlier"], asdict(commit) | manifest["write"]]
        )
        return [entry for entry in entries if entry.rows or entry.source]

    def _combine(self, commits: Sequence[CommitMetadata]) -> DataFrame:
        """Merge the commits and return the latest version of each row, including tombstones."""
        base_commits = [commit for commit in commits if not commit.replaces]
        base_df = self._scan([commit for commit in base_commits if not commit.source])
        if external_path := _get_external_source(commits):
            base_df = (
                self._scan_plain(external_path)
                .withColumn(TOMBSTONE_COLUMN, lit(False))
                .unionByName(base_df)
            )
        upserts = [commit for commit in commits if commit.replaces]
        if not upserts:
            return base_df
        merge_key = [*self.layout.key, *self._partitions]
        changes_df = self._scan(upserts, "_metadata.file_path AS _version")
        latest_df = (
            deduplicate_by_key(changes_df, merge_key, [desc("_version")])
            if len(upserts) > 1
            else changes_df
        ).drop("_version")
        if not base_commits:
            return latest_df
        # Limit the anti join to month partitions with changes. External files are pruned by the time column instead.
        months = sorted({month for commit in upserts for month in commit.months})
        changed_ranges = TimeRanges.around([*map(month_span, months)])
        is_affected = (
            changed_ranges.cover(self.layout.time) & changed_ranges.touch(MONTH_COLUMN)
            if months
            else lit(True)
        )
        is_unaffected = (
            ~changed_ranges.cover(self.layout.time)
            & ~changed_ranges.touch(MONTH_COLUMN)
            if months
            else lit(False)
        )
        return latest_df.unionByName(
            base_df.filter(is_affected).join(changes_df, merge_key, "left_anti")
        ).unionByName(base_df.filter(is_unaffected))

    def _write_once(self, kind: str, rows: DataFrame, token: str | None) -> WriteResult:
        commit = self._log.with_token(token)
        if commit is None:
            self.create()._merge_if_crowded()
            commit = self._write(kind, rows, token, self.open_writes())
        return WriteResult(
            _drop_tombstones(self._scan([commit])).drop(MONTH_COLUMN),
            self._manifest(commit)["write"]["rows"],
        )

    def _merge_if_crowded(self) -> None:
        """Compact small recent commits into one, so a long-running stream does not degrade read performance."""
        commits = self.open_writes()
        row_counts = [commit.rows for commit in commits if not commit.source]
        if len(row_counts) < MAX_OPEN_WRITES:
            return
        candidates = (
            i
            for i in range(-len(row_counts), -1)
            if row_counts[i] * COMPACTION_GROWTH_FACTOR <= sum(row_counts[i + 1 :])
        )
        start = next(candidates, -2)
        kind = (
            MERGED_UPSERTS
            if any(commit.replaces for commit in commits[start:])
            else MERGED_APPENDS
        )
        self._write(
            kind,
            self._arranged(self._combine(commits[start:])),
            None,
            earlier=commits[:start],
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return (
            rows.repartitionByRange(self.layout.time)
            if self.layout.time
            else rows.hint("rebalance")
        )

    def _write(
        self,
        kind: str,
        rows: DataFrame,
        token: str | None,
        earlier: Sequence[CommitMetadata],
    ) -> Commit:
        serial_column = self.layout.serial
        last_serial = self._last_serial() if serial_column else 0
        observation = Observation()
        months = collect_set(
            MONTH_COLUMN if self.layout.time else lit(None).cast("int")
        ).alias("months")
        rows = self._conform(rows, last_serial, kind).observe(
            observation,
            F.count("*").alias("rows"),
            months,
            F.max(serial_column or lit(0)).alias("serial"),
        )
        if self.layout.time:
            rows = rows.sortWithinPartitions(MONTH_COLUMN, self.layout.time)
        with self._log.commit(kind, token) as staging_folder:
            write_files(
                rows,
                staging_folder.location,
                self.layout.file_format,
                list(self._partitions),
            )
            metrics = observation.get
            last_serial = max(last_serial, metrics.pop("serial") or 0)
            manifest = {
                "write": metrics,
                "last_serial": last_serial,
                "earlier": [*map(asdict, earlier)],
            }
            staging_folder.write_json(_MANIFEST_FILE, manifest)
        if self._on_write:
            self._on_write()
        return self._log.latest()

    def _stored_columns(self, kind: str) -> dict[str, str]:
        tombstone_field = (
            {TOMBSTONE_COLUMN: "boolean"} if kind in (UPSERT, MERGED_UPSERTS) else {}
        )
        return {**self.layout.columns, **tombstone_field, **self._partitions}

    def _conform(self, rows: DataFrame, last_serial: int, kind: str) -> DataFrame:
        columns = self._stored_columns(kind)
        input_columns = rows.columns
        exprs = {name: name if name in input_columns else "NULL" for name in columns}
        if serial_column := self.layout.serial:
            # Each task generates IDs from its own range, so they stay unique across task retries.
            exprs[serial_column] = (
                f"coalesce({exprs[serial_column]}, {last_serial + 1}L + monotonically_increasing_id())"
            )
        if time_column := self.layout.time:
            exprs[MONTH_COLUMN] = (
                f"coalesce({month_sql(time_column)}, raise_error('Every stored row needs its {time_column}.'))"
            )
        return rows.selectExpr(
            *(
                f"cast({exprs[name]} AS {data_type}) AS {name}"
                for name, data_type in columns.items()
            )
        )

    def _last_serial(self) -> int:
        latest_commit = self._log.latest()
        if latest_commit is None:
            return 0
        if latest_commit.kind == ADOPT:
            return self.read().agg(F.max(self.layout.serial)).first()[0] or 0
        return self._manifest(latest_commit)["last_serial"]

    def _scan(self, commits: Sequence[Commit], *extra_exprs: str) -> DataFrame:
        """Read commits with ``TOMBSTONE_COLUMN`` and any partition column. They must be all appends or all upserts."""
        columns = self._stored_columns(commits[0].kind if commits else APPEND)
        if commits:
            locations = [f"{self.location}/{commit.name}" for commit in commits]
            # Partition discovery expects a single base path, but each commit has its own.
            reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
            df = reader.load(
                locations, self.layout.file_format, TableSchema(columns).ddl
            ).selectExpr("*", *extra_exprs)
        else:
            null_columns_sql = ", ".join(
                f"cast(NULL AS {data_type}) AS {name}"
                for name, data_type in columns.items()
            )
            df = self.spark.sql(f"SELECT {null_columns_sql} LIMIT 0")
        return df.withColumn(
            TOMBSTONE_COLUMN,
            expr(
                f"{TOMBSTONE_COLUMN} <=> true"
                if TOMBSTONE_COLUMN in columns
                else "false"
            ),
        )

    def _scan_plain(self, location: str) -> DataFrame:
        df = self.spark.read.load(location, "parquet", self.layout.ddl)
        return (
            df.withColumn(MONTH_COLUMN, expr(month_sql(self.layout.time)))
            if self.layout.time
            else df
        )

    def _manifest(self, commit: Commit) -> dict:
        return (self._log.folder / commit.name).read_json(_MANIFEST_FILE)

    def _is_created(self) -> bool:
        """Return whether the location has commits or is an empty folder, rather than plain files or a missing path."""
        folder = self._log.folder
        return (
            self._log.latest() is not None
            or folder.exists()
            and not folder.is_file()
            and not any(folder.names())
        )

    def _require_columns(self, location: str) -> None:
        """Raise if required columns are missing, since an explicit read schema would silently fill them with nulls."""
        missing = set(self.layout.columns) - {
            *self.layout.optional,
            *self.spark.read.parquet(location).columns,
        }
        if missing:
            raise ValueError(
                f"{location} lacks the columns {', '.join(sorted(missing))}."
            )

    def _require_writable(self) -> None:
        if self._log.folder.exists() and not self._is_created():
            raise ValueError(
                f"{self.location} holds plain files. Create a table elsewhere that starts from them."
            )


def _get_external_source(commits: Sequence[CommitMetadata]) -> str | None:
    return commits[0].source if commits else None


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(f"NOT {TOMBSTONE_COLUMN}").drop(TOMBSTONE_COLUMN)
