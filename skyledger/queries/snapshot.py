"""Snapshot table access, plus the as-of timestamp and time ranges used by snapshot queries."""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.functions.times import DAY
from skyledger.schemas import TableSchema
from skyledger.session import new_scratch_folder
from skyledger.sources.landed import read_landed
from skyledger.sources.report import ReportFolder
from skyledger.sources.store import Store
from skyledger.sources.table import Table

AS_OF = datetime(2026, 4, 1, 12, tzinfo=timezone.utc)
WEEK_START = AS_OF - 7 * DAY
BACKFILL_START = date(2026, 1, 1)

# Arrival timestamp column for each stored table.
ARRIVAL_TIME_COLUMNS = {
    "observations": "ingested_at",
    "alerts": "created_at",
    "predictions": "created_at",
}

SNAPSHOT_TABLES = {
    "stations": schemas.STATIONS,
    "weather_codes": schemas.WEATHER_CODES,
    "poll_responses": schemas.POLL_RESPONSES,
    "live_messages": schemas.MESSAGES,
    "archive_documents": schemas.ARCHIVE_DOCUMENTS,
    "observations": schemas.OBSERVATIONS,
    "alerts": schemas.ALERTS,
    "predictions": schemas.PREDICTIONS,
}


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return read_landed(
        spark, f"{folder}/{table_name}.parquet", SNAPSHOT_TABLES[table_name]
    )


class Workspace:
    """A snapshot paired with a new scratch store, for jobs that write output."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, new_scratch_folder(self.spark, "workspace"))

    def read(self, table_name: str) -> DataFrame:
        return read(self.spark, self.folder, table_name)

    def source(self, table_name: str) -> Table:
        """Return a snapshot table for batch or streaming reads."""
        return Table(
            self.spark,
            f"{self.folder}/{table_name}.parquet",
            SNAPSHOT_TABLES[table_name],
        )

    def copy(self, table_name: str) -> Table:
        """Create a writable table seeded with all rows of the snapshot table."""
        return self.store.table(table_name).create(
            starting_from=f"{self.folder}/{table_name}.parquet"
        )

    def output(self, schema: TableSchema) -> Table:
        return Table(self.spark, f"{self.store.root}/output", schema)

    def report(self) -> ReportFolder:
        return ReportFolder(self.spark, f"{self.store.root}/report")
