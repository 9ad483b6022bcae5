"""Tables and topics shared by the services, stored under a single root folder."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import SparkSession

from skyledger import schemas
from skyledger.sources.table import Table
from skyledger.sources.topic import FolderTopic

STORE_TABLES = {
    "live_messages": schemas.MESSAGES,
    "alert_messages": schemas.MESSAGES,
    "observations": schemas.OBSERVATIONS,
    "alerts": schemas.ALERTS,
    "predictions": schemas.PREDICTIONS,
    "alert_firings": schemas.ALERT_FIRINGS,
    "failed_polls": schemas.REJECTS,
    "rejected_messages": schemas.REJECTS,
    "unreadable_messages": schemas.REJECTS,
    "rejected_documents": schemas.REJECTS,
}


class Store:
    """A root folder with a subfolder for each table in ``STORE_TABLES`` and each service's checkpoints.

    ``listeners`` are called with the table name after each write made through this instance.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.listeners: list[Callable[[str], None]] = []

    def create(self, starting_from: Mapping[str, str] | None = None) -> Store:
        """Create missing tables, bootstrapping those in ``starting_from`` from existing Parquet data."""
        for name in STORE_TABLES:
            self.table(name).create((starting_from or {}).get(name))
        return self

    def table(self, name: str) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{name}",
            STORE_TABLES[name],
            partial(self._announce, name),
        )

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(self.table(name).create())

    def progress(self, service: str) -> str:
        return f"{self.root}/progress/{service}"

    def _announce(self, name: str) -> None:
        for listener in self.listeners:
            listener(name)
