"""Atomically replaced output folders for dashboards, exploratory reports and models."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import run_in_parallel
from skyledger.sources.files import CommitFolder, Folder, write_files

Sections = Mapping[str, Callable[[], DataFrame]]


def write_sections(folder: Folder, sections: Sections) -> None:
    """Build the sections in parallel and write each as Parquet to a subfolder named after it."""
    run_in_parallel(
        folder.spark,
        lambda name: write_files(sections[name](), f"{folder.location}/{name}"),
        sections,
    )


class ReportFolder:
    """A versioned set of named outputs. Readers see the latest committed version."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._log = CommitFolder(spark, location)
        self.location = self._log.folder.location

    def new_edition(self) -> AbstractContextManager[Folder]:
        """Open a staging folder that becomes the current version if the ``with`` block succeeds."""
        return self._log.commit("edition")

    def publish(self, sections: Sections) -> None:
        with self.new_edition() as staging_folder:
            write_sections(staging_folder, sections)

    def is_published(self) -> bool:
        return self._log.latest() is not None

    def current(self) -> Folder:
        latest_commit = self._log.latest()
        if latest_commit is None:
            raise FileNotFoundError(f"Nothing has been published in {self.location}.")
        return self._log.folder / latest_commit.name

    def read(self, section: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.current().location}/{section}")
