"""Read tables from a corpus folder, where each is stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import distribute_package


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    distribute_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")
