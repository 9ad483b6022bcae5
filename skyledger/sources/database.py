"""Read and write relational database tables over JDBC. Requires the JDBC driver on Spark's classpath."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.schemas import TableSchema

DEFAULT_CONNECTIONS = 16
DEFAULT_STATION_ID = 0


def conform_to_schema(
    rows: DataFrame, schema: TableSchema, station_id: int = DEFAULT_STATION_ID
) -> DataFrame:
    """Project and cast external rows to ``schema``, adding ``station_id`` to single-station tables that lack it."""
    exprs = {
        "station_id": lit(station_id),
        **{name.lower(): col(name) for name in rows.columns},
    }
    return rows.select(
        *(
            exprs.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in schema.columns.items()
        )
    )


def read_database(
    spark: SparkSession,
    url: str,
    table_name: str,
    schema: TableSchema,
    station_id: int = DEFAULT_STATION_ID,
    num_partitions: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Read a database table over parallel JDBC connections, range-partitioned on its serial column."""
    bounds_query = f"(SELECT min({schema.serial}) AS low, max({schema.serial}) AS high FROM {table_name}) ends"
    lower_bound, upper_bound = spark.read.jdbc(url, bounds_query).first()
    df = spark.read.jdbc(
        url,
        table_name,
        schema.serial,
        lower_bound or 0,
        (upper_bound or 0) + 1,
        num_partitions,
    )
    return conform_to_schema(df, schema, station_id)


def append_to_database(
    rows: DataFrame,
    url: str,
    table_name: str,
    num_partitions: int = DEFAULT_CONNECTIONS,
) -> None:
    """Append ``rows`` to an existing database table, writing only the columns present in the target."""
    target_columns = {
        column.lower()
        for column in rows.sparkSession.read.jdbc(url, table_name).columns
    }
    common_columns = [column for column in rows.columns if column in target_columns]
    rows.select(*common_columns).write.option("numPartitions", num_partitions).jdbc(
        url, table_name, mode="append"
    )
