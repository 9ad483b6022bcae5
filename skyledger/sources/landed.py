"""Readers for external inputs: landed files and the weather code lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, shiftrightunsigned, when, xxhash64
from pyspark.sql.streaming import DataStreamReader

from skyledger.schemas import ARCHIVE_DOCUMENTS, WEATHER_CODES, TableSchema
from skyledger.sources.files import ALL_FILES_OPTIONS, Folder

CORRUPT_RECORD_COLUMN = "broken_file"

_JSON_OPTIONS = {
    "multiLine": True,
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "timeZone": "UTC",
}

# WMO weather interpretation codes with their group and description.
WMO_CODES = (
    (0, "Clear", "clear sky"),
    (1, "Clear", "mainly clear"),
    (2, "Clouds", "partly cloudy"),
    (3, "Clouds", "overcast"),
    (45, "Fog", "fog"),
    (48, "Fog", "rime fog"),
    (51, "Drizzle", "light drizzle"),
    (53, "Drizzle", "moderate drizzle"),
    (55, "Drizzle", "dense drizzle"),
    (61, "Rain", "slight rain"),
    (63, "Rain", "moderate rain"),
    (65, "Rain", "heavy rain"),
    (71, "Snow", "slight snow"),
    (73, "Snow", "moderate snow"),
    (75, "Snow", "heavy snow"),
    (77, "Snow", "snow grains"),
    (80, "Rain", "slight showers"),
    (81, "Rain", "moderate showers"),
    (82, "Rain", "violent showers"),
    (85, "Snow", "slight snow showers"),
    (86, "Snow", "heavy snow showers"),
    (95, "Thunderstorm", "thunderstorm"),
    (96, "Thunderstorm", "thunderstorm with hail"),
    (99, "Thunderstorm", "thunderstorm with heavy hail"),
)


def build_default_weather_codes(spark: SparkSession) -> DataFrame:
    """Build the default weather code lookup table for deployments that do not provide their own."""
    values_sql = ", ".join(
        f"({code}L, '{group}', '{description}')"
        for code, group, description in WMO_CODES
    )
    return spark.sql(f"VALUES {values_sql}").toDF(*WEATHER_CODES.columns)


def _load_landed_files(
    reader: DataFrameReader | DataStreamReader,
    location: str,
    schema: TableSchema,
    file_format: str,
) -> DataFrame:
    if file_format != "json":
        return reader.load(location, file_format, schema.ddl)
    df = reader.load(
        location,
        "json",
        f"{schema.ddl}, {CORRUPT_RECORD_COLUMN} string",
        **_JSON_OPTIONS,
    )
    corrupt_path = when(
        col(CORRUPT_RECORD_COLUMN).isNotNull(), col("_metadata.file_path")
    )
    id_column, *data_columns = schema.columns
    return df.select(
        when(corrupt_path.isNull(), col(id_column))
        .otherwise(-shiftrightunsigned(xxhash64(corrupt_path), 1))
        .alias(id_column),
        *(when(corrupt_path.isNull(), col(name)).alias(name) for name in data_columns),
        corrupt_path.alias(CORRUPT_RECORD_COLUMN),
    )


def read_landed(
    spark: SparkSession,
    location: str,
    schema: TableSchema,
    file_format: str = "parquet",
) -> DataFrame:
    """Read landed files with an explicit schema. Each JSON file holds one object or an array of objects.

    A malformed JSON file produces a row of nulls with a negative ID and its path in ``CORRUPT_RECORD_COLUMN``.
    """
    return _load_landed_files(spark.read, str(location), schema, file_format)


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a stream reader that loads all pending files at once, or in micro-batches of about ``batch_bytes``."""
    return spark.readStream.options(
        **ALL_FILES_OPTIONS,
        **({"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}),
    )


def stream_landed(
    spark: SparkSession,
    location: str,
    schema: TableSchema,
    file_format: str = "parquet",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream existing landed files, then new files as they arrive."""
    source = Folder(spark, location)
    # File streams require a directory or glob, so express a single file path as a glob.
    pattern = (
        f"{source.location[:-1]}[{source.location[-1]}]"
        if source.is_file()
        else source.location
    )
    return _load_landed_files(
        create_file_stream_reader(spark, batch_bytes), pattern, schema, file_format
    )


def read_archive(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Read archive documents: provider responses tagged with ``doc_id``, ``station_id`` and ``fetched_at``."""
    return read_landed(spark, location, ARCHIVE_DOCUMENTS, file_format)
