"""Validate the parallel arrays in archive documents and convert them to observation rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    expr,
    lit,
    size,
    transform,
    when,
)

from skyledger.functions.columns import any_of, evaluate_once
from skyledger.functions.times import instant, parse_time
from skyledger.functions.units import MM_PER_CM, kelvin_columns, stored_value
from skyledger.operators.codes import describe_codes
from skyledger.operators.keyed import TimeRanges, get_new_records
from skyledger.operators.live import READING_KEY
from skyledger.schemas import ARCHIVE_FIELDS, MEASURES

OVERFLOW = "overflow"


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"The start date {self.start} lies after the end date {self.end}."
            )

    def times(self) -> TimeRanges:
        return TimeRanges.between(*self._ends())

    def holds(self, timestamp: Column) -> Column:
        """Return a range predicate on the raw timestamp, so that Parquet predicate pushdown can skip files."""
        return timestamp.between(*map(instant, self._ends()))

    def _ends(self) -> tuple[datetime, datetime]:
        return datetime.combine(self.start, datetime.min.time()), datetime.combine(
            self.end, datetime.max.time()
        )


def _overflows(field: str, measure: str) -> Column:
    """Check whether any array value overflows the measure's storage type. Only the min and max need converting."""
    without_nans = f"array_remove(hourly.{field}, double('NaN'))"
    min_max = expr(f"array(array_min({without_nans}), array_max({without_nans}))")
    return exists(
        min_max, lambda value: value.isNotNull() & stored_value(measure, value).isNull()
    )


def validate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by id and add the parsed ``times`` and the rejection reason (``problem``), if any."""
    array_cols = [f"hourly.{field}" for field in ["time", *ARCHIVE_FIELDS]]
    rejection_reason = (
        when(
            expr(" OR ".join(f"{column} IS NULL" for column in array_cols)),
            "missing_list",
        )
        .when(
            expr(
                " OR ".join(
                    f"size({column}) != size(hourly.time)" for column in array_cols
                )
            ),
            "ragged",
        )
        .when(exists("times", lambda timestamp: timestamp.isNull()), "bad_time")
        .when(
            any_of(
                _overflows(field, measure) for field, measure in ARCHIVE_FIELDS.items()
            ),
            OVERFLOW,
        )
    )
    return (
        documents.dropDuplicates(["doc_id"])
        .select("*", evaluate_once({"times": transform("hourly.time", parse_time)}))
        .select("*", evaluate_once({"problem": rejection_reason}))
    )


def _explode_entries(documents: DataFrame) -> DataFrame:
    """Explode the parallel arrays into one row per position, renaming provider fields to their measure names."""
    array_cols = ", ".join(f"hourly.{field}" for field in ARCHIVE_FIELDS)
    return documents.selectExpr(
        "doc_id",
        "station_id",
        f"posexplode(arrays_zip(times, {array_cols})) AS (position, entry)",
    ).selectExpr(
        "doc_id",
        "position + 1 AS entry_no",
        "station_id",
        "entry.times AS measured_at",
        *(
            f"nanvl(entry.{field}, NULL) AS {measure}"
            for field, measure in ARCHIVE_FIELDS.items()
        ),
    )


def extract_all_versions(validated_docs: DataFrame) -> DataFrame:
    """Return every hourly entry of the well-formed documents, unrounded and including values that would overflow."""
    well_formed = validated_docs.filter(
        col("problem").isNull() | (col("problem") == OVERFLOW)
    )
    return (
        _explode_entries(well_formed)
        .withColumn("snow_1h_mm", col("snow_1h_mm") * MM_PER_CM)
        .select("doc_id", "entry_no", *READING_KEY, *MEASURES)
    )


def fetched_count(dates: DateRange) -> Column:
    """Count a validated document's hourly entries within ``dates``. The count is 0 for a rejected document."""
    return (
        when(col("problem").isNull(), size(F.filter("times", dates.holds)))
        .otherwise(0)
        .cast("bigint")
    )


def find_new_archive_entries(
    validated_docs: DataFrame, existing: DataFrame, dates: DateRange
) -> DataFrame:
    """Return the first valid entry per station and time within ``dates`` that has no existing live or archive row."""
    in_range = dates.holds(col("measured_at"))
    entries = _explode_entries(validated_docs.filter(col("problem").isNull())).filter(
        in_range
    )
    return get_new_records(
        entries, existing.filter(in_range), READING_KEY, ["doc_id", "entry_no"]
    )


def entries_to_observations(
    entries: DataFrame, stations: DataFrame, codes: DataFrame
) -> DataFrame:
    """Convert entries to observation rows, using the station's configured coordinates rather than the grid point."""
    typed = entries.withColumns(
        {
            measure: stored_value(measure, col(measure))
            for measure in ARCHIVE_FIELDS.values()
        }
    )
    station_coords = stations.select("station_id", "lat", "lon")
    return describe_codes(typed.withColumns(kelvin_columns()), codes).join(
        station_coords, "station_id", "left"
    )


def build_load_report(
    validated_docs: DataFrame, existing: DataFrame, dates: DateRange
) -> DataFrame:
    """Report each document's status and how many hourly entries a backfill of ``dates`` would insert and skip."""
    insert_counts = (
        find_new_archive_entries(validated_docs, existing, dates)
        .groupBy("doc_id")
        .count()
    )
    return (
        validated_docs.select(
            "doc_id",
            "station_id",
            coalesce("problem", lit("ok")).alias("status"),
            expr("if(problem IS NULL, size(times), 0) AS entries"),
            fetched_count(dates).alias("fetched"),
        )
        .join(insert_counts, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "station_id",
            "status",
            "fetched",
            "entries - fetched AS outside_range",
            "coalesce(count, 0) AS inserted",
            "fetched - coalesce(count, 0) AS skipped",
        )
    )
