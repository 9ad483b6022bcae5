"""Timestamp arithmetic in epoch microseconds, so results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    expr,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    regexp_extract,
    rpad,
    substring_index,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

DEFAULT_ZONE = "Europe/Warsaw"

# The provider's timestamp format. Group 1 captures the date and time; any trailing UTC offset is ignored.
ISO_TIMESTAMP_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)(?:Z|[+-]\d\d:\d\d)?\z"


def as_utc(moment: datetime | None = None) -> datetime:
    """Convert ``moment`` to an aware UTC datetime. Naive values are treated as UTC; ``None`` means now."""
    if moment is None:
        return datetime.now(timezone.utc)
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def instant(moment: datetime | None = None) -> Column:
    """Return ``as_utc(moment)`` as a literal, which stays constant across task retries."""
    return lit(as_utc(moment))


def in_time_range(time: str, start: datetime | None, end: datetime | None) -> Column:
    """Check whether ``time`` is between ``start`` and ``end``, inclusive. ``None`` leaves that side unbounded."""
    start_condition = lit(True) if start is None else col(time) >= instant(start)
    return (
        start_condition
        if end is None
        else start_condition & (col(time) <= instant(end))
    )


def to_micros(interval: timedelta) -> int:
    return interval // MICROSECOND


def epoch_micros(moment: datetime) -> int:
    return to_micros(as_utc(moment) - EPOCH)


def floor_time(time: Column | str, interval: timedelta) -> Column:
    """Round ``time`` down to the start of its epoch-aligned bucket of length ``interval``."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(to_micros(interval))))


def shift(time: Column | str, interval: timedelta, periods: Column | int = 1) -> Column:
    """Shift ``time`` by ``periods * interval`` of elapsed time, regardless of daylight saving transitions."""
    return timestamp_micros(
        unix_micros(time) + lit(periods).cast("bigint") * to_micros(interval)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def count_whole_intervals(elapsed_micros: Column, interval: timedelta) -> Column:
    """Count the whole intervals in ``elapsed_micros`` using floor division."""
    interval_micros = lit(to_micros(interval)).cast("bigint")
    return call_function(
        "div", elapsed_micros - pmod(elapsed_micros, interval_micros), interval_micros
    )


def to_local_time(time: Column | str, zone: str = "UTC") -> Column:
    """Convert ``time`` to local time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    local_micros = unix_micros(
        time if zone == "UTC" else from_utc_timestamp(time, zone)
    )
    return expr("TIMESTAMP_NTZ '1970-01-01'") + local_micros * expr(
        "INTERVAL '0.000001' SECOND"
    )


def local_date(time: Column | str, zone: str = "UTC") -> Column:
    return to_local_time(time, zone).cast("date")


def month_sql(time: str) -> str:
    """Build a SQL expression for the UTC month of ``time`` as a YYYYMM integer, e.g. 202604."""
    date_sql = f"date_from_unix_date(int(floor(unix_seconds({time}) / 86400)))"
    return f"(100 * year({date_sql}) + month({date_sql}))"


def month_from_epoch_micros(micros: int) -> int:
    """Convert epoch microseconds to a YYYYMM integer, matching ``month_sql``."""
    years, months = divmod(
        int(np.datetime64(micros, "us").astype("datetime64[M]").astype(np.int64)), 12
    )
    return 100 * (EPOCH.year + years) + months + 1


def month_span(month: int) -> tuple[int, int]:
    """Return the first and last epoch microsecond of a YYYYMM month, as produced by ``month_sql``."""
    year, month_of_year = divmod(month, 100)
    start = np.datetime64(12 * (year - EPOCH.year) + month_of_year - 1, "M")
    start_micros, next_month_micros = (
        np.array([start, start + 1], "datetime64[us]").astype(np.int64).tolist()
    )
    return start_micros, next_month_micros - 1


def parse_time(text: Column) -> Column:
    """Parse a provider timestamp string as UTC. Return null if it is malformed or not a valid date and time."""
    with_seconds = rpad(
        regexp_extract(text, ISO_TIMESTAMP_PATTERN, 1),
        len("YYYY-MM-DDTHH:MM:SS"),
        ":00",
    )
    return concat(with_seconds, lit("Z")).try_cast("timestamp")


def iso_text(time: Column | str, always_fraction: bool = False) -> Column:
    """Format ``time`` as ISO 8601 in UTC, e.g. ``2026-04-01T12:00:00.000250+00:00``.

    Zero fractional seconds are omitted unless ``always_fraction`` is set.
    """
    whole_seconds = substring_index(to_local_time(time).cast("string"), ".", 1)
    fraction_micros = pmod(unix_micros(time), lit(1_000_000))
    fraction_suffix = concat(lit("."), lpad(fraction_micros.cast("string"), 6, "0"))
    if not always_fraction:
        fraction_suffix = when(fraction_micros != 0, fraction_suffix).otherwise("")
    return concat(translate(whole_seconds, " ", "T"), fraction_suffix, lit("+00:00"))
