from __future__ import annotations

import json as json_text
import math
from datetime import datetime, timezone

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import functions as F
from skyledger.functions.stats import pearson
from skyledger.functions.times import HOUR, floor_time, iso_text, parse_time
from tests.comparing import to_sorted_records


def evaluate(spark, column_fn, values, data_type=None) -> list:
    df = spark.createDataFrame(
        pa.table(
            {"place": range(len(values)), "value": pa.array(list(values), data_type)}
        )
    )
    return [
        result
        for _, result in to_sorted_records(
            df.select("place", column_fn(F.col("value")).alias("result"))
        )
    ]


def assert_maps(spark, column_fn, cases: dict) -> None:
    assert evaluate(spark, column_fn, cases) == list(cases.values())


def utc_datetime(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def test_parse_time_assumes_utc_and_returns_null_for_invalid_timestamps(spark):
    valid = {
        "2024-01-20T12:15": utc_datetime(2024, 1, 20, 12, 15),
        "2024-02-29T23:59:59Z": utc_datetime(2024, 2, 29, 23, 59, 59),
        "2024-01-20T12:00+02:00": utc_datetime(2024, 1, 20, 12),
        "2026-03-08T02:30:07-09:00": utc_datetime(2026, 3, 8, 2, 30, 7),
        "0001-01-01T00:00": utc_datetime(1, 1, 1),
    }
    malformed = [None, "", "2026", "2026-01-20", " 2024-01-20T12:15"]
    invalid = [*malformed, "2025-02-29T00:00", "2026-13-01T00:00", "0000-01-01T00:00"]
    assert_maps(spark, parse_time, valid | dict.fromkeys(invalid))


def test_iso_text_omits_zero_fractional_seconds_unless_requested(spark):
    timestamps = [
        utc_datetime(2026, 3, 8, 2, 30),
        utc_datetime(2026, 4, 3, 2, 0, 13, 250),
        utc_datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    assert_maps(
        spark, iso_text, {timestamp: timestamp.isoformat() for timestamp in timestamps}
    )
    microsecond_cases = {
        timestamp: timestamp.isoformat(timespec="microseconds")
        for timestamp in timestamps
    }
    assert_maps(
        spark, lambda col: iso_text(col, always_fraction=True), microsecond_cases
    )


def test_floor_time_rounds_down_pre_epoch_timestamps(spark):
    assert_maps(
        spark,
        lambda col: floor_time(col, 3 * HOUR),
        {utc_datetime(1940, 1, 1, 5, 59): utc_datetime(1940, 1, 1, 3)},
    )


def test_pearson_is_null_for_constant_column_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).selectExpr(
        "if(id >= 0, 0.1D, 0D) AS flat", "double(id) AS rising"
    )
    constant_corr, self_corr = df.agg(
        pearson("flat", "rising"), pearson("rising", "rising")
    ).first()
    assert constant_corr is None
    assert math.isclose(self_corr, 1)


KEYS = st.sampled_from(["a", "b", "A", "stamp", "é\n"])
VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-99, 99)
    | st.floats(-9, 9)
    | st.text('1,"{}\\ż', max_size=3),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(KEYS, children, max_size=3),
    max_leaves=6,
)
OBJECTS = st.dictionaries(
    KEYS, VALUES | st.dictionaries(KEYS, VALUES, max_size=3), max_size=4
)
JSON_SUFFIXES = [
    ",null",
    ",{}",
    ",null]}",
    "]",
    "}",
    ',"entries":[',
    ',{"end of text":true}]',
    " junk",
]


@st.composite
def possibly_damaged(draw) -> str:
    """Generate a JSON string, corrupting it about half of the time."""
    text = json_text.dumps(
        draw(OBJECTS),
        indent=draw(st.sampled_from([None, 1])),
        ensure_ascii=draw(st.booleans()),
    )
    split_index = draw(st.integers(0, len(text)))
    extra_char = draw(st.sampled_from(',]}"x{'))
    head = text[:split_index]
    tail = text[split_index:]
    suffix = "".join(
        draw(st.lists(st.sampled_from(JSON_SUFFIXES), min_size=1, max_size=4))
    )
    return draw(
        st.sampled_from(
            [
                *[text] * 4,
                head,
                head + extra_char + tail,
                head + tail[1:],
                text + suffix,
            ]
        )
    )


def parse_with_python(text: str) -> tuple:
    try:
        value = json_text.loads(text)
    except ValueError:
        value = None
    if not isinstance(value, dict):
        return False, False, None, None, None
    fields = [
        value["a"].get("b") if isinstance(value.get("a"), dict) else None,
        value.get("b"),
    ]
    numbers = [
        float(field) if type(field) in (int, float) else None for field in fields
    ]
    return (
        True,
        True,
        *numbers,
        any(
            field is not None and number is None
            for field, number in zip(fields, numbers)
        ),
    )
