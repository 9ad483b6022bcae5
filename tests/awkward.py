"""Seeded synthetic weather station data covering edge cases and malformed input."""

from __future__ import annotations

import json
import math
from datetime import timedelta
from random import Random

from skyledger.functions.times import HOUR, MICROSECOND
from skyledger.queries.snapshot import AS_OF
from skyledger.schemas import LIVE_FIELDS
from skyledger.sources.landed import WMO_CODES
from tests.building import document, format_timestamp

BUSY, PATCHY, STUCK, NO_BAROMETER, SINGLE, BLANK, SILENT, UNLISTED = range(1, 9)

MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "null",
    "[]",
    "[{}]",
    "17",
    '"later"',
    "<html>busy</html>",
    '{"current": {"time": "2026-04-01T10:00", "temperature_2m": 4',
    '{"current": {"temperature_2m": 4,}}',
    "{'current': {}}",
    '{"current": {}} and more',
    '{"current": {}}{"current": {}}',
    '{"current": {}}, {"current": {}}',
    '{"current": {}}]',
]
EDGE_CASE_PAYLOADS = [
    "{}",
    " \n{ }\t",
    '{"current": null, "daily": null}',
    '{"current": [{"temperature_2m": 4}], "daily": "soon", "latitude": 1e1}',
    '{"current": "", "longitude": -0.0000005}',
    '{"Current": {"temperature_2m": 4}, "LATITUDE": "north"}',
    '{"current": {"time": 202604011000, "Temperature_2m": "warm"}, "daily": {"sunrise": [], "sunset": [null]}}',
    '{"daily": {"sunrise": "2026-04-01T05:00", "sunset": ["2026-04-01T18:07:09+02:00", 3]}}',
    '{"_source": "relay", "note": "zażółć \\"😀\\"\\n", "_producer_ts": null, "log": [1, {"a": null}]}',
]
EDGE_CASE_TIMESTAMPS = [
    "2026",
    "2026-02-30T10:00",
    "2026-04-01T24:00",
    "2026-04-01T10:00:60",
    "2026-04-01 10:00",
    "2026-04-01T10:00\n",
    "2026-04-01T10:00:00.5",
    "2026-04-01T10:07Z",
    "2026-04-01T10:08:09-03:30",
    "2024-02-29T23:59:59",
]
NON_NUMERIC_VALUES = ["7", "NaN", "", True, [7], {"value": 7}]
EDGE_CASE_NUMBERS = [
    *NON_NUMERIC_VALUES,
    None,
    2.5,
    -2.5,
    1.0005,
    -1.2345,
    999.9996,
    9800,
    -9999,
    4e4,
    1e12,
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    observations = _generate_observations(rng)
    payloads = _generate_payloads(rng)
    polls = [
        {
            "poll_id": 900 - index,
            "station_id": station_id,
            "fetched_at": AS_OF
            + timedelta(
                days=1, seconds=index, microseconds=rng.choice([0, 250, 500_000])
            ),
            "http_status": rng.choice([200, 200, 200, 200, 304, 399, 400, 503, None]),
            "body": payload,
        }
        for index, (station_id, payload) in enumerate(payloads)
    ]
    return {
        "stations": [
            {
                "station_id": station_id,
                "lat": 50 + station_id,
                "lon": -station_id,
                "poll_interval_s": 900,
            }
            for station_id in range(BUSY, UNLISTED)
        ],
        "weather_codes": [
            dict(zip(["weather_id", "weather_main", "weather_description"], code))
            for code in WMO_CODES
        ],
        "observations": observations,
        "poll_responses": polls + polls[::9],
        "live_messages": [
            {
                "message_id": 3 * index,
                "station_id": station_id,
                "received_at": AS_OF + timedelta(seconds=index),
                "payload": payload,
            }
            for index, (station_id, payload) in enumerate(payloads)
        ],
        "archive_documents": _build_archive_documents(),
        "alerts": _generate_alerts(rng, observations),
        "predictions": _generate_predictions(rng, observations),
    }


def _assign_ids(rng: Random, rows: list[dict]) -> list[dict]:
    """Assign unique random IDs that have gaps, include negative values and are not in time order."""
    return [
        {**row, "id": row_id}
        for row, row_id in zip(rows, rng.sample(range(-500, 5000), len(rows)))
    ]


def _generate_weather(rng: Random, hours: float) -> dict:
    temperature = (
        4
        + 9 * math.sin(hours * math.tau / 24)
        + rng.gauss(0, 1)
        + rng.choice([0] * 30 + [25, -25])
    )
    values = {
        "temp_c": round(temperature, 1),
        "feels_like_c": round(temperature - rng.uniform(0, 4), 3),
        "pressure_hpa": rng.choice([1010, 1012.25, 1015, 1015, 1019.4, 1024.4]),
        "humidity_pct": rng.randint(20, 100),
        "visibility_m": rng.choice([None, None, 0, 199, 200, 999, 1000, 24140]),
        "wind_speed_ms": rng.choice([0, 3.2, 7.125, 15, 15.001, 25, 25.1]),
        "wind_deg": rng.randrange(360),
        "wind_gust_ms": rng.choice([None, 4.4, 31]),
        "clouds_pct": rng.randint(0, 100),
        "rain_1h_mm": rng.choice([0, 0, 0.05, 2.5]),
        "weather_id": rng.choice([0, 56, 71]),
    }
    return {
        name: None if rng.random() < 0.1 else value for name, value in values.items()
    }


def _build_payload(time: object, weather: dict, **overrides: object) -> str:
    current = {
        "time": time,
        **{field: weather[name] for field, name in LIVE_FIELDS.items()},
        **overrides,
    }
    return json.dumps(
        {
            "latitude": 52.1234565,
            "current": current,
            "daily": {"sunrise": ["2026-04-01T04:11"]},
        }
    )


def _generate_observations(rng: Random) -> list[dict]:
    def build_row(station_id: int, hours: float, **overrides: object) -> dict:
        measured_at = AS_OF + timedelta(hours=hours)
        payload = _build_payload(
            format_timestamp(measured_at),
            _generate_weather(rng, hours),
            wind_gusts_10m=rng.choice(EDGE_CASE_NUMBERS),
        )
        return {
            "station_id": station_id,
            "measured_at": measured_at,
            "ingested_at": min(
                measured_at + timedelta(hours=rng.choice([0, 0, 0.5, 3, 70])), AS_OF
            ),
            **_generate_weather(rng, hours),
            "snow_1h_mm": rng.choice([None, 0, 7]),
            "weather_main": rng.choice(["Clear", "", None]),
            "raw_payload": rng.choice(
                [None, None, payload, payload, rng.choice(MALFORMED_PAYLOADS)]
            ),
            **overrides,
        }

    null_measurements = dict.fromkeys([*LIVE_FIELDS.values(), "snow_1h_mm"])
    outage_rows = [
        build_row(BUSY, -30.1 + step / 600, temp_c=None, pressure_hpa=None)
        for step in range(50)
    ]
    extreme_values = [
        (9999.999, 2**31 - 1),
        (-9999.999, -(2**31)),
        (9999.999, 5),
        (0, 5),
        (-9999.999, None),
    ]
    rows = [
        *(build_row(BUSY, quarter / 4) for quarter in range(-440, 6)),
        *(build_row(BUSY, -24) for _ in range(60)),
        *outage_rows,
        *(
            build_row(PATCHY, hour + rng.choice([0, 0, 1 / 12, -1 / 12]))
            for hour in range(-200, 0)
            if hour % 37 > 2
        ),
        *(build_row(PATCHY, hour) for hour in (-9000, -168, -400)),
        *(
            build_row(STUCK, hour, temp_c=0.1, pressure_hpa=1000.1)
            for hour in range(-110, 0)
        ),
        *(
            build_row(NO_BAROMETER, hour, pressure_hpa=None, temp_c=hour % 24)
            for hour in range(-49, 0)
        ),
        build_row(SINGLE, -29.5 / 60, temp_c=-10),
        *(build_row(BLANK, hour, **null_measurements) for hour in range(-5, 0)),
        *(
            build_row(UNLISTED, -hour, temp_c=temperature, visibility_m=visibility)
            for hour, (temperature, visibility) in enumerate(extreme_values)
        ),
    ]
    return _assign_ids(rng, rows)


def _generate_payloads(rng: Random) -> list[tuple[int, str | None]]:
    def generate_payload(**overrides: object) -> str:
        hours = rng.randint(-20, 60) / 4
        return _build_payload(
            format_timestamp(AS_OF + timedelta(hours=hours)),
            _generate_weather(rng, hours),
            **overrides,
        )

    payloads = [
        *MALFORMED_PAYLOADS,
        *EDGE_CASE_PAYLOADS * 2,
        *(
            _build_payload(time, _generate_weather(rng, 0))
            for time in EDGE_CASE_TIMESTAMPS
        ),
        *(
            generate_payload(**{field: value})
            for field in LIVE_FIELDS
            for value in EDGE_CASE_NUMBERS
        ),
        *(generate_payload() for _ in range(120)),
    ]
    rng.shuffle(payloads)
    return [
        (rng.choice([BUSY, BUSY, BUSY, PATCHY, UNLISTED]), payload)
        for payload in payloads
    ]


def _build_archive_documents() -> list[dict]:
    return [
        document(5, range(270, 290), BUSY),
        document(5, range(270, 290), BUSY),
        document(
            4,
            range(100, 280),
            PATCHY,
            temperature_2m=[hour % 11 * 3.7 for hour in range(180)],
        ),
        document(
            3,
            [0, 1, 1, 2],
            SILENT,
            temperature_2m=[None, math.nan, 3.0, -1.2345],
            snowfall=[0.7, None, 0.0005, 0.0105],
        ),
        document(
            6,
            [2, 3, -1885, -1884],
            SILENT,
            cloud_cover=[0.5, 1.5, -0.5, 2.49],
            weather_code=[56, None, 0, 70.6],
        ),
        document(7, [0], UNLISTED),
        document(8, []),
        {**document(9, [0]), "hourly": None},
        document(10, [0], visibility=None),
        document(11, [0, 1], snowfall=[0.0]),
        document(12, [0, 1], time=["2026-03-20T12:00", None]),
        document(
            13,
            [0, 1],
            time=["2026-03-20T12:00", "2026-02-30T12:00"],
            pressure_msl=[1e9, 1.0],
        ),
        document(1, [5, -9000], SILENT, apparent_temperature=[math.nan, 9800.0]),
        document(2, [6], SILENT, snowfall=[1000.0]),
        document(14, [7], SILENT, visibility=[-math.inf]),
    ]


def _generate_alerts(rng: Random, observations: list[dict]) -> list[dict]:
    rows = [
        {
            "station_id": observation["station_id"],
            "created_at": AS_OF
            - rng.choice([-1, 0, 0.1, 24, 168]) * HOUR
            - rng.randint(-1, 1) * MICROSECOND,
            "alert_type": rng.choice(
                [
                    "TEMP_ANOMALY",
                    "PRESSURE_DROP",
                    "HIGH_WIND",
                    "LOW_VISIBILITY",
                    "high_wind",
                ]
            ),
            "severity": rng.choice(["INFO", "WARNING", "CRITICAL", "critical"]),
            "message": rng.choice(
                [None, "", " padded ", 'two\nlines, "quoted" \\ żółć 😀']
            ),
            "measured_at": rng.choice(
                [
                    None,
                    *[observation["measured_at"]] * 8,
                    AS_OF + timedelta(microseconds=250),
                ]
            ),
            "trigger_value": rng.choice([None, -0.001, 9999999.999]),
            "threshold_value": rng.choice([None, 15]),
            "resolved_at": rng.choice([None, None, None, AS_OF]),
        }
        for observation in rng.choices(observations, k=260)
    ]
    return _assign_ids(rng, rows + rows[:20])


def _generate_predictions(rng: Random, observations: list[dict]) -> list[dict]:
    offsets = [
        timedelta(minutes=minutes) for minutes in (0, 0, 0, 5, -5, 2.5, 7.5, 5.0000001)
    ]
    rows = [
        {
            "station_id": observation["station_id"],
            "created_at": observation["measured_at"]
            + timedelta(hours=rng.choice([-6, -1, 90])),
            "predicted_for": observation["measured_at"] + rng.choice(offsets),
            "horizon_hours": rng.choice([1, 1, 1, 3, 24, 0]),
            "model_name": rng.choice(["trees", "Trees", None]),
            "model_version": rng.choice(["1.0", None]),
            "pred_temp_c": rng.choice(
                [None, *(round(rng.gauss(4, 6), 3) for _ in range(9))]
            ),
            "actual_temp_c": rng.choice([None, None, None, 1]),
            "mae_temp": rng.choice([None, None, 2]),
        }
        for observation in [*rng.choices(observations, k=500), *observations[-10:]]
    ]
    return _assign_ids(rng, rows + rows[:30])
