from __future__ import annotations

import json

import pytest
from skyledger.plans.scanning import ScanCounts, scan_history
from skyledger.queries.alerts import publish_alert_messages
from skyledger.schemas import ALERTS
from tests.building import NOON, at, readings
from tests.comparing import to_sorted_records


def test_history_scan_deduplicates_alerts_and_is_idempotent(spark, store):
    observations = readings(spark, [0, 0, 0, 60], wind_speed_ms=[3, 16, 30, 17])
    alerts = store.table("alerts")
    assert scan_history(observations, alerts, now=NOON) == ScanCounts(
        scanned=4, new=2, skipped=1
    )
    assert scan_history(observations, alerts) == ScanCounts(scanned=4, new=0, skipped=3)
    assert to_sorted_records(alerts.read(), "trigger_value", "created_at") == [
        (16, NOON),
        (17, NOON),
    ]


def test_alert_payloads_include_all_fields(spark, awkward):
    for row in publish_alert_messages(spark, awkward).toArrow().to_pylist():
        assert json.loads(row.pop("payload")) == row
