"""Run the anomaly rules over stored history, since archive readings bypass the detector."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.operators.alert_log import as_log_entries, new_alerts
from skyledger.operators.rules import DEFAULT_RULES, Rules, history_alerts
from skyledger.session import materialize
from skyledger.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScanCounts:
    """Counts of readings scanned, alerts appended, and violations skipped as duplicates or already logged."""

    scanned: int
    new: int
    skipped: int


def scan_history(
    observations: DataFrame,
    alerts: Table,
    rules: Rules = DEFAULT_RULES,
    now: datetime | None = None,
) -> ScanCounts:
    """Append an alert for each violation not yet logged, deduplicated by station, rule and timestamp."""
    violations = materialize(history_alerts(observations, rules))
    num_appended = alerts.append(
        as_log_entries(new_alerts(violations, alerts.create().read()), now)
    ).count
    counts = ScanCounts(
        observations.count(), num_appended, violations.count() - num_appended
    )
    log.info("Scanned history into %s: %s", alerts.location, counts)
    return counts
