"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import (
    accuracy,
    alerts,
    exploration,
    features,
    forecasting,
    loading,
    reports,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the query modules' public ``(spark, folder) -> DataFrame`` functions, keyed by name."""
    expected_hints = {"spark": SparkSession, "folder": str, "return": DataFrame}
    return {
        name: function
        for module in (
            loading,
            alerts,
            reports,
            accuracy,
            exploration,
            features,
            forecasting,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and get_type_hints(function) == expected_hints
    }
