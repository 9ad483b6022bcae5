"""General-purpose column expression helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, inline, lit, struct, transform, when


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def evaluate_once(columns: Mapping[str, Column]) -> Column:
    """Return a select expression that evaluates expensive ``columns`` once per row, however often they are referenced.

    The optimizer inlines an aliased expression into every filter that references it, which would parse
    a message once per field. It never inlines a generator. The lambda also keeps the expressions out
    of whole-stage codegen, whose methods the JVM stops JIT-compiling when they grow too large.
    """
    return inline(transform(array(lit(0)), lambda _: struct(*alias_columns(columns))))


def latest_value(value_col: str) -> Column:
    """Aggregate to the latest row's ``struct(measured_at, id, value)``, even if its value is null."""
    return expr(f"max(struct(measured_at, id, {value_col} AS value))")


def latest_non_null_value(value_col: str) -> Column:
    """Aggregate like ``latest_value``, ignoring null values. Partial results can be merged with ``max``."""
    return expr(
        f"max(if({value_col} IS NULL, NULL, struct(measured_at, id, {value_col} AS value)))"
    )


@dataclass(frozen=True)
class ThresholdBands:
    """Labelled value ranges: ``steps`` maps inclusive lower bounds to labels, and ``lowest`` applies below them all."""

    lowest: str
    steps: Mapping[float, str]

    def of(self, value: Column) -> Column:
        label = when(value.isNull(), None)
        for threshold in sorted(self.steps, reverse=True):
            label = label.when(value >= threshold, self.steps[threshold])
        return label.otherwise(self.lowest)
