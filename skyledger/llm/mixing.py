"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Every document first gets one copy for each time its whole source fits in the source's target. For the remainder, each
document has an inclusion probability proportional to its priority, and is ranked by random odds divided by the odds
of that probability. The sample takes the lowest rank values. Its size is fixed in advance, in the same unit as the
targets, so it is off by at most half a document; if every document has size 1, the document count is fixed.

No source is ever fully sorted. A histogram of the rank values locates the narrow bin in which the sample ends, only
that bin is sorted, and each document is then compared with the resulting cutoff.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from skyledger.llm.frames import broadcast_if_small, settle, unique_column_name
from skyledger.llm.words import WORD_PATTERN
from skyledger.operators.series import Series, sum_before

# Probabilities are clamped this far from 0 and 1, so that their odds are finite.
_EPSILON = 1e-15


def word_count() -> Column:
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))


def favour_longer(size: Column) -> Column:
    """Return a priority that is logarithmic in size, so that fragments are repeated less often than full texts."""
    return log2(size + 2)


@dataclass(frozen=True)
class Mixture:
    """Settings for a mix of ``total_share`` times the corpus size, with at most ``max_copies`` of each document.

    ``size`` measures a document. ``priority`` must be positive; it receives the size and may read any other column.
    """

    total_share: float = 1.5
    max_copies: int = 2
    seed: int = 0
    size: Callable[[], Column] = word_count
    priority: Callable[[Column], Column] = favour_longer


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = settle(docs.select("source").distinct()).selectExpr(
        "source", "0 AS corpus", "source IS NULL AS unnamed"
    )
    numbered = Series.sliced(sources, ["corpus"], ["unnamed", "source"]).running(
        sources, {"n": sum_before(lit(1))}
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return numbered.select("source", weights[col("n") % len(cycle)].alias("weight"))


def allocate_copies(
    docs: DataFrame, weights: DataFrame, mixture: Mixture = Mixture()
) -> DataFrame:
    """Return each row's ``size``, its source's ``source_size`` and ``target``, and its ``copies`` in the mix.

    ``weights`` has the columns ``source`` and ``weight``. Null is treated as its own source, and a source without a
    positive weight gets no copies. A null text has size 0. Sampling hashes the seed and ``doc_id``, so it is
    deterministic; duplicate rows are each counted but are included or excluded together.
    """
    doc_stats = settle(_measure_documents(docs, mixture))
    docs_with_plan = _with_plan(
        doc_stats, _build_sampling_plans(doc_stats, weights, mixture), "plan"
    )
    plan = col("plan")
    copies = _copy_count(plan, col("priority"), mixture.seed).alias("copies")
    return docs_with_plan.select(
        "doc_id", "source", "size", "plan.source_size", "plan.target", copies
    )


def mix(docs: DataFrame, weights: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Repeat the rows of ``docs`` according to ``allocate_copies``, numbered from 1 in a new last column ``copy``.

    If that column already exists, underscores are added to the new column's name.
    """
    plan_col = unique_column_name(docs, "plan")
    copy_col = unique_column_name(docs, "copy")
    docs_with_plan = _with_plan(
        docs,
        _build_sampling_plans(
            settle(_measure_documents(docs, mixture)), weights, mixture
        ),
        plan_col,
    )
    copies = _copy_count(col(plan_col), _clamped_priority(mixture), mixture.seed)
    return docs_with_plan.withColumn(
        copy_col, explode(when(copies > 0, sequence(lit(1), copies)))
    ).drop(plan_col)


def compute_source_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``target`` proportional to ``weight``, redistributing any excess over ``source_size * max_copies``."""
    size = col("source_size")
    weight = col("weight")
    cap = (size * mixture.max_copies).cast("double")
    scale, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = (weight > 0) & (cap > weight * scale)
        total, capped_total, uncapped_weight, n_uncapped = sources.agg(
            F.sum(size),
            F.sum(when((weight > 0) & ~is_uncapped, cap).otherwise(0.0)),
            F.sum(when(is_uncapped, weight)),
            count_if(is_uncapped),
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            return sources.withColumn("target", least(cap, weight * scale))
        scale = max(
            scale, (mixture.total_share * total - capped_total) / uncapped_weight
        )
        prev_n_uncapped = n_uncapped


def _clamped_priority(mixture: Mixture) -> Column:
    return greatest(
        nanvl(mixture.priority(mixture.size()).cast("double"), lit(0.0)), lit(_EPSILON)
    )


def _measure_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    size = coalesce(mixture.size().cast("long"), lit(0))
    return docs.select(
        "doc_id",
        "source",
        size.alias("size"),
        _clamped_priority(mixture).alias("priority"),
    )


def _with_plan(rows: DataFrame, plans: DataFrame, plan_col: str) -> DataFrame:
    """Join each row to its source's sampling plan, added as a single struct column."""
    plan_structs = plans.select(struct("*").alias(plan_col))
    return rows.join(plan_structs, col("source").eqNullSafe(col(plan_col)["source"]))


def _log_odds(probability: Column) -> Column:
    clamped = least(greatest(probability, lit(_EPSILON)), lit(1 - _EPSILON))
    return log(clamped / (1 - clamped))


def _rank_value(plan: Column, priority: Column, seed: int) -> Column:
    """Return the log ratio of random odds to inclusion odds, scaled so that the histogram's bin edges are integers."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2.0**52
    return (
        _log_odds(uniform) - _log_odds(plan["chance_per_priority"] * priority)
    ) * plan["resolution"]


def _copy_count(plan: Column, priority: Column, seed: int) -> Column:
    return plan["whole_copies"] + when(
        _rank_value(plan, priority, seed) < plan["cutoff"], 1
    ).otherwise(0)


def _build_sampling_plans(
    doc_stats: DataFrame, weights: DataFrame, mixture: Mixture
) -> DataFrame:
    """Return each source's target, its whole copies and the ``cutoff`` below which a document gets an extra copy."""
    # Sum as decimals, because a sum of doubles depends on row order.
    weighted_size = F.sum((col("size") * col("priority")).cast("decimal(38, 12)")).cast(
        "double"
    )
    sources = (
        doc_stats.unionByName(
            weights.select("source", col("weight").cast("double")),
            allowMissingColumns=True,
        )
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            weighted_size.alias("mass"),
            greatest(F.max("weight"), lit(0.0)).alias("weight"),
            # The number of bins and the documents per bin both grow with the square root of the document count.
            sqrt(count("size")).alias("resolution"),
        )
        .filter("source_size IS NOT NULL")
    )
    plans = broadcast_if_small(
        compute_source_targets(settle(sources), mixture)
        .withColumn(
            "whole_copies",
            expr("coalesce(int(floor(try_divide(target, source_size))), 0)"),
        )
        .withColumn("remainder", expr("target - whole_copies * source_size"))
        .withColumn("chance_per_priority", try_divide("remainder", "mass"))
    )
    cutoffs = _compute_cutoffs(
        _with_plan(doc_stats, plans, "plan"), mixture.seed
    ).withColumnRenamed("source", "cut_source")
    return broadcast_if_small(
        plans.join(cutoffs, expr("source <=> cut_source"), "left").drop("cut_source")
    )


def _compute_cutoffs(docs_with_plan: DataFrame, seed: int) -> DataFrame:
    """Per source, find the rank value of the first document that would exceed the target by over half its size."""
    rank_value = _rank_value(col("plan"), col("priority"), seed)
    ranked = docs_with_plan.filter("plan.remainder > 0").select(
        "source",
        "size",
        "plan.remainder",
        rank_value.alias("value"),
        floor(rank_value).alias("bin"),
    )

    def sum_preceding_sizes(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("size")

    cutoff_bins = (
        ranked.groupBy("source", "remainder", "bin")
        .agg(F.sum("size").alias("size"))
        .withColumn("room", col("remainder") - sum_preceding_sizes("bin"))
        .filter("room > 0 AND room <= size")
        .selectExpr("source AS bin_source", "bin AS last_bin", "room")
    )
    return (
        ranked.join(
            broadcast_if_small(cutoff_bins),
            expr("source <=> bin_source AND bin = last_bin"),
        )
        .groupBy("source", "bin", "room", "value")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "fits", sum_preceding_sizes("value") + col("size") / 2 <= col("room")
        )
        .groupBy("source")
        .agg(F.min(expr("IF(fits, bin + 1, value)")).alias("cutoff"))
    )
