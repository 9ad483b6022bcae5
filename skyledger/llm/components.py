"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from skyledger.llm.frames import settle
from skyledger.operators.keyed import join_lookup
from skyledger.sources.files import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges (``node``, ``root``) with ``root < node``.

    The smallest node itself has no output row. Only minima are aggregated, so high-degree nodes are safe,
    and the number of iterations grows logarithmically with component size.
    """
    # Stage to files: a checkpoint retains its plan's size estimate, which would explode each iteration and stall planning.
    with ExitStack() as stack:
        edges = stack.enter_context(
            staged(edges.select("node", "root").distinct(), "edges")
        )
        while not _is_star_forest(edges):
            edges = stack.enter_context(
                staged(_small_star(_large_star(edges)), "edges")
            )
        return settle(edges)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``root`` with that root's smallest neighbour, if it has a smaller one."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return join_lookup(edges, min_neighbours, ["root"]).select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined_df = join_lookup(edges, _find_min_neighbours(edges), ["node"])
    return joined_df.select(
        new_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, as_node, as_root)"
    )
    return (
        endpoints.groupBy("id")
        .agg((F.sum("as_node") + F.max("as_root")).alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )
