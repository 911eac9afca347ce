"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
grows with the logarithm of a component's size rather than its diameter, and the edge count never increases. Each
step is a per-node minimum and a lookup join, so high-degree nodes stay distributed across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.operators.joins import lookup_join
from nightaudit.sources.scratch import materialize_to_folder, create_scratch_folder


def find_component_roots(df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots, including isolated nodes, are omitted from the result.
    """
    pairs_df = df.toDF("a", "b").filter("a <> b")
    folder = create_scratch_folder(df.sparkSession, "links")
    edges_df = materialize_to_folder(
        pairs_df.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct(),
        folder,
    )
    while not _is_star_forest(edges_df):
        previous_folder = folder
        folder = create_scratch_folder(df.sparkSession, "links")
        edges_df = materialize_to_folder(_small_star(_large_star(edges_df)), folder)
        previous_folder.discard()
    return edges_df.toDF("node", "root")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return lookup_join(edges_df, min_neighbour_df, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
    return (
        lookup_join(edges_df, min_neighbour_df, "high")
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
