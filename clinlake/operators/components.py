"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations grows with the logarithm of a component's size, not with the
length of its longest path. Each iteration is materialized in the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from clinlake.operators.skew import (
    HotKeys,
    find_hot_keys,
    salted_join,
    with_group_totals,
)
from clinlake.sinks.scratch import materialize


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node, component`` for every node linked to another; the component ID is its minimum node ID."""
    endpoints = [
        greatest(src_col, dst_col).alias("high"),
        least(src_col, dst_col).alias("low"),
    ]
    edges = materialize(
        pairs.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct(),
        "edges",
    )
    while (degrees := _get_max_degrees(edges)).outside_centres > 1:
        hot_low_keys, hot_high_keys = (
            find_hot_keys(edges, [column], at_most=degrees.overall)
            for column in ("low", "high")
        )
        edges = materialize(
            _small_star(_large_star(edges, hot_low_keys), hot_high_keys), "edges"
        )
    centres = edges.select(col("low").alias("high"), "low").distinct()
    return edges.unionByName(centres).select(
        col("high").alias("node"), col("low").alias("component")
    )


def _get_max_degrees(edges: DataFrame) -> Row:
    """Return the maximum degree overall and among nodes with a smaller neighbour.

    The graph has converged to stars once the latter is at most 1.
    """
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    max_non_centre_degree = F.max(col("is_high") * col("degree")).alias(
        "outside_centres"
    )
    return (
        degrees.agg(F.max("degree").alias("overall"), max_non_centre_degree)
        .fillna(0)
        .first()
    )


def _large_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return salted_join(edges, min_neighbours, ["low"], hot=hot).select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    with_min_neighbour = with_group_totals(edges, ["high"], hot, least=F.min("low"))
    return with_min_neighbour.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()
