"""Resolution of parent-child hierarchies of any depth, with cycle detection.

Pointer jumping doubles the distance each pointer spans on every pass, so depth d takes about log2(d)
passes. The transitive closure, which is quadratic in the depth, is never built. Each pass is
materialized in the shared scratch directory and holds only the nodes that had not yet reached their root.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, when

from clinlake.operators.skew import HotKeys, find_hot_keys, salted_join
from clinlake.sinks.scratch import materialize


@dataclass(frozen=True)
class Hierarchy:
    """A resolved hierarchy, exposing each node's root or cycle and its descendant totals.

    In ``passes[k]`` an unresolved (``climbing``) node points at the ``ancestor`` exactly 2**k levels up,
    and its ``weights`` are summed over itself and all descendants fewer than 2**k levels below it.
    """

    passes: Sequence[DataFrame]
    weights: Sequence[str]

    @property
    def links(self) -> DataFrame:
        """``node, parent`` for all non-root nodes."""
        return (
            self.passes[0]
            .filter("climbing")
            .select("node", col("ancestor").alias("parent"))
        )

    @property
    def rooted(self) -> DataFrame:
        """``node, head, depth`` for the nodes that reach a root (``head``)."""
        resolved = reduce(DataFrame.union, self.passes).filter(~col("climbing"))
        return resolved.select(
            "node",
            col("ancestor").alias("head"),
            col("steps").cast("int").alias("depth"),
        )

    @property
    def trapped(self) -> DataFrame:
        """``node, cycle, on_cycle`` for nodes on or leading into a cycle; ``cycle`` is the cycle's minimum node ID."""
        unresolved = self.passes[-1].filter("climbing")
        cycle_nodes = unresolved.select(
            col("ancestor").alias("node"), lit(True).alias("on_cycle")
        ).distinct()
        return (
            unresolved.select("node", "cycle")
            .join(cycle_nodes, "node", "left")
            .fillna({"on_cycle": False})
        )

    def totals_below(self) -> DataFrame:
        """Sum each weight over the descendants of every non-leaf node, excluding the node itself."""
        tree_totals = _sum_weights_by_ancestor(
            reduce(DataFrame.union, self.passes).filter("climbing"), self.weights
        )

        # Those sums overcount on a cycle. Any node leading into a cycle is a descendant of every node on it.
        node_weights = self.passes[0].select("node", *self.weights)
        unrooted = materialize(self.trapped.join(node_weights, "node"), "trapped")
        cycle_nodes = unrooted.filter("on_cycle")
        cycle_totals = unrooted.groupBy("cycle").agg(
            struct(*[F.sum(w).alias(w) for w in self.weights]).alias("all")
        )
        cycle_node_totals = salted_join(
            cycle_nodes, cycle_totals, ["cycle"], "inner"
        ).select(
            "node",
            *[
                (col("all")[weight] - col(weight)).alias(weight)
                for weight in self.weights
            ],
        )
        return tree_totals.join(cycle_nodes, "node", "left_anti").unionByName(
            cycle_node_totals
        )


def resolve_hierarchy(
    df: DataFrame, node_col: str, parent_col: str, weights: Sequence[str] = ()
) -> Hierarchy:
    """Resolve a table with one row per node. A node whose parent is null, unknown or itself is a root.

    ``weights`` names the non-null numeric columns that :meth:`Hierarchy.totals_below` sums.
    """
    nodes = materialize(
        df.select(
            col(node_col).alias("node"), col(parent_col).alias("ancestor"), *weights
        ),
        "nodes",
    )
    passes = [materialize(_init_ancestor_pointers(nodes, weights), "chains")]
    resolved, prev_stats = passes[0].limit(0), None
    while (stats := _get_convergence_stats(passes[-1])).nodes:
        # Once the node count, ancestor count and labels stop changing, every remaining pointer targets a cycle.
        if (
            prev_stats
            and (stats.nodes, stats.ancestors)
            == (prev_stats.nodes, prev_stats.ancestors)
            and not stats.relabelled
        ):
            break
        last_pass, prev_stats = passes[-1], stats
        unresolved = last_pass.filter("climbing")
        hot = find_hot_keys(unresolved, ["ancestor"], at_most=stats.largest_group)
        passes.append(
            materialize(
                _jump_pointers(unresolved, resolved.union(last_pass), weights, hot),
                "chains",
            )
        )
        resolved = resolved.union(last_pass.filter(~col("climbing")))
    return Hierarchy(passes, weights)


def _get_convergence_stats(pointers: DataFrame) -> Row:
    unresolved = pointers.filter("climbing")
    per_ancestor = unresolved.groupBy("ancestor").agg(
        count("*").alias("size"), F.max("moved").alias("moved")
    )
    return per_ancestor.agg(
        F.sum("size").alias("nodes"),
        count("*").alias("ancestors"),
        F.max("size").alias("largest_group"),
        F.max("moved").alias("relabelled"),
    ).first()


def _init_ancestor_pointers(nodes: DataFrame, weights: Sequence[str]) -> DataFrame:
    known_nodes = nodes.select(col("node").alias("ancestor"), lit(True).alias("known"))
    has_parent = col("known").isNotNull() & (col("ancestor") != col("node"))
    parent = when(has_parent, col("ancestor"))
    return salted_join(nodes, known_nodes, ["ancestor"]).select(
        "node",
        coalesce(parent, "node").alias("ancestor"),
        has_parent.cast("long").alias("steps"),
        has_parent.alias("climbing"),
        parent.alias("least"),
        parent.alias("cycle"),
        has_parent.alias("moved"),
        *weights,
    )


def _jump_pointers(
    unresolved: DataFrame, all_nodes: DataFrame, weights: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Advance each pointer to its ancestor's ancestor. ``least`` tracks the minimum node ID along the path."""
    if weights:
        descendant_weights = _sum_weights_by_ancestor(unresolved, weights).select(
            "node", struct(*weights).alias("received")
        )
        updated_weights = {
            weight: col(weight) + coalesce(col("received")[weight], lit(0))
            for weight in weights
        }
        unresolved = unresolved.join(descendant_weights, "node", "left").withColumns(
            updated_weights
        )
    next_pointer = struct("ancestor", "steps", "climbing", "least").alias("up")
    ancestor_pointers = all_nodes.select(col("node").alias("ancestor"), next_pointer)
    return salted_join(
        unresolved,
        ancestor_pointers,
        ["ancestor"],
        "inner",
        hot=hot,
        spread_by=["node"],
    ).select(
        "node",
        col("up.ancestor").alias("ancestor"),
        (col("steps") + col("up.steps")).alias("steps"),
        col("up.climbing").alias("climbing"),
        least("least", "up.least").alias("least"),
        col("up.least").alias("cycle"),
        (col("up.least") < col("least")).alias("moved"),
        *weights,
    )


def _sum_weights_by_ancestor(
    unresolved: DataFrame, weights: Sequence[str]
) -> DataFrame:
    return unresolved.groupBy(col("ancestor").alias("node")).agg(
        *[F.sum(weight).alias(weight) for weight in weights]
    )
