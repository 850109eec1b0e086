"""Connected components: array-based union-find within a task, and a distributed join version."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from callgauge.operators.joins import join_lookup
from callgauge.sources.workspace import materialize


class UnionFind:
    """Disjoint sets over the integers 0 to `size` - 1, each rooted at its smallest member."""

    def __init__(self, size: int) -> None:
        self._parents = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return the root of each node's set."""
        while (
            (grandparents := self._parents[self._parents[nodes]])
            != self._parents[nodes]
        ).any():
            self._parents[nodes] = grandparents
        return grandparents

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of `left[i]` and `right[i]` for every i."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            roots_differ = left != right
            left, right = (
                np.maximum(left, right)[roots_differ],
                np.minimum(left, right)[roots_differ],
            )
            np.minimum.at(self._parents, left, right)


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, map each `node` to `root`, the smallest in its component.

    Roots themselves get no row. In each iteration, every node takes its smallest neighbour as its
    parent. The edge to the parent is then redirected to the grandparent, and every other edge to
    the parents of its endpoints. Path lengths halve, the edge count never grows, and each component
    converges to a star graph.
    """
    edges = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = materialize(edges.filter(col("node") != col("other")).distinct())
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("other").alias("parent")))
        with_parents = join_lookup(edges, parents, ["node"])
        with_parents = join_lookup(
            with_parents, parents.toDF("other", "other_parent"), ["other"], "left"
        )
        new_src = when(col("other") == col("parent"), col("node")).otherwise(
            col("parent")
        )
        new_dst = coalesce("other_parent", "other")
        has_changed = (new_src != col("node")) | (new_dst != col("other"))
        edges = materialize(
            with_parents.filter(new_src != new_dst)
            .groupBy(
                greatest(new_src, new_dst).alias("node"),
                least(new_src, new_dst).alias("other"),
            )
            .agg(F.max(has_changed).alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.select("node", col("other").alias("root"))
