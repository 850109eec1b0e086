"""Root resolution for parent-child hierarchies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from callgauge.sources.workspace import materialize


def find_roots(edges: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Map each node to its `root`: the first ancestor that has no row in `edges` or no parent.

    `node_col` must be unique. A node whose ancestor chain enters a cycle is its own root. Pointer
    jumping resolves a chain of length n in about log2(n) joins. Once an iteration resolves no new
    nodes, all remaining nodes lead into cycles.
    """
    pointers = materialize(
        edges.select(
            node_col,
            coalesce(parent_col, node_col).alias("root"),
            col(parent_col).isNull().alias("at_top"),
        )
    )
    unresolved_count = pointers.filter(~col("at_top")).count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        pointers = materialize(_jump_pointers(pointers, node_col))
        unresolved_count, previous_count = (
            pointers.filter(~col("at_top")).count(),
            unresolved_count,
        )
    root = when(col("at_top"), col("root")).otherwise(col(node_col))
    return pointers.select(node_col, root.alias("root"))


def _jump_pointers(pointers: DataFrame, node_col: str) -> DataFrame:
    ancestors = pointers.toDF("_ancestor", "_its_root", "_its_at_top")
    return pointers.join(ancestors, col("root") == col("_ancestor"), "left").select(
        node_col,
        coalesce("_its_root", "root").alias("root"),
        coalesce("_its_at_top", lit(True)).alias("at_top"),
    )
