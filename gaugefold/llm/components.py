"""Connected components of a graph represented as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugefold.operators.combine import join_lookup
from gaugefold.sources.files import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest id in its component.

    Root nodes are omitted. Each iteration links a node to its smallest neighbour, rewires its other
    smaller neighbours to that one, and applies pointer jumping to halve path lengths. Neighbours are
    only aggregated to their minimum, never collected into lists, and each iteration is materialized.
    """
    src_col, dst_col = input_edges.columns
    node = F.col("node")
    root = F.col("root")
    parent = F.col("parent")
    directed_edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = materialize(directed_edges.filter(node != root), "links")
    has_changes = not edges.isEmpty()
    while has_changes:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        rewired_edges = join_lookup(edges, parents, ["node"]).select(
            F.when(root == parent, node).otherwise(root).alias("node"),
            parent.alias("root"),
            (root != parent).alias("moved"),
        )
        shortcut_edges = join_lookup(
            rewired_edges, parents.toDF("root", "parent"), ["root"], "left"
        ).select(
            node,
            F.coalesce(parent, root).alias("root"),
            (F.col("moved") | parent.isNotNull()).alias("moved"),
        )
        next_edges = materialize(
            shortcut_edges.groupBy("node", "root").agg(F.max("moved").alias("moved")),
            "links",
        )
        edges = next_edges.drop("moved")
        has_changes = not next_edges.filter("moved").isEmpty()
    return edges


def replace_with_roots(df: DataFrame, components: DataFrame, id_col: str) -> DataFrame:
    """Replace each id in ``id_col`` with the root of its component."""
    joined = join_lookup(
        df, components.withColumnRenamed("node", id_col), [id_col], "left"
    )
    return joined.withColumn(id_col, F.coalesce("root", id_col)).select(df.columns)
