"""Distributed connected components using hooking and pointer jumping.

Uses only aggregations and joins on materialized tables. Skew from a giant component is therefore
handled by partial aggregation before each shuffle, or by adaptive query execution in joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from wardline.llm.shuffles import staged


def connected_components(
    input_edges: DataFrame, prior_roots: DataFrame | None = None
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node reachable via edges (`left`, `right`).

    Root nodes have no row of their own. Pass an earlier result as `prior_roots` to extend it.
    """
    roots = (
        input_edges.select("left", "right").toDF("node", "root").limit(0)
        if prior_roots is None
        else prior_roots
    )
    edges = staged(_contract_edges(input_edges, roots))
    n_nodes = roots.count()
    while n_edges := edges.count():
        parents = edges.groupBy(col("right").alias("node")).agg(
            F.min("left").alias("root")
        )
        merged = _compress_paths(staged(parents, n_edges), n_edges)
        roots = with_root(roots, merged, "root").unionByName(merged)
        n_nodes = n_nodes + n_edges
        edges = staged(_contract_edges(edges, merged), n_edges)
    return staged(roots, n_nodes)


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str | None = None
) -> DataFrame:
    """Look up the root of `node_col` and write it to `output_col` (default: `node_col`)."""
    joined = df.join(
        roots.toDF("_node", "_root"), col(node_col) == col("_node"), "left"
    )
    return joined.withColumn(output_col or node_col, coalesce("_root", node_col)).drop(
        "_node", "_root"
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    root_edges = with_root(with_root(edges, roots, "left"), roots, "right").where(
        "left <> right"
    )
    ordered = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return root_edges.select(*ordered).distinct()


def _compress_paths(parents: DataFrame, n_nodes: int) -> DataFrame:
    """Point every node of a forest at its root. Each pass halves the depth."""
    while True:
        grandparents = staged(with_root(parents, parents, "root", "above"), n_nodes)
        if grandparents.where("above <> root").isEmpty():
            return parents
        parents = grandparents.select("node", col("above").alias("root"))
