"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from factorsieve.folders import materialise
from factorsieve.operators.skew import join_salted


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node of its component.

    Root nodes have no output row. The number of iterations is logarithmic in the length of a chain,
    and the number of edges never increases.
    """
    pairs_df = edges_df.toDF("a", "b").filter("a != b")
    directed_df = materialise(
        pairs_df.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while not _is_forest_of_stars(directed_df):
        directed_df = _small_star(_large_star(directed_df))
    return directed_df


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return materialise(edges_df.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = join_salted(edges_df, min_neighbours_df, "root", "left", spread="node")
    return materialise(
        joined_df.selectExpr("node", "coalesce(lowest, root) AS root").distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join_salted(
        edges_df, _find_min_neighbours(edges_df), "node", spread="root"
    )
    return materialise(
        joined_df.selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        ).distinct()
    )


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root appears in no other edge."""
    nodes_df = edges_df.selectExpr("node", "true AS points").union(
        edges_df.selectExpr("root", "false")
    )
    return (
        nodes_df.groupBy("node")
        .agg(expr("bool_or(points) AND count(*) > 1").alias("inner"))
        .filter("inner")
        .isEmpty()
    )
