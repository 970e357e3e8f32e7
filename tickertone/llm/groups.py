"""Skew-resistant operators for finding the first row of each group and the connected components of a graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.operators.joins import KeySalter
from tickertone.runtime import checkpoint_reliably, get_target_parallelism


def with_predecessor(
    df: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add `earlier`: some smaller `order_col` value with the same key, or null for rows that hold the key's minimum.

    The minimum is computed in two stages to avoid skew. Each key's rows are first salted into as many buckets as
    there are tasks, and only the bucket minimums are then compared, so a hot key does not overload any one task.
    """
    salted = df.withColumn(
        "_heat",
        F.pmod(F.xxhash64(order_col), F.lit(get_target_parallelism(df.sparkSession))),
    )
    salted = salted.withColumn(
        "_winner", F.min(order_col).over(Window.partitionBy(*key_cols, "_heat"))
    )
    final_window = Window.partitionBy(
        *key_cols, F.when(F.col("_winner") < F.col(order_col), F.col("_heat"))
    )
    with_min = salted.select(
        *df.columns, F.min("_winner").over(final_window).alias("earlier")
    )
    return with_min.withColumn(
        "earlier", F.when(F.col("earlier") < F.col(order_col), F.col("earlier"))
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-isolated `node` of a two-column edge list with `root`, the smallest node in its component.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a star. Neither step
    increases the edge count, and the number of iterations is logarithmic in the component size.
    """
    oriented_edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    )
    edges = checkpoint_reliably(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_reliably(_small_star(_large_star(edges)).distinct())
    return edges.union(edges.select("root", "root").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, true AS points), struct(root AS node, false AS points)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(points) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if the neighbour is smaller."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("next")
    )
    joined = KeySalter(edges, ["root"], ["node"]).join(min_neighbours, "left")
    return joined.select("node", F.coalesce("next", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and connect its smaller neighbours to one another."""
    return with_predecessor(edges, ["node"], "root").select(
        F.expr("IF(earlier IS NULL, node, root)").alias("node"),
        F.coalesce("earlier", "root").alias("root"),
    )
