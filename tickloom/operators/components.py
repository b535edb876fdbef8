"""Connected components for graphs of any size and depth, using large-star/small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lanes import SaltPlan, plan_salts
from tickloom.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. The number of iterations grows logarithmically with graph size. High-degree nodes
    are salted to spread their edges across tasks.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        # Large-star never gives a node more roots than it had edges, so both steps can share one salt plan.
        salt_plan = plan_salts(edges.unionByName(_reverse_edges(edges)), ["node"])
        edges = materialize(_small_star(_large_star(edges, salt_plan), salt_plan))
    return edges


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("root").alias("node"), F.col("node").alias("root"))


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, salt_plan: SaltPlan) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = salt_plan.join(
        _reverse_edges(edges), _min_roots(edges), "root", how="left"
    )
    return joined.select(
        F.col("root").alias("node"), F.coalesce("lowest", "node").alias("root")
    ).distinct()


def _small_star(edges: DataFrame, salt_plan: SaltPlan) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = salt_plan.join(edges, _min_roots(edges), "root")
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    has_extra_edges = (F.max("has_root") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(has_extra_edges.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
