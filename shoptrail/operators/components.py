"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations is
roughly logarithmic in the longest path, and the edge count never grows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, when

from shoptrail.operators.skew import salted_join
from shoptrail.workspace import Scratch, materialize


def find_member_components(
    memberships: DataFrame, group_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Return each member that shares a group with another, with the smallest connected member as ``component``.

    ``memberships`` must be unique by group and member. Members are connected only to their group's smallest
    member, so the edge count is linear rather than quadratic in the group size.
    """
    group_stats = memberships.groupBy(*group_cols).agg(
        F.min(member_col).alias("low"), count("*").alias("size")
    )
    joined = salted_join(
        memberships.select(*group_cols, member_col),
        group_stats.filter(col("size") > 1),
        group_cols,
        "size",
    )
    edges = joined.select(col(member_col).alias("high"), "low").filter(
        col("high") > col("low")
    )
    return connected_components(edges).withColumnRenamed("node", member_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, given ``edges`` from ``high`` to ``low``."""
    with Scratch(edges.sparkSession, "links") as scratch:
        edges = scratch.table(edges.distinct())
        while True:
            endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
            nodes = endpoints.groupBy("node").agg(
                F.min("low").alias("component"), count("*").alias("degree")
            )
            nodes = scratch.table(nodes)
            # Converged once each component is a star around its smallest node: all other nodes have degree 1.
            unconverged_agg = count_if(
                (col("component") < col("node")) & (col("degree") > 1)
            )
            unconverged_count, max_degree = nodes.agg(
                unconverged_agg, F.max("degree")
            ).first()
            if not unconverged_count:
                return materialize(nodes.drop("degree"), "components")
            large_star_edges = scratch.replace(
                edges, _large_star(edges, nodes, max_degree)
            )
            edges = scratch.replace(
                large_star_edges, _small_star(large_star_edges, max_degree).distinct()
            )
            scratch.release(nodes)


def _large_star(edges: DataFrame, nodes: DataFrame, max_degree: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(
        edges, nodes.withColumnRenamed("node", "low"), ["low"], "degree", max_degree
    )
    return joined.select("high", col("component").alias("low"))


def _small_star(edges: DataFrame, max_degree: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(
        F.min("low").alias("lowest"), count("*").alias("degree")
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = salted_join(edges, min_neighbours, ["high"], "degree", max_degree)
    return joined.select(new_high.alias("high"), col("lowest").alias("low"))
