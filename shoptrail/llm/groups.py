"""Group near-duplicate pairs into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from shoptrail.operators.components import connected_components
from shoptrail.operators.skew import salted_join
from shoptrail.workspace import Scratch


class UnionFind:
    """Disjoint-set forest that reduces a task's edges to at most one per row while preserving connectivity."""

    def __init__(self, n_rows: int):
        self.roots = np.arange(n_rows)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def resolve_group_representatives(
    nodes: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Replace each node's ``leader`` with the minimum ``leader`` in its connected component.

    ``nodes`` has one row per ``node``. Each row of ``edges`` connects a ``node`` to its ``partner``.
    """
    endpoints = "node", "partner"
    canonical_edges = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    ).filter("high > low")
    members = scratch.table(
        connected_components(canonical_edges).join(
            nodes.select("node", "leader"), "node"
        )
    )
    groups = scratch.table(
        members.groupBy("component").agg(
            F.min("leader").alias("least"), count("*").alias("size")
        )
    )
    representatives = salted_join(
        members,
        groups,
        ["component"],
        "size",
        groups.agg(F.max("size")).first()[0] or 0,
    )
    joined = nodes.join(representatives.select("node", "least"), "node", "left")
    return joined.withColumn("leader", coalesce("least", "leader")).drop("least")
