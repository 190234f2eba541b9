"""Louvain community detection on a weighted graph, implemented with joins and aggregations.

Follows Blondel et al., "Fast unfolding of communities in large networks" (2008): move nodes to the neighbouring
community with the highest modularity gain, contract communities into nodes, and repeat. This implementation moves
many nodes in parallel. Moves depend only on IDs and integer weights, so results are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    first,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shoptrail.operators.skew import salted_join, compute_num_partitions, with_shards
from shoptrail.workspace import Scratch, cached, materialize


def find_communities(edges: DataFrame, min_gain: float = 1e-3) -> DataFrame:
    """Return each ``node`` with its weighted degree (``link_weight``), community ID and community size.

    A community's ID is its lowest node ID. ``edges`` must contain each edge in both directions. Sweeps and
    contraction levels each repeat until the measured modularity gain falls below ``min_gain``.
    """
    with Scratch(edges.sparkSession, "communities") as scratch:
        graph = _Graph(scratch.table(edges), scratch)
        members = graph.nodes.select(
            col("node").alias("member"), col("degree").alias("link_weight"), "node"
        )
        members, n_members, gain = scratch.table(members), graph.n_nodes, min_gain
        while n_members and gain >= min_gain:
            with cached(graph.by_target) as edges_by_target:
                # Populate the cache first, as Spark only uses its partitioning once it is materialized.
                edges_by_target.count()
                labels, gain = _run_local_moves(graph, min_gain, scratch)
                contracted_edges = scratch.table(_contract_graph(graph, labels))
            sizes = (
                members.groupBy("node")
                .agg(count("*").alias("size"))
                .join(labels, "node")
            )
            reassigned = salted_join(members, sizes, ["node"], "size", n_members)
            members = scratch.replace(
                members,
                reassigned.select(
                    "member", "link_weight", col("community").alias("node")
                ),
            )
            previous_graph, graph = graph, _Graph(contracted_edges, scratch)
            scratch.release(previous_graph.links, previous_graph.nodes, labels)
        members = materialize(members, "communities")
    communities = members.groupBy("node").agg(
        F.min("member").alias("community_id"), count("*").alias("community_size")
    )
    assignments = salted_join(
        members, communities, ["node"], "community_size", n_members
    )
    return assignments.select(
        col("member").alias("node"), "link_weight", "community_id", "community_size"
    )


class _Graph:
    """Materialized edges (``links``) and ``nodes``, with each node's weighted ``degree`` and edge count (``fan``).

    ``by_target`` holds the edges partitioned for the join in `offers`. While it is cached, the edges are shuffled
    only once per sweep.
    """

    def __init__(self, edges: DataFrame, scratch: Scratch):
        edges_by_source = edges.groupBy(col("source").alias("node"))
        self.links = edges
        self.nodes = scratch.table(
            edges_by_source.agg(
                F.sum("weight").alias("degree"), count("*").alias("fan")
            )
        )
        self.volume, self.n_nodes, self._max_fan, n_edges = self.nodes.agg(
            F.sum("degree"),
            count("*"),
            zeroifnull(F.max("fan")),
            zeroifnull(F.sum("fan")),
        ).first()
        self._tasks = compute_num_partitions(edges.sparkSession, n_edges)
        source_sharded = self.with_shards(edges, "source").withColumnRenamed(
            "shards", "source_shards"
        )
        sharded_edges = self.with_shards(source_sharded, "target").withColumn(
            "shard", _shard_id("source", "shards")
        )
        self.by_target = sharded_edges.drop("shards").repartition(
            self._tasks, "target", "shard"
        )

    def with_shards(self, df: DataFrame, end: str) -> DataFrame:
        """Add the shard count (``shards``) of the node in column ``end``. Only hub nodes have more than one shard."""
        return with_shards(
            df, self.nodes.withColumnRenamed("node", end), [end], "fan", self._max_fan
        )

    def offers(self, state: DataFrame, **candidate_cols: str) -> DataFrame:
        """Return one row per node and neighbouring community (``offer``), with its ``state`` and summed edge weights.

        ``with_loop`` includes self-loops and ``weight`` excludes them. ``candidate_cols`` maps output aliases to
        community-level columns of ``state`` that should also be returned for the candidate community.
        """
        candidate_cols = {"offer": "community", **candidate_cols}
        target_communities = state.select(
            col("node").alias("target"),
            "shards",
            *(col(column).alias(name) for name, column in candidate_cols.items()),
        )
        non_loop_weight = when(col("source") != col("target"), col("weight")).otherwise(
            0
        )
        messages = self._attach(
            self.by_target, "target", target_communities
        ).withColumns(
            {
                "node": col("source"),
                "shard": _shard_id("offer", "source_shards"),
                "outward": non_loop_weight,
            }
        )
        community_weights = (
            messages.repartition(self._tasks, "node", "shard")
            .groupBy("node", "shard", *candidate_cols)
            .agg(F.sum("outward").alias("weight"), F.sum("weight").alias("with_loop"))
        )
        return self._attach(community_weights, "node", state)

    def _attach(self, df: DataFrame, end: str, node_attrs: DataFrame) -> DataFrame:
        """Join ``node_attrs`` to ``df``, replicating them per shard to avoid shuffling or sorting ``df``."""
        shard = explode(sequence(lit(0), col("shards") - 1))
        replicas = node_attrs.withColumn("shard", shard).repartition(
            self._tasks, end, "shard"
        )
        return df.join(replicas.hint("shuffle_hash"), [end, "shard"])


def _shard_id(key_col: str, shard_count_col: str) -> Column:
    return pmod(xxhash64(key_col), shard_count_col).cast("int")


def _run_local_moves(
    graph: _Graph, min_gain: float, scratch: Scratch
) -> tuple[DataFrame, float]:
    """Run local moves from singleton communities and return the best evaluated assignment and its modularity gain."""
    degree = col("degree")
    sweep = 0
    best_labels = None
    modularities = []
    nodes = graph.with_shards(graph.nodes, "node")
    state = nodes.select(
        "node",
        "degree",
        "shards",
        col("node").alias("community"),
        degree.alias("total"),
    )
    while True:
        scored = scratch.table(_sweep(graph, state, sweep))
        modularity, n_moves = scored.agg(
            F.sum("quality"), count_if(col("choice") != col("community"))
        ).first()
        gain = modularity - max(modularities, default=-1.0)
        if gain > 0:
            scratch.release(best_labels)
            best_labels = scored
        modularities.append(modularity)
        if gain < min_gain or not n_moves:
            return best_labels, max(modularities) - modularities[0]
        reassigned = scored.withColumn("community", col("choice"))
        totals = reassigned.groupBy("community").agg(
            F.sum(degree).alias("total"), count("*").alias("size")
        )
        state = salted_join(
            reassigned, totals, ["community"], "size", graph.n_nodes
        ).select(state.columns)
        sweep = sweep + 1


def _sweep(graph: _Graph, state: DataFrame, sweep: int) -> DataFrame:
    """Compute each node's current modularity contribution (``quality``) and best community (``choice``).

    Simultaneous moves can make neighbours oscillate indefinitely. To prevent this, a singleton only joins a community
    with a higher total degree (ties broken by hash), and a pseudorandom quarter of the other nodes skips each sweep.
    """
    degree, total, candidate, candidate_total = (
        col(name) for name in ("degree", "total", "offer", "offer_total")
    )
    volume = graph.volume
    is_current = candidate == col("community")
    has_higher_degree = (candidate_total > total) | (
        (candidate_total == total) & (xxhash64(candidate) > xxhash64("community"))
    )
    can_move = when(total == degree, has_higher_degree).otherwise(
        pmod(xxhash64("node", lit(sweep)), lit(4)) > 0
    )
    # Break ties by a global hash order so that similar nodes converge on one community instead of forming chains.
    move_score = struct(
        (col("weight") - degree / volume * candidate_total).alias("value"),
        xxhash64(candidate),
        candidate,
    )
    best_moves = (
        graph.offers(state, offer_total="total")
        .groupBy("node")
        .agg(
            *(first(name).alias(name) for name in state.columns if name != "node"),
            F.sum(when(is_current, col("weight"))).alias("tie"),
            F.sum(when(is_current, col("with_loop"))).alias("inside"),
            F.max(when(can_move & ~is_current, move_score)).alias("best"),
        )
    )
    stay_score = zeroifnull("tie") - degree / volume * (total - degree)
    choice = when(col("best.value") > stay_score, col("best.offer")).otherwise(
        col("community")
    )
    modularity = (zeroifnull("inside") - degree / volume * total) / volume
    return best_moves.select(
        "node",
        "degree",
        "shards",
        "community",
        modularity.alias("quality"),
        choice.alias("choice"),
    )


def _contract_graph(graph: _Graph, labels: DataFrame) -> DataFrame:
    community_edges = graph.offers(labels).groupBy(
        col("community").alias("source"), col("offer").alias("target")
    )
    return community_edges.agg(F.sum("with_loop").alias("weight"))
