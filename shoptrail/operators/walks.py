"""Random walks over products and pages: PageRank and Markov chain conversion probabilities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shoptrail.functions.times import MINUTE
from shoptrail.operators.sequences import build_session_steps
from shoptrail.operators.skew import ROWS_PER_SHARD, salted_join
from shoptrail.workspace import Scratch, materialize

STEPS_PER_CHECK = 8


def product_moves(actions: DataFrame) -> DataFrame:
    """Count transitions from product ``source`` to a different ``target`` between consecutive clicks in a session."""
    # Unlike pages, products have too high a cardinality to bound a crawler's distinct clicks in an hour.
    steps = build_session_steps(
        actions.filter(col("click_product_id").isNotNull()),
        "click_product_id",
        piece=MINUTE,
    )
    transitions = steps.select(
        col("click_product_id").alias("source"), col("next_1").alias("target"), "weight"
    )
    return (
        transitions.filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, weighted by the sum of the two directed weights."""
    reversed_edges = edges.select(
        col("target").alias("source"), col("source").alias("target"), "weight"
    )
    return (
        edges.unionByName(reversed_edges)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def compute_product_page_rank(
    actions: DataFrame, damping: float = 0.85, tolerance: float = 3e-4
) -> DataFrame:
    """Compute the PageRank of every clicked product on the transition graph, to a relative ``tolerance``."""
    edges = materialize(product_moves(actions), "moves")
    clicked_products = actions.select(col("click_product_id").alias("node")).dropna()
    endpoints = edges.select(
        col("target").alias("node"), col("weight").alias("in")
    ).unionByName(
        edges.select(col("source").alias("node"), col("weight").alias("out")),
        allowMissingColumns=True,
    )
    nodes = (
        endpoints.unionByName(clicked_products, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            zeroifnull(F.sum("in")).alias("moves_in"),
            zeroifnull(F.sum("out")).alias("moves_out"),
        )
    )
    nodes = materialize(nodes, "products")
    with Scratch(actions.sparkSession, "walk") as scratch:
        scores = materialize(
            _run_power_iteration(
                nodes, _RandomWalk(edges, scratch), damping, tolerance, scratch
            ),
            "ranks",
        )
    return nodes.join(scores, "node").withColumnRenamed("node", "product_id")


def compute_goal_probabilities(
    transitions: DataFrame, goal: int, tolerance: float = 1e-5
) -> DataFrame:
    """Compute each page's probability of reaching ``goal`` before exiting, modelling visits as a Markov chain.

    ``transitions`` holds counts per ``from_page`` and ``to_page`` (null for an exit), from visits that all end. The
    transition matrix is squared until nearly every walk is absorbed, doubling the steps covered each iteration.
    Results are underestimated by a relative error of at most ``tolerance``.
    """
    transitions = materialize(
        transitions.toDF("source", "target", "weight"), "page-moves"
    )
    exits = zeroifnull(F.sum(when(col("target").isNull(), col("weight"))))
    views = F.sum("weight")
    pages = transitions.groupBy("source").agg(
        views.alias("view_count"), (exits / views).alias("exit_rate")
    )
    is_unconverged = col("walking") > tolerance * col("reached")
    with Scratch(transitions.sparkSession, "chances") as scratch:
        matrix, prev_n_reaching = (
            scratch.table(
                _remove_self_loops(transitions.filter(col("source") != goal))
            ),
            None,
        )
        while True:
            # Once squaring finds no new page with a path to the goal, the remaining pages cannot reach it.
            outcomes = _sum_outcome_probabilities(matrix, goal).filter("reached > 0")
            n_reaching, n_unconverged = outcomes.agg(
                count("*"), count_if(is_unconverged)
            ).first()
            if n_reaching == prev_n_reaching and not n_unconverged:
                break
            matrix, prev_n_reaching = (
                scratch.replace(
                    matrix, _remove_self_loops(_square_transition_matrix(matrix, goal))
                ),
                n_reaching,
            )
        outcomes = materialize(outcomes, "chances")
    goal_probability = when(col("source") == goal, 1.0).otherwise(zeroifnull("reached"))
    return pages.join(outcomes, "source", "left").select(
        col("source").alias("page_id"),
        "view_count",
        "exit_rate",
        goal_probability.alias("pay_probability"),
    )


class _RandomWalk:
    """Weighted edges prepared for iterative message passing. Edges of high-degree nodes are sharded once."""

    def __init__(self, edges: DataFrame, scratch: Scratch):
        degrees = edges.groupBy("source").agg(count("*").alias("degree"))
        shard = pmod(xxhash64("target"), ceil(col("degree") / ROWS_PER_SHARD))
        sharded = salted_join(edges, degrees, ["source"], "degree").select(
            *edges.columns, shard.alias("shard")
        )
        self._links = scratch.table(sharded)

    def prepare(self, nodes: DataFrame) -> DataFrame:
        """Add each node's ``last_shard``, which `step` needs."""
        last_shards = self._links.groupBy(col("source").alias("node")).agg(
            F.max("shard").alias("last_shard")
        )
        return nodes.join(last_shards, "node", "left").fillna(0, "last_shard")

    def step(
        self, messages: DataFrame, base: DataFrame, value_cols: Sequence[str]
    ) -> DataFrame:
        """Propagate ``value_cols`` from ``messages`` along the edges and add the weighted sums to ``base``."""
        shards = explode(sequence(lit(0), "last_shard")).alias("shard")
        outgoing = messages.select(col("node").alias("source"), shards, *value_cols)
        incoming = self._links.join(outgoing, ["source", "shard"]).select(
            col("target").alias("node"),
            *((col(name) * col("weight")).alias(name) for name in value_cols)
        )
        aggs = [
            (F.sum if name in value_cols else F.max)(name).alias(name)
            for name in base.columns
            if name != "node"
        ]
        return (
            base.unionByName(incoming, allowMissingColumns=True)
            .groupBy("node")
            .agg(*aggs)
        )


def _run_power_iteration(
    nodes: DataFrame,
    walk: _RandomWalk,
    damping: float,
    tolerance: float,
    scratch: Scratch,
) -> DataFrame:
    """Run power iteration, truncating lineage and checking for convergence every `STEPS_PER_CHECK` steps.

    Teleportation is uniform, so its total mass only scales the solution. It is therefore held fixed between
    checks, which saves an aggregation per step, and the scores are normalised at the end.
    """
    score = col("score")
    contraction_factor = damping**STEPS_PER_CHECK
    initial = nodes.select(
        "node",
        "moves_out",
        (col("moves_in") + 1.0).alias("score"),
        lit(0.0).alias("old"),
    )
    state = scratch.table(walk.prepare(initial))
    while True:
        n_nodes, total_mass, dangling_mass, max_change = state.agg(
            count("*"),
            F.sum(score),
            F.sum(when(col("moves_out") == 0, score).otherwise(0.0)),
            F.max(F.abs(col("old") / score - 1)),
        ).first()
        if (
            not n_nodes
            or max_change * contraction_factor / (1 - contraction_factor) <= tolerance
        ):
            return state.select("node", (score / lit(total_mass)).alias("score"))
        teleport_score = (
            (1 - damping) * total_mass + damping * dangling_mass
        ) / n_nodes
        prev_state = state
        base = state.withColumns({"old": score, "score": lit(teleport_score)})
        for _ in range(STEPS_PER_CHECK):
            state = walk.step(
                state.withColumn("score", try_divide(damping * score, "moves_out")),
                base,
                ["score"],
            )
        state = scratch.replace(prev_state, state)


def _remove_self_loops(edges: DataFrame) -> DataFrame:
    """Drop self-loops and normalise each source's remaining weights into transition probabilities."""
    outgoing = edges.filter(~col("source").eqNullSafe(col("target")))
    return outgoing.withColumn(
        "weight",
        try_divide("weight", F.sum("weight").over(Window.partitionBy("source"))),
    )


def _square_transition_matrix(matrix: DataFrame, goal: int) -> DataFrame:
    """Compute two-step transition probabilities, treating exit and ``goal`` as absorbing states."""
    weight = (col("weight") * col("then")).alias("weight")
    two_step_paths = matrix.toDF("source", "via", "weight").join(
        matrix.toDF("via", "target", "then"), "via"
    )
    absorbed = matrix.filter(isnull("target") | (col("target") == goal))
    combined = two_step_paths.select("source", "target", weight).union(absorbed)
    return combined.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _sum_outcome_probabilities(matrix: DataFrame, goal: int) -> DataFrame:
    target, weight = col("target"), col("weight")
    return matrix.groupBy("source").agg(
        F.sum(when(target == goal, weight)).alias("reached"),
        F.sum(when(target != goal, weight)).alias("walking"),
    )
