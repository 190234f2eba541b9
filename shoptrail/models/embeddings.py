"""Product embeddings from click sequences, using iterative random projection.

The method follows Chen et al., "Fast and Accurate Network Embeddings via Very Sparse Random Projection"
(CIKM 2019). Unlike Word2Vec, it uses only joins and sums, so no single machine has to hold all the vectors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    log1p,
    signum,
    sqrt,
    try_divide,
    xxhash64,
)

from shoptrail.operators.skew import salted_join
from shoptrail.operators.walks import to_undirected_edges, product_moves
from shoptrail.workspace import Scratch, materialize


def product_embeddings(
    actions: DataFrame, dimensions: int = 32, hops: int = 3, seed: int = 0
) -> DataFrame:
    """Return a unit vector for each product in the click graph. Related products have high cosine similarity.

    Vectors are initialized with random signs, then replaced at each hop by the weighted sum of their neighbours.
    Weights increase with lift: how often two products are clicked consecutively, relative to their popularity.
    """
    dim_cols = [f"axis_{i}" for i in range(dimensions)]
    random_signs = (
        signum(xxhash64(lit(seed), lit(dim), "source")).alias(dim) for dim in dim_cols
    )
    norm = sqrt(sum(col(dim) ** 2 for dim in dim_cols))
    weighted_sums = [
        F.sum(col(dim) * try_divide("pull", "length")).alias(dim) for dim in dim_cols
    ]
    # Edges are undirected, so a product's edge count, used to salt hot keys, is the same as source or target.
    edge_count = count("*").alias("fan")
    with Scratch(actions.sparkSession, "embeddings") as scratch:
        edges = scratch.table(to_undirected_edges(product_moves(actions)))
        products = scratch.table(
            edges.groupBy("source").agg(F.sum("weight").alias("degree"), edge_count)
        )
        total_weight, max_edges = (
            value or 1 for value in products.agg(F.sum("degree"), F.max("fan")).first()
        )
        for side in ("source", "target"):
            edges = salted_join(
                edges,
                products.toDF(side, f"{side}_degree", "fan"),
                [side],
                "fan",
                max_edges,
            ).drop("fan")
        lift = (
            col("weight") / col("source_degree") * total_weight / col("target_degree")
        )
        affinities = scratch.table(
            edges.select(
                "source", "target", (col("weight") * log1p(lift)).alias("pull")
            )
        )
        vectors = products.select(
            col("source").alias("target"), "fan", *random_signs
        ).withColumn("length", norm)
        for _ in range(hops):
            neighbours = salted_join(affinities, vectors, ["target"], "fan", max_edges)
            aggregated = neighbours.groupBy(col("source").alias("target")).agg(
                edge_count, *weighted_sums
            )
            vectors = scratch.replace(vectors, aggregated.withColumn("length", norm))
        embedding = array([try_divide(dim, "length") for dim in dim_cols]).cast(
            "array<float>"
        )
        return materialize(
            vectors.select(
                col("target").alias("product_id"), embedding.alias("embedding")
            ),
            "vectors",
        )
