"""Co-view product similarity: MinHash LSH candidate generation followed by exact Jaccard verification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    size,
    when,
    xxhash64,
)

from shoptrail.operators.skew import salted_join
from shoptrail.workspace import materialize

NUM_HASHES = 64
# Each hash forms a band with each of the next two, which gives 99.6% recall at similarity 0.25.
BANDS = [(i, (i + offset) % NUM_HASHES) for i in range(NUM_HASHES) for offset in (1, 2)]
BUCKET_SPLIT_THRESHOLD = 32


def find_similar_products(
    actions: DataFrame,
    min_similarity: float = 0.25,
    min_sessions: int = 10,
    crowded: int = BUCKET_SPLIT_THRESHOLD,
) -> DataFrame:
    """Find product pairs whose session sets have a Jaccard similarity of at least ``min_similarity``.

    Both products need at least ``min_sessions`` sessions. LSH may miss a few pairs, but all returned values
    are exact. The bands are tuned for similarities of 0.25 and above.
    """
    views = (
        actions.select(col("click_product_id").alias("product"), "session_id")
        .dropna(subset="product")
        .distinct()
    )
    views = materialize(views, "product-views")
    session_hash = col("session_hash")
    signatures = (
        views.withColumn("session_hash", xxhash64("session_id"))
        .groupBy("product")
        .agg(
            count("*").alias("sessions"),
            array(
                [F.min(xxhash64(lit(seed), session_hash)) for seed in range(NUM_HASHES)]
            ).alias("signature"),
        )
    )
    signatures = materialize(
        signatures.filter(col("sessions") >= min_sessions), "signatures"
    )
    bucketed = _assign_lsh_buckets(
        signatures, views, min_similarity, min_sessions, crowded
    )
    pairs = _count_shared_sessions(
        _find_candidate_pairs(bucketed, signatures, min_similarity), views
    )
    return pairs.filter(col("similarity") >= min_similarity)


def _assign_lsh_buckets(
    signatures: DataFrame,
    views: DataFrame,
    min_similarity: float,
    min_sessions: int,
    crowded: int,
) -> DataFrame:
    """Assign products to LSH buckets by band, splitting buckets with more than ``crowded`` members.

    A crawler session puts many unrelated products in one bucket. Such a bucket is split by the products'
    prefix sessions. Similar products must share at least one of these, so the split loses no pair.
    """
    signature = col("signature")
    buckets = array([xxhash64(signature[i], signature[j]) for i, j in BANDS])
    members = signatures.select("product", explode(buckets).alias("bucket"))
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(count("*").alias("members"))
        .filter(col("members") > 1)
    )
    members = materialize(
        salted_join(members, bucket_sizes, ["bucket"], "members"), "buckets"
    )
    oversized = members.filter(col("members") > crowded)
    split_buckets = oversized.join(
        _prefix_filter_views(views, oversized, min_similarity, min_sessions), "product"
    )
    small_buckets = members.filter(col("members") <= crowded).select(
        "bucket", "product"
    )
    return small_buckets.union(
        split_buckets.select(xxhash64("bucket", "session_id"), "product")
    )


def _prefix_filter_views(
    views: DataFrame, products: DataFrame, min_similarity: float, min_sessions: int
) -> DataFrame:
    """Return the views of ``products``, dropping each one's largest sessions while they number below the minimum overlap."""
    session_sizes = views.groupBy("session_id").agg(count("*").alias("width"))
    product_views = salted_join(
        views.join(products, "product", "left_semi"),
        session_sizes,
        ["session_id"],
        "width",
    )
    product_window = Window.partitionBy("product")
    session_count = F.sum("count").over(product_window)
    min_overlap = min_similarity * greatest(
        session_count, (session_count + min_sessions) / (1 + min_similarity)
    )
    in_prefix = (
        F.sum("count").over(product_window.orderBy(desc("width"))) >= min_overlap - 1e-9
    )
    size_counts = (
        product_views.groupBy("product", "width")
        .count()
        .withColumn("enough", in_prefix)
    )
    limits = (
        size_counts.filter("enough")
        .groupBy("product")
        .agg(F.max("width").alias("limit"), F.sum("count").alias("kept"))
    )
    prefix_views = salted_join(product_views, limits, ["product"], "kept").filter(
        col("width") <= col("limit")
    )
    return prefix_views.select("product", "session_id")


def _find_candidate_pairs(
    bucketed: DataFrame, signatures: DataFrame, min_similarity: float
) -> DataFrame:
    """Return same-bucket pairs that pass the size filter and whose MinHash estimate is at most 3 sigma below the threshold."""
    collisions = bucketed.toDF("bucket", "product_a").join(
        bucketed.toDF("bucket", "product_b"), "bucket"
    )
    pairs = (
        collisions.filter(col("product_a") < col("product_b")).drop("bucket").distinct()
    )
    for side in "ab":
        pairs = pairs.join(
            signatures.toDF(*(f"{name}_{side}" for name in signatures.columns)),
            f"product_{side}",
        )
    expected_matches = NUM_HASHES * min_similarity
    hash_matches = size(array_intersect("signature_a", "signature_b"))
    return pairs.filter(
        (
            least("sessions_a", "sessions_b")
            >= min_similarity * greatest("sessions_a", "sessions_b")
        )
        & (
            hash_matches
            >= expected_matches - 3 * (expected_matches * (1 - min_similarity)) ** 0.5
        )
    )


def _count_shared_sessions(pairs: DataFrame, views: DataFrame) -> DataFrame:
    """Compute exact overlap and Jaccard similarity by looking up the less viewed product's sessions in the other's."""
    a, b = col("product_a"), col("product_b")
    a_has_fewer_sessions = col("sessions_a") <= col("sessions_b")
    probes = pairs.select(
        a,
        b,
        (col("sessions_a") + col("sessions_b")).alias("sessions"),
        when(a_has_fewer_sessions, a).otherwise(b).alias("product"),
        when(a_has_fewer_sessions, b).otherwise(a).alias("other"),
    )
    shared = probes.join(views, "product").join(
        views.toDF("other", "session_id"), ["other", "session_id"], "left_semi"
    )
    overlap_counts = shared.groupBy(a, b, "sessions").agg(
        count("*").alias("shared_sessions")
    )
    similarity = col("shared_sessions") / (col("sessions") - col("shared_sessions"))
    return overlap_counts.select(
        a, b, "shared_sessions", similarity.alias("similarity")
    )
