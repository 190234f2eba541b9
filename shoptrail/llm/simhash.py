"""SimHash near-duplicate detection using a grid range join on segment popcounts.

Each fingerprint is embedded as the popcounts of its 32 two-bit segments. The Manhattan distance between two
embeddings is a lower bound on the fingerprints' Hamming distance, so a range join on the embeddings has no false
negatives. Candidate pairs are then verified using the exact Hamming distance.

A single grid over all 32 dimensions would have too many neighbouring cells to probe. Instead, the join uses
several grids, each over at least half of the dimensions. Points within distance r share a cell in at least one
grid: they differ in at most r dimensions, and every set of r dimensions is excluded by some grid (the covering
family of Pagh, "Locality-sensitive hashing without false negatives", SODA 2016).
"""

from collections.abc import Iterator
from itertools import islice, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from shoptrail.llm.corpus import (
    DOCUMENT_KEY,
    wrap_input_row,
    document_key,
    short_lived_shuffles,
    text_bytes,
)
from shoptrail.llm.groups import UnionFind, resolve_group_representatives
from shoptrail.operators.skew import salted_join
from shoptrail.workspace import Scratch, materialize

SEED = 42
SEGMENTS = 32
SEGMENT_LOW_BITS_MASK = 0x5555555555555555
SHINGLE_BATCH_SIZE = 1 << 16
POINTS_PER_BLOCK = 1024
MAX_GRIDS = 1000
# Approximate cost of shuffling one row, measured in comparisons within a cell.
COMPARISONS_PER_ROW = 100


def cluster_by_simhash(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster near-duplicates and return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest id in the connected component, or null if all of its ids are null. See `fingerprint` for short, empty
    and null texts. Rows with null or duplicate ids are clustered normally. Other input columns are ignored, and
    empty input produces empty output.
    """
    fingerprints = documents.select(
        "doc_id",
        col("doc_id").alias("leader"),
        fingerprint(shingle_words).alias("node"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    representatives = _cluster_fingerprints(fingerprints, max_distance)
    max_copies = representatives.agg(F.max("copies")).first()[0] or 0
    clustered_df = salted_join(
        fingerprints.drop("leader"), representatives, ["node"], "copies", max_copies
    )
    return clustered_df.select(
        "doc_id", col("node").alias("fingerprint"), col("leader").alias("component_id")
    )


def remove_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return exactly one unchanged row per `cluster_by_simhash` cluster, keeping the smallest id.

    Null ids sort last, and ties are broken by row content. Texts with no words form a single cluster.
    """
    fingerprints = documents.select(
        struct(*document_key()).alias("leader"),
        fingerprint(shingle_words).alias("node"),
    )
    representatives = materialize(
        _cluster_fingerprints(fingerprints, max_distance).select("leader.*").distinct(),
        "leaders",
    )
    row_number = F.row_number().over(
        Window.partitionBy(DOCUMENT_KEY).orderBy(xxhash64(col("row").cast("string")))
    )
    deduplicated_df = (
        wrap_input_row(documents, *document_key())
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return deduplicated_df.join(representatives, DOCUMENT_KEY).select("row.*")


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute the SimHash of ``text``, setting each bit that is set in more than half of its XXH64 shingle hashes.

    ASCII letters are lower-cased, and each shingle is ``shingle_words`` words joined by spaces. Duplicate shingles
    are counted, and a shorter text forms a single shingle. Null text and text with no words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    return arrow_udf(compute_fingerprints, "long")(text_bytes())


def build_fingerprint_edges(
    nodes: DataFrame,
    max_distance: int,
    scratch: Scratch,
    block_size: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Build (``node``, ``partner``) edges connecting all distinct ``node`` fingerprints within ``max_distance``.

    To handle skew, oversized cells are split into blocks and each pair of blocks is processed as a separate tile,
    so no task has to hold an entire oversized cell. Each tile emits at most one edge per point.
    """
    node = col("node")
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    low_bits, high_bits = (
        bits.bitwiseAND(SEGMENT_LOW_BITS_MASK)
        for bits in (node, shiftrightunsigned(node, 1))
    )
    # Encode each popcount in unary (00, 01, 11) so the Manhattan distance equals the number of differing bits.
    segment_counts = low_bits.bitwiseOR(high_bits).bitwiseOR(
        shiftleft(low_bits.bitwiseAND(high_bits), 1)
    )
    masks = lit(cheapest_grids(max_distance, nodes.count()))
    grids = (
        nodes.select("node")
        .repartition(n_partitions, "node")
        .withColumn("grid", explode(masks))
    )
    cells = grids.select(
        "node", xxhash64("grid", segment_counts.bitwiseAND(col("grid"))).alias("cell")
    )
    skewed_cells = (
        cells.groupBy("cell")
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    n_blocks = coalesce("blocks", lit(1))
    block_pairs = cells.join(scratch.table(skewed_cells), "cell", "left").select(
        "*",
        pmod(xxhash64(node), n_blocks).alias("own"),
        explode(sequence(lit(0), n_blocks - 1)).alias("other"),
    )
    tile_id = xxhash64("cell", least("own", "other"), greatest("own", "other"))
    tiles = (
        block_pairs.select(tile_id.alias("tile"), "node")
        .repartition("tile")
        .withColumn("counts", segment_counts)
    )

    def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _range_join(points, max_distance) for points in _rebatch_by_tile(batches)
        )

    return tiles.sortWithinPartitions("tile", bit_count(node)).mapInArrow(
        join_tiles, "node long, partner long"
    )


def cheapest_grids(max_distance: int, n_points: int) -> np.ndarray:
    """Return the `build_grid_masks` family with the lowest estimated shuffle and comparison cost.

    Every family finds the same matches, so the choice only affects performance.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be from 0 to 7")
    families = [
        build_grid_masks(max_distance, prime)
        for prime in (2, 3, 5)
        if prime**max_distance <= MAX_GRIDS
    ]
    return min(
        families,
        key=lambda masks: len(masks) * COMPARISONS_PER_ROW
        + n_points / 2 * _expected_collisions(masks),
    )


def build_grid_masks(max_distance: int, prime: int) -> np.ndarray:
    """Build one bitmask per grid, selecting the embedding segments that the grid uses.

    Segments and grids are labelled with direction vectors in ``max_distance + 1`` dimensions modulo ``prime``, and
    each grid excludes the segments orthogonal to it. Any ``max_distance`` directions are orthogonal to some grid.
    A larger prime produces more grids with finer cells.
    """
    vectors = product(range(prime), repeat=max_distance + 1)
    directions = np.array(
        [vector for vector in vectors if next(filter(None, vector), 0) == 1]
    )
    segment_masks = np.uint64(0b11) << np.arange(0, 2 * SEGMENTS, 2, dtype=np.uint64)
    rng = np.random.default_rng(0)
    labellings = (
        directions[np.resize(rng.permutation(len(directions)), SEGMENTS)]
        for _ in range(100)
    )
    families = (
        (directions @ labels.T % prime != 0) @ segment_masks for labels in labellings
    )
    return min(families, key=_expected_collisions).view(np.int64)


def _expected_collisions(masks: np.ndarray) -> float:
    """Return the expected number of cells shared by two random fingerprints.

    Their popcounts match in each segment with probability 3/8.
    """
    return np.sum((3 / 8) ** (np.bitwise_count(masks.view(np.uint64)) / 2))


def _cluster_fingerprints(signed: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint (``node``), its row count (``copies``) and its cluster's minimum ``leader``."""
    spark = signed.sparkSession
    with short_lived_shuffles(spark), Scratch(spark, "simhash") as scratch:
        nodes = scratch.table(
            signed.groupBy("node").agg(
                F.min("leader").alias("leader"), count("*").alias("copies")
            )
        )
        return materialize(
            resolve_group_representatives(
                nodes, build_fingerprint_edges(nodes, max_distance, scratch), scratch
            ),
            "groups",
        )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(hash_batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile crosses a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        points = pa.concat_batches([*pending, batch])
        tile_ids = points["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        pending = [points[last_tile_start:]]
        yield points[:last_tile_start]
    yield from pending


def _range_join(points: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Find edges within each tile by sweeping its points in order of total popcount.

    The sweep can stop early because the difference in popcounts is a lower bound on the Manhattan distance.
    """
    tile_ids = points["tile"].to_numpy()
    nodes = points["node"].to_numpy()
    bits = nodes.view(np.uint64)
    segment_counts = points["counts"].to_numpy().view(np.uint64)
    popcounts = np.bitwise_count(bits)
    union_find = UnionFind(len(nodes))
    left = right = np.arange(len(nodes))
    while len(left):
        next_right = np.minimum(right + 1, len(nodes) - 1)
        in_range = (tile_ids[next_right] == tile_ids[left]) & (
            popcounts[next_right] <= popcounts[left] + max_distance
        )
        can_advance = in_range & (next_right > right)
        left = left[can_advance]
        right = next_right[can_advance]
        candidates = np.flatnonzero(
            np.bitwise_count(segment_counts[left] ^ segment_counts[right])
            <= max_distance
        )
        verified = candidates[
            np.bitwise_count(bits[left[candidates]] ^ bits[right[candidates]])
            <= max_distance
        ]
        union_find.link(left[verified], right[verified])
    non_roots = np.flatnonzero(nodes != nodes[union_find.roots])
    return pa.record_batch(
        {"node": nodes[non_roots], "partner": nodes[union_find.roots[non_roots]]}
    )
