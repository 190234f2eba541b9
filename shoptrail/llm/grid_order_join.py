"""Near-duplicate embedding detection using an epsilon grid order join (Böhm et al., SIGMOD 2001).

Unit vectors with a cosine similarity of at least c lie within epsilon = sqrt(2 - 2c) of each other, and so do
their projections onto the leading principal axes. Vectors are sorted by their cell in an epsilon-wide grid over
those axes. Intervals of the sorted sequence are then joined recursively, pruning pairs whose bounding boxes are
more than epsilon apart. Spark joins handle the recursion down to block pairs; the rest runs locally in each task.

The result is exact. Pruning efficiency depends on how much variance the leading axes explain; vectors spread
evenly over many dimensions require nearly all pairwise comparisons within their label.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from shoptrail.llm.arrays import to_list_array, lengths_to_offsets, mark_run_starts
from shoptrail.llm.corpus import short_lived_shuffles
from shoptrail.llm.groups import UnionFind, resolve_group_representatives
from shoptrail.operators.skew import salted_join
from shoptrail.workspace import Scratch, materialize

# Maximum number of leading vector components used to fit the axes. The join is exact for any orthonormal axes.
MAX_FITTED_COMPONENTS = 1024
VALUES_PER_BLOCK = 1 << 17
BITS_PER_LEVEL = 4
PAIRS_PER_BLOCK_COPY = 16
LEAF_ROWS = 256
ROUNDING_MARGIN = 1e-6

_POINT_SCHEMA = (
    "space long, node long, copies long, place array<double>, unit array<double>"
)
_BLOCK_CONTENT_TYPE = (
    "struct<nodes: binary, copies: binary, places: binary, units: binary>"
)
_BLOCK_SCHEMA = f"space long, part int, serial long, low array<double>, high array<double>, content {_BLOCK_CONTENT_TYPE}"


@dataclass(frozen=True)
class Block:
    """A contiguous block of vectors in grid order."""

    nodes: np.ndarray
    copies: np.ndarray
    places: np.ndarray
    units: np.ndarray

    @classmethod
    def read(cls, content: pa.StructScalar) -> "Block":
        nodes, copies = (
            np.frombuffer(content[name].as_py(), np.int64)
            for name in ("nodes", "copies")
        )
        projections, unit_vectors = (
            np.frombuffer(content[name].as_py()).reshape(len(nodes), -1)
            for name in ("places", "units")
        )
        return cls(nodes, copies, projections, unit_vectors)


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    n_axes: int = 8,
    block_values: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Cluster vectors with the same ``label`` whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows it matches directly),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether the two ids are equal).

    A row matches nothing if its label is null, or its ``embedding`` is null, empty, all zeros or contains a null
    or non-finite value. Vectors of different dimensions never match. Rows with a null or duplicate id are
    processed normally; a component with only null ids has a null ``component_id`` and is kept. Other input
    columns are ignored, and empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    rows = embeddings.select(
        "vec_id", "label", "embedding", _is_valid_embedding().alias("comparable")
    )
    digest = struct(
        *(
            xxhash64(lit(seed), "label", "embedding").alias(seed)
            for seed in ("high", "low")
        )
    )
    valid_rows = rows.filter("comparable").withColumn("digest", digest)
    groups = _cluster_distinct_vectors(valid_rows, min_cosine, n_axes, block_values)
    max_copies = groups.agg(F.max("copies")).first()[0] or 0
    clustered = salted_join(
        valid_rows.select("vec_id", "digest"), groups, ["digest"], "copies", max_copies
    )
    invalid_rows = rows.filter("NOT comparable").select(
        "vec_id", lit(0).cast("long"), "vec_id"
    )
    result = clustered.select(
        "vec_id", "n_links", col("leader").alias("component_id")
    ).union(invalid_rows)
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def find_candidate_block_pairs(
    blocks: DataFrame, n_axes: int, epsilon: float
) -> DataFrame:
    """Return block pairs (``left`` <= ``right``) per ``space`` whose bounding boxes are within ``epsilon``.

    A bounding box spans ``low`` to ``high``. An interval groups blocks whose ``block`` ids share a bit prefix.
    The search runs top-down and only compares the children of intervals that are within ``epsilon``.
    """
    n_levels = -(
        -(blocks.agg(F.max("block")).first()[0] or 0).bit_length() // BITS_PER_LEVEL
    )
    root_interval = lit(0).cast("long")
    pairs = blocks.select(
        "space", root_interval.alias("left"), root_interval.alias("right")
    ).distinct()
    axes = range(n_axes)
    bounding_box = struct(
        array(*(F.min(col("low")[axis]) for axis in axes)).alias("low"),
        array(*(F.max(col("high")[axis]) for axis in axes)).alias("high"),
    )
    left = col("left_box")
    right = col("right_box")
    gaps = [
        greatest(
            left.low[axis] - right.high[axis],
            right.low[axis] - left.high[axis],
            lit(0.0),
        )
        for axis in axes
    ]
    for level in reversed(range(n_levels)):
        interval = shiftright("block", level * BITS_PER_LEVEL).alias("interval")
        intervals = blocks.groupBy("space", interval).agg(bounding_box.alias("box"))
        for side in ("left", "right"):
            parent = shiftright("interval", BITS_PER_LEVEL).alias(side)
            children = intervals.select(
                "space", parent, "interval", col("box").alias(f"{side}_box")
            )
            pairs = (
                pairs.join(children, ["space", side])
                .drop(side)
                .withColumnRenamed("interval", side)
            )
        is_candidate = (col("left") <= col("right")) & (
            sum(gap * gap for gap in gaps) <= epsilon**2
        )
        pairs = pairs.filter(is_candidate).select("space", "left", "right")
    return pairs


def _is_valid_embedding() -> Column:
    all_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return coalesce(
        col("label").isNotNull() & all_finite & exists("embedding", lambda x: x != 0),
        lit(False),
    )


def _cluster_distinct_vectors(
    vectors: DataFrame, min_cosine: float, n_axes: int, block_values: int
) -> DataFrame:
    """Return ``copies``, ``n_links`` and the group ``leader`` per ``digest``, deduplicating before the join."""
    spark = vectors.sparkSession
    epsilon = math.sqrt(2 - 2 * min_cosine) + ROUNDING_MARGIN
    deduplicated = vectors.groupBy("digest", "label", "embedding").agg(
        F.min("vec_id").alias("leader"), count("*").alias("copies")
    )
    id_columns = {
        "node": monotonically_increasing_id(),
        "space": xxhash64("label", size("embedding")),
    }
    with short_lived_shuffles(spark), Scratch(spark, "vectors") as scratch:
        nodes = scratch.table(deduplicated.withColumns(id_columns))
        points = _project_vectors(nodes, _fit_principal_axes(nodes, n_axes))
        blocks = _assign_block_ids(
            scratch.table(_build_grid_ordered_blocks(points, epsilon, block_values))
        )
        pairs = scratch.table(find_candidate_block_pairs(blocks, n_axes, epsilon))
        matches = scratch.table(_join_blocks(pairs, blocks, min_cosine, epsilon))
        neighbor_counts = matches.groupBy("node").agg(F.sum("n_links").alias("others"))
        groups = resolve_group_representatives(
            nodes.select("node", "digest", "copies", "leader"), matches, scratch
        )
        n_links = coalesce("others", lit(0)) + col("copies") - 1
        return materialize(
            groups.join(neighbor_counts, "node", "left").withColumn("n_links", n_links),
            "groups",
        )


def _normalize_vectors(
    vectors: pa.ListArray, n_dims: int
) -> tuple[pa.ListArray, np.ndarray]:
    """Return the L2-normalized vectors and a zero-padded matrix of their first ``n_dims`` components."""
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = lengths_to_offsets(sizes)
    # Scale by the largest absolute component first to avoid overflow when squaring.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), sizes)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, offsets[:-1])), sizes)
    columns = np.arange(n_dims)
    leading_components = values.take(offsets[:-1, None] + columns, mode="clip") * (
        columns < sizes[:, None]
    )
    return to_list_array(values, offsets), leading_components


def _fit_principal_axes(nodes: DataFrame, n_axes: int) -> np.ndarray:
    """Return the top PCA axes of the unit vectors as columns. Each task emits one matrix of partial sums."""
    n_dims = max(
        n_axes,
        min(nodes.agg(F.max(size("embedding"))).first()[0] or 0, MAX_FITTED_COMPONENTS),
    )

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            augmented = np.c_[
                _normalize_vectors(batch["embedding"], n_dims)[1], np.ones(len(batch))
            ]
            sums += augmented.T @ augmented
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"entry": nonzero_indices, "value": sums.flat[nonzero_indices]}
        )

    partial_sums = nodes.select("embedding").mapInArrow(
        sum_outer_products, "entry long, value double"
    )
    totals = partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    moments = np.zeros((n_dims + 1, n_dims + 1))
    moments.flat[totals["entry"].to_numpy()] = totals["value"].to_numpy()
    scatter = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) / max(
        moments[-1, -1], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :n_axes].copy()


def _project_vectors(nodes: DataFrame, axes: np.ndarray) -> DataFrame:
    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors, leading_components = _normalize_vectors(
                batch["embedding"], len(axes)
            )
            projections = to_list_array(
                (leading_components @ axes).ravel(),
                np.arange(len(batch) + 1) * axes.shape[1],
            )
            yield batch.drop_columns("embedding").append_column(
                "place", projections
            ).append_column("unit", unit_vectors)

    return nodes.select("space", "node", "copies", "embedding").mapInArrow(
        project_batches, _POINT_SCHEMA
    )


def _build_grid_ordered_blocks(
    points: DataFrame, epsilon: float, block_values: int
) -> DataFrame:
    """Sort points by grid cell and split them into blocks. Secondary sort keys spread dense cells across tasks."""

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_index = 0
        for batch in batches:
            bounds = [
                *np.flatnonzero(mark_run_starts(batch["space"].to_numpy())),
                len(batch),
            ]
            for start, end in zip(bounds, bounds[1:]):
                rows_per_block = max(1, block_values // len(batch["unit"][start]))
                for offset in range(start, end, rows_per_block):
                    yield _build_block_row(
                        batch[offset : min(offset + rows_per_block, end)], block_index
                    )
                    block_index += 1

    sort_keys = "space", "cell", "place", "node"
    with_cells = points.withColumn(
        "cell", transform("place", lambda value: floor(value / epsilon))
    )
    sorted_points = (
        with_cells.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("cell")
    )
    return sorted_points.withColumn("part", spark_partition_id()).mapInArrow(
        split_into_blocks, _BLOCK_SCHEMA
    )


def _build_block_row(points: pa.RecordBatch, block_index: int) -> pa.RecordBatch:
    projections, unit_vectors = (
        points[name].flatten().to_numpy().reshape(len(points), -1)
        for name in ("place", "unit")
    )
    block = Block(
        points["node"].to_numpy(),
        points["copies"].to_numpy(),
        projections,
        unit_vectors,
    )
    content = pa.record_batch(
        {name: [values.tobytes()] for name, values in vars(block).items()}
    )
    return pa.record_batch(
        {
            "space": points["space"][:1],
            "part": points["part"][:1],
            "serial": [block_index],
            "low": [projections.min(axis=0)],
            "high": [projections.max(axis=0)],
            "content": content.to_struct_array(),
        }
    )


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Add a ``block`` id that increases monotonically in grid order."""
    max_blocks_per_partition = (blocks.agg(F.max("serial")).first()[0] or 0) + 1
    return blocks.withColumn(
        "block", col("part").cast("long") * max_blocks_per_partition + col("serial")
    )


def _join_blocks(
    pairs: DataFrame, blocks: DataFrame, min_cosine: float, epsilon: float
) -> DataFrame:
    """Return each matched ``node`` per block pair, with its ``n_links`` in that pair and a connected ``partner``."""
    joined = pairs
    for side, other_side in (("left", "right"), ("right", "left")):
        # Salt the join key to avoid skew: replicate each block once per small group of blocks it is paired with.
        salt = floor(col(other_side) / PAIRS_PER_BLOCK_COPY)
        contents = blocks.select(
            col("block").alias(side), col("content").alias(f"{side}_content")
        )
        replicas = (
            pairs.select(side, salt.alias("copy")).distinct().join(contents, side)
        )
        joined = joined.withColumn("copy", salt).join(
            replicas.hint("merge"), [side, "copy"]
        )

    def match_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same_block, left_content, right_content in zip(*batch.columns):
                left = Block.read(left_content)
                yield _match_block_pair(
                    left,
                    left if same_block.as_py() else Block.read(right_content),
                    min_cosine,
                    epsilon,
                )

    pair_contents = joined.select(
        (col("left") == col("right")).alias("same"), "left_content", "right_content"
    )
    return pair_contents.mapInArrow(
        match_pairs, "node long, n_links long, partner long"
    )


def _match_block_pair(
    left: Block, right: Block, min_cosine: float, epsilon: float
) -> pa.RecordBatch:
    nodes = left.nodes if left is right else np.r_[left.nodes, right.nodes]
    right_offset = len(nodes) - len(right.nodes)
    n_links = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(len(nodes))
    for rows, columns in _iter_candidate_slices(
        left, slice(0, len(left.nodes)), right, slice(0, len(right.nodes)), epsilon
    ):
        is_match = left.units[rows] @ right.units[columns].T >= min_cosine
        left_indices, right_indices = np.nonzero(
            np.triu(is_match, 1) if left is right and rows == columns else is_match
        )
        left_indices = left_indices + rows.start
        right_indices = right_indices + columns.start
        np.add.at(n_links, left_indices, right.copies[right_indices])
        np.add.at(n_links, right_indices + right_offset, left.copies[left_indices])
        union_find.link(left_indices, right_indices + right_offset)
    matched = np.flatnonzero(n_links)
    return pa.record_batch(
        {
            "node": nodes[matched],
            "n_links": n_links[matched],
            "partner": nodes[union_find.roots[matched]],
        }
    )


def _iter_candidate_slices(
    left: Block, rows: slice, right: Block, columns: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect two slices to leaf size, pruning pairs whose bounding boxes are over ``epsilon`` apart."""
    left_points = left.places[rows]
    right_points = right.places[columns]
    gaps = np.maximum(
        left_points.min(axis=0) - right_points.max(axis=0),
        right_points.min(axis=0) - left_points.max(axis=0),
    )
    if np.linalg.norm(np.maximum(gaps, 0)) > epsilon:
        return
    if max(len(left_points), len(right_points)) <= LEAF_ROWS:
        yield rows, columns
        return
    for row_half in _bisect_slice(rows):
        for column_half in _bisect_slice(columns):
            if left is not right or row_half.start <= column_half.start:
                yield from _iter_candidate_slices(
                    left, row_half, right, column_half, epsilon
                )


def _bisect_slice(span: slice) -> list[slice]:
    mid = (span.start + span.stop) // 2
    return (
        [span]
        if span.stop - span.start <= LEAF_ROWS
        else [slice(span.start, mid), slice(mid, span.stop)]
    )
