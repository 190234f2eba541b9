"""Ordered window operations for skewed keys that are too large for one task.

A plain window would sort a hot key, such as a crawler's unbounded session, in a single partition. These
operators instead process bounded buckets, then combine the results using a row or two from each. Keys and
positions must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    unix_millis,
    when,
    zeroifnull,
)

from shoptrail.functions.times import HOUR, time_bucket_index


def with_lead_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lead_specs: Mapping[str, tuple[str, int]],
    piece: int | str = HOUR,
) -> DataFrame:
    """Add ``lead(column, offset)`` for each entry in ``lead_specs``, and flag each key's first row as ``is_first``.

    ``order_by`` must start with a timestamp and have no ties. Most leads are resolved within a bucket of ``piece``
    seconds. Only the first and last few rows of each bucket go through a window over the whole key.

    ``piece`` may instead name a bucket index column. Input already partitioned by it is not reshuffled.
    """
    max_offset = max(offset for _, offset in lead_specs.values())
    bucket_window = Window.partitionBy(*keys, "_piece").orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    bucket_index = (
        col(piece) if isinstance(piece, str) else time_bucket_index(order_by[0], piece)
    )
    flagged = df.withColumn("_piece", bucket_index).withColumns(
        {
            "_head": row_number().over(bucket_window) <= max_offset,
            "_tail": lead(order_by[0], max_offset).over(bucket_window).isNull(),
            **{
                name: lead(column, offset).over(bucket_window)
                for name, (column, offset) in lead_specs.items()
            },
        }
    )
    is_boundary = col("_head") | col("_tail")
    boundary_rows = flagged.filter(is_boundary).withColumns(
        {
            "is_first": row_number().over(key_window) == 1,
            **{
                name: when(
                    col("_tail"), lead(column, offset).over(key_window)
                ).otherwise(col(name))
                for name, (column, offset) in lead_specs.items()
            },
        }
    )
    interior_rows = flagged.filter(~is_boundary).withColumn("is_first", lit(False))
    return interior_rows.unionByName(boundary_rows).drop("_piece", "_head", "_tail")


def build_session_steps(
    actions: DataFrame, value_col: str, max_offset: int = 1, piece: int = HOUR
) -> DataFrame:
    """Build each session's steps with lead columns, ordered by time, then ``value_col``. See `build_weighted_steps`."""
    action_counts = actions.groupBy("session_id", "action_time", value_col).agg(
        count("*").alias("weight")
    )
    return build_weighted_steps(
        action_counts, ["session_id"], value_col, max_offset, piece
    )


def build_weighted_steps(
    action_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_offset: int = 1,
    piece: int | str = HOUR,
) -> DataFrame:
    """Add ``next_time``, ``next_1`` to ``next_<max_offset>`` and ``is_first`` to actions counted in ``weight``.

    ``action_counts`` has one row per key, ``action_time`` and ``value_col``. Among duplicate actions, only the
    first and the last ``max_offset`` need their own rows; the rest stay collapsed in one weighted row. This
    bounds the rows per bucket regardless of the number of duplicates.
    """
    num_copies = least("weight", lit(max_offset + 2)).cast("int")
    weight = when(col("_copy") == 2, col("weight") - num_copies + 1).otherwise(1)
    exploded = action_counts.withColumn(
        "_copy", explode(sequence(lit(1), num_copies))
    ).withColumn("weight", weight)
    lead_specs = {
        "next_time": ("action_time", 1),
        **{
            f"next_{offset}": (value_col, offset) for offset in range(1, max_offset + 1)
        },
    }
    return with_lead_columns(
        exploded, keys, ["action_time", value_col, "_copy"], lead_specs, piece
    ).drop("_copy")


def running_total(
    df: DataFrame, keys: Sequence[str], position: Column, value: Column, piece: int
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``value`` per key up to and including each ``position``.

    ``position`` must be an integer that is unique within a key, so each bucket sorts at most ``piece`` rows.
    """
    scanned = _prefix_scan(df, keys, position, value, piece, F.sum)
    return scanned.select(
        *df.columns,
        (zeroifnull("_before") + zeroifnull("_within")).alias("running_total"),
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], position: Column, value: Column, piece: int
) -> DataFrame:
    """Add ``carried``, the key's latest non-null ``value`` at or before each ``position``.

    This is an as-of self-join. Negate ``position`` to fill backward instead. If several values share a
    position, the greatest is used.
    """
    # Including the whole row makes both passes require the same columns, so they reuse the shuffle behind ``df``.
    value_struct = when(
        value.isNotNull(), struct(position, value.alias("_carried"), *df.columns)
    )
    scanned = _prefix_scan(df, keys, position, value_struct, piece, F.max)
    return scanned.select(
        *df.columns, coalesce("_within", "_before")["_carried"].alias("carried")
    )


def assign_run_numbers(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap_ms: int,
) -> DataFrame:
    """Add ``run_no``, starting at 1 per key and incrementing when the gap between intervals exceeds ``max_gap_ms``.

    Callers first aggregate events to one interval per time bucket no longer than the gap, since a run cannot
    split inside such a bucket. The window size then depends on the time range rather than the event volume.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    previous_max_end = F.max(unix_millis(end_col)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_flag = when(
        unix_millis(start_col) - previous_max_end <= max_gap_ms, 0
    ).otherwise(1)
    return intervals.withColumn("run_no", new_run_flag).withColumn(
        "run_no", F.sum("run_no").over(window)
    )


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    value: Column,
    piece: int,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add ``_within``, the running aggregate in a row's bucket, and ``_before``, the aggregate of earlier buckets."""
    bucket_keys = [*keys, "_piece"]
    bucketed = df.withColumns(
        {"_position": position, "_piece": floor(position / piece), "_value": value}
    )
    bucketed = bucketed.filter(
        reduce(and_, (col(name).isNotNull() for name in bucket_keys))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_aggs = bucketed.groupBy(bucket_keys).agg(agg_func("_value").alias("_value"))
    prefix_aggs = bucket_aggs.select(
        *bucket_keys, agg_func("_value").over(preceding_window).alias("_before")
    ).dropna(subset="_before")
    running_agg = agg_func("_value").over(
        Window.partitionBy(bucket_keys).orderBy("_position")
    )
    return bucketed.withColumn("_within", running_agg).join(
        prefix_aggs, bucket_keys, "left"
    )
