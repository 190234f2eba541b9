"""Tests that record packing is lossless and that a passage shared by all documents does not become a hot key."""

import numpy as np

from shoptrail.llm.arrays import mix64, slice_by_size
from shoptrail.llm.parcels import unpack_records
from shoptrail.llm.window_doubling import FIRST, LATER, WINDOW_DTYPE, PartitionConfig


def make_skewed_windows(count: int) -> np.ndarray:
    windows = np.zeros(count, WINDOW_DTYPE)
    windows["doc"] = np.arange(count)
    windows["name"] = mix64(np.where(windows["doc"] % 3 == 0, 0, windows["doc"]) + 1)
    return windows


def test_hot_key_is_distributed_evenly():
    packed = (
        PartitionConfig(windows_per_bucket=1000)
        .by_name(30_000)
        .send(make_skewed_windows(30_000))
    )
    assert max(packed["n_records"].to_pylist()) < 1200
    unpacked = np.sort(unpack_records(packed, WINDOW_DTYPE), order="doc")
    assert unpacked["doc"].tolist() == list(range(30_000))
    assert unpacked["role"][::3].tolist() == [FIRST] + [LATER] * 9_999


def test_packing_empty_input_returns_no_rows():
    assert PartitionConfig().by_name(0).send(np.zeros(0, WINDOW_DTYPE)).num_rows == 0


def test_slices_cover_each_row_once_and_respect_size_limit():
    sizes = np.array([0, 5, 500, 0, 7, 7, 7, 7, 7, 7, 1, 0])
    slices = list(slice_by_size(sizes, 20))
    assert np.concatenate(
        [np.arange(len(sizes))[chunk] for chunk in slices]
    ).tolist() == list(range(len(sizes)))
    assert all(sizes[chunk][1:].sum() <= 20 for chunk in slices)
    assert not list(slice_by_size(sizes[:0], 20))
