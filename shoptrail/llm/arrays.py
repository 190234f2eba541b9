"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The constants of the SplitMix64 generator: its increment and the two multipliers of its finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous row slices of similar total size, each within ``limit`` excluding its first row."""
    ends = np.cumsum(sizes, dtype=np.int64)
    if len(ends):
        n_slices = max(1, -(-int(ends[-1]) // limit))
        split_points = np.searchsorted(
            ends, ends[-1] * np.arange(1, n_slices) // n_slices, side="right"
        )
        bounds = np.unique(np.r_[0, split_points, len(ends)]).tolist()
        yield from map(slice, bounds, bounds[1:])


def slice_by_text_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``max_bytes`` of ``text``. Individual texts are never split."""
    for batch in batches:
        for rows in slice_by_text_bytes(batch["text"], max_bytes):
            yield batch[rows]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. The inverse of `to_bytes_and_offsets`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of the given integer columns."""
    combined = columns[0].astype(np.uint64)
    for column in columns[1:]:
        combined *= GOLDEN_RATIO_64
        combined += column.astype(np.uint64, copy=False)
    return mix64(combined)


@dataclass(frozen=True)
class HashedWords:
    """A flat array of 64-bit word hashes for a batch of texts, with the offset of each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "HashedWords":
        per_text = [
            np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts.to_pylist()
        ]
        return cls(
            np.concatenate(per_text),
            lengths_to_offsets([len(hashes) for hashes in per_text]),
        )

    def window_hashes(self, length: int) -> np.ndarray:
        """Hash every sliding window of ``length`` words, including windows that cross text boundaries."""
        n_windows = max(len(self.hashes) - length + 1, 0)
        return hash_columns(
            *(self.hashes[shift : shift + n_windows] for shift in range(length))
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the offset into ``hashes`` of every ``length``-word window within one text."""
        counts = np.maximum(np.diff(self.offsets) - length + 1, 0)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        return (
            text_indices,
            np.arange(len(text_indices))
            + (self.offsets - lengths_to_offsets(counts))[text_indices],
        )
