"""A wavelet matrix, which stores a sequence of ids as bit planes that can be queried without decoding.

See Claude, Navarro and Ordóñez, "The wavelet matrix" (Information Systems, 2015). Each plane holds one bit of
every id's code, most significant first. Between planes, the ids are stably partitioned with zeros before ones.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shoptrail.llm.arrays import lengths_to_offsets

BLOCK_WORDS = 4
BLOCK_BITS = 64 * BLOCK_WORDS


class BitPlane:
    """A packed bit vector supporting rank and select. Cumulative per-block popcounts are computed lazily."""

    def __init__(self, packed: bytes, length: int):
        self.packed, self.length = packed, length

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        blocks, bit_offsets = np.divmod(positions, BLOCK_BITS)
        mask_widths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        masks = np.where(
            mask_widths == 64,
            ~np.uint64(0),
            (np.uint64(1) << mask_widths % 64) - np.uint64(1),
        )
        n_ones = self._ones_before[blocks] + np.bitwise_count(
            self._blocks[blocks] & masks
        ).sum(axis=1, dtype=np.int64)
        return np.where(bit, n_ones, positions - n_ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * BLOCK_BITS - self._ones_before
        )
        positions = (np.searchsorted(block_ranks, ranks, side="right") - 1) * BLOCK_BITS
        step = BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def below(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions with ``bit`` in this plane to their positions in the next plane."""
        return self.rank(bit, positions) + bit * self.n_zeros

    @property
    def n_zeros(self) -> int:
        return self.length - int(self._ones_before[-1])

    @cached_property
    def _blocks(self) -> np.ndarray:
        padded = self.packed.ljust(
            (self.length // BLOCK_BITS + 1) * BLOCK_BITS // 8, b"\0"
        )
        return np.frombuffer(padded, "<u8").reshape(-1, BLOCK_WORDS)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._blocks).sum(axis=1))


@dataclass(frozen=True)
class WaveletMatrix:
    """Encodes each id as its index in ``alphabet``. Frequent ids come first, so high-order planes compress well."""

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code.take(ids), []
        for shift in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            bits = (codes & (1 << shift)) != 0
            planes.append(
                BitPlane(np.packbits(bits, bitorder="little").tobytes(), len(ids))
            )
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet.astype("<u4"), planes)

    def decode(self) -> np.ndarray:
        """Decode all ids by reversing each stable partition, starting from the least significant plane."""
        codes = np.zeros(self.planes[0].length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            lower_codes = codes
            codes = np.empty_like(codes)
            n_zeros = len(bits) - np.count_nonzero(bits)
            codes[np.flatnonzero(~bits)] = lower_codes[:n_zeros]
            codes[np.flatnonzero(bits)] = lower_codes[n_zeros:] | (1 << shift)
        return self.alphabet.take(codes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = 2 * codes + bits
            positions = plane.below(bits, positions)
        return self.alphabet[codes]

    def count(self, token_id: int, start: int, end: int) -> int:
        """Count the occurrences of ``token_id`` in ``[start, end)``."""
        return len(self._lowest_range(token_id, start, end))

    def occurrences(self, token_id: int, start: int, end: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ``[start, end)``, in ascending order."""
        leaf_range = self._lowest_range(token_id, start, end)
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for plane, bit in reversed(self._path(token_id)):
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def _path(self, token_id: int) -> list[tuple[BitPlane, int]]:
        """Return the ``(plane, bit)`` pairs for an id's code, or an empty list if the id does not occur."""
        codes = np.flatnonzero(self.alphabet == token_id).tolist()
        max_depth = len(self.planes) - 1
        return [
            (plane, code >> (max_depth - depth) & 1)
            for code in codes
            for depth, plane in enumerate(self.planes)
        ]

    def _lowest_range(self, token_id: int, start: int, end: int) -> range:
        """Map an id's occurrences in ``[start, end)`` to their contiguous range after the last plane."""
        path = self._path(token_id)
        bounds = np.array([start, max(start, end)])
        for plane, bit in path:
            bounds = plane.below(bit, bounds)
        return range(*bounds) if path else range(0)
