"""A wavelet tree with vectorised queries."""

import numpy as np

from factorsieve.llm.arrays import lengths_to_offsets


class BitVector:
    """A bit vector with constant-time rank. Each cell packs 32 bits (low half) and the count of preceding ones (high half)."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros((len(bits) // 32 + 1) * 4, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        blocks = packed.view("<u4")
        cumulative_ones = lengths_to_offsets(np.bitwise_count(blocks))
        self._cells = cumulative_ones[:-1] << 32 | blocks
        self.zeros = len(bits) - int(cumulative_ones[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._cells.take(positions >> 5) >> (positions & 31) & 1).astype(bool)

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        cells = self._cells.take(positions >> 5)
        lower_bits = cells.astype(np.uint32) << (
            32 - (positions.astype(np.uint32) & 31)
        )
        cells >>= 32
        cells += np.bitwise_count(lower_bits)
        return cells


class WaveletTree:
    """A sequence of integers below ``alphabet_size``, stored as one bit vector per bit position.

    The nodes of each level are stored contiguously, left children first (the wavelet matrix
    layout), so descending one level takes a single rank query and no pointers.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        symbols = symbols.astype(np.min_scalar_type(alphabet_size))
        self._levels: list[tuple[int, BitVector]] = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            is_right = symbols & (1 << shift) != 0
            self._levels.append((1 << shift, BitVector(is_right)))
            symbols = np.concatenate(
                (symbols.compress(~is_right), symbols.compress(is_right))
            )
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. ``positions`` may have several rows."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in self._levels:
            is_right = level[positions]
            symbols += is_right * bit
            positions = _child_positions(
                level, positions, level.ones_before(positions), is_right
            )
        return symbols, positions - self._leaf_starts[symbols]

    def smallest(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum symbol in each range, given a row of starts and a row of ends. Ranges must be non-empty."""
        symbols = np.zeros(ranges.shape[1], np.int64)
        for bit, level in self._levels:
            ones = level.ones_before(ranges)
            is_right = ones[1] - ones[0] == ranges[1] - ranges[0]
            symbols += is_right * bit
            ranges = _child_positions(level, ranges, ones, is_right)
        return symbols

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, level in self._levels:
            positions = _child_positions(
                level, positions, level.ones_before(positions), symbols & bit != 0
            )
        return positions


def _child_positions(
    level: BitVector, positions: np.ndarray, ones: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Map positions to the left or right child. Overwrites ``ones`` in place."""
    zeros = positions - ones
    ones += level.zeros
    ones -= zeros
    ones *= is_right
    return np.add(ones, zeros, out=ones)
