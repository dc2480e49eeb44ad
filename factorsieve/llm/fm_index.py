"""The FM-index of Ferragina and Manzini over the texts of one shard."""

import numpy as np

from factorsieve.llm.arrays import lengths_to_offsets, run_start_mask
from factorsieve.llm.wavelet import BitVector, WaveletTree

# Sentinel appended to every text. It never appears in a phrase, so matches cannot cross text boundaries.
TERMINATOR = 0


def append_terminators(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``TERMINATOR`` to each text and return the new sequence and offsets. Symbols must be positive."""
    return np.insert(
        symbols.astype(np.int64), offsets[1:], TERMINATOR
    ), offsets + np.arange(len(offsets))


def build_suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Build the suffix array of terminated texts by prefix doubling, re-sorting only the tied suffixes."""
    size = len(sequence)
    is_terminator = sequence == TERMINATOR
    symbols = np.where(
        is_terminator,
        np.cumsum(is_terminator),
        sequence + np.count_nonzero(is_terminator),
    )
    bits = int(symbols.max()).bit_length()
    prefix_length = min(62 // bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits
        keys[: size - offset] |= symbols[offset:]

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = starts = np.arange(size)
    while len(rows):
        order = np.argsort(keys)
        suffix_array[rows] = starts = starts[order]
        is_run_start = run_start_mask(keys[order])
        rank[starts] = np.maximum.accumulate(rows * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        rows, starts = rows[tied], starts[tied]
        keys = rank[starts] * size + rank[starts + prefix_length]
        prefix_length *= 2
    return suffix_array


class FMIndex:
    """The Burrows-Wheeler transform of terminated texts, stored in a wavelet tree.

    A phrase is represented by the range of sorted suffixes that begin with it. Ranges are passed as a
    ``(2, n)`` array of starts and ends. The index stores neither the texts nor the suffix array.
    """

    def __init__(
        self, sequence: np.ndarray, suffix_array: np.ndarray, alphabet_size: int
    ):
        self._size = len(sequence)
        self._preceding = WaveletTree(sequence[suffix_array - 1], alphabet_size)
        self._first_rows = lengths_to_offsets(
            np.bincount(sequence, minlength=alphabet_size)
        )

    def empty_phrases(self, count: int) -> np.ndarray:
        return np.repeat([[0], [self._size]], count, axis=1)

    def prepend(self, symbols: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Run one backward search step: prepend a symbol to each phrase and return the new ranges."""
        return self._first_rows[symbols] + self._preceding.rank(symbols, ranges)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the suffix range of each phrase ``symbols[start:end]``, which is empty if there is no match."""
        ranges = self.empty_phrases(len(starts))
        positions = ends.copy()
        active = np.flatnonzero(ends > starts)
        while len(active):
            positions[active] -= 1
            ranges[:, active] = new_ranges = self.prepend(
                symbols[positions[active]], ranges.take(active, axis=1)
            )
            active = active[
                (new_ranges[0] < new_ranges[1]) & (positions[active] > starts[active])
            ]
        return ranges

    def step_back(self, rows: np.ndarray) -> np.ndarray:
        """Apply the LF mapping: return the rows of the suffixes that start one symbol earlier in the same text."""
        symbols, ranks = self._preceding.symbol_and_rank(rows)
        return self._first_rows[symbols] + ranks


class LocatingIndex(FMIndex):
    """An FM-index with a suffix array sampled at every ``sample_every``-th position and at each text start."""

    def __init__(
        self, sequence: np.ndarray, alphabet_size: int, sample_every: int = 16
    ):
        suffix_array = build_suffix_array(sequence)
        super().__init__(sequence, suffix_array, alphabet_size)
        is_sample = np.roll(sequence == TERMINATOR, 1)
        is_sample[::sample_every] = True
        sampled_rows = is_sample[suffix_array]
        self._is_sampled = BitVector(sampled_rows)
        self._samples = suffix_array[sampled_rows]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF mapping to a sampled position."""
        positions = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        while len(active):
            is_sampled = self._is_sampled[rows]
            positions[active[is_sampled]] += self._samples[
                self._is_sampled.ones_before(rows[is_sampled])
            ]
            active = active[~is_sampled]
            rows = self.step_back(rows[~is_sampled])
            positions[active] += 1
        return positions
