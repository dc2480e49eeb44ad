"""Suffix sorting by mergesort, comparing suffixes with polynomial hashes of their prefixes.

Two suffixes are compared by a binary search for their longest common prefix (LCP), which takes a
logarithmic number of hash probes, and then by the next byte. A collision could misplace a suffix, so
the final order is verified against the raw bytes, and the sort is retried with another base on failure.
"""

from collections.abc import Callable

import numpy as np

from factorsieve.llm.arrays import expand_ranges, run_start_mask, run_start_indices

# A Mersenne prime small enough that the difference of two products of residues fits in 64 bits.
MODULUS = (1 << 31) - 1

_MAX_ATTEMPTS = 64
_BYTES_PER_BATCH = 1 << 14


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    buckets: np.ndarray,
    modulus: int = MODULUS,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` bounded by ``starts`` and ``ends``, within runs of equal ``buckets``.

    Suffixes must be non-empty. Returns the stable sort order and the LCP array: the length of the prefix
    that each sorted suffix shares with its predecessor, or -1 for the first in a bucket.
    """
    is_bucket_start = run_start_mask(buckets)
    successors = np.flatnonzero(~is_bucket_start)
    for base in (
        np.random.default_rng(0).integers(2, modulus - 1, _MAX_ATTEMPTS).tolist()
    ):
        suffixes = _HashedSuffixes(data, starts, ends, base, modulus)
        # Presort by leading bytes, as is standard in suffix sorting, to leave only small groups to compare.
        group_keys = np.cumsum(is_bucket_start) << 32 | suffixes.leading_bytes()
        order = np.argsort(group_keys, kind="stable")
        _merge_sort(suffixes, order, run_start_mask(group_keys[order]))
        left = order[successors - 1]
        right = order[successors]
        lcp = np.full(len(order), -1)
        lcp[successors] = suffixes.common_extension(left, right)
        if suffixes.confirm(left, right, lcp[successors]):
            return order, lcp
    raise RuntimeError("every hash base led to a collision; use smaller shards")


class _HashedSuffixes:
    """Hash-based comparisons between suffixes, which are identified by index."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        base: int,
        modulus: int,
    ):
        self._data = np.append(data, np.zeros(8, np.uint8))
        self._starts = starts
        self._lengths = ends - starts
        self._modulus = modulus
        powers = np.ones(min(len(data), _BYTES_PER_BATCH), np.int64)
        n_computed = 1
        while n_computed < len(powers):
            chunk = powers[n_computed : 2 * n_computed]
            chunk[:] = self._reduce(
                powers[: len(chunk)] * pow(base, n_computed, modulus)
            )
            n_computed *= 2
        batch_offsets = range(0, len(data), _BYTES_PER_BATCH)
        batch_powers = np.array(
            [pow(base, offset, modulus) for offset in batch_offsets], np.int64
        )
        self._prefixes = np.zeros(len(data) + 1, np.int32)
        for offset, power in zip(batch_offsets, batch_powers):
            chunk = data[offset : offset + _BYTES_PER_BATCH]
            sums = (
                self._reduce(np.cumsum(chunk * powers[: len(chunk)])) * power
                + self._prefixes[offset]
            )
            self._prefixes[offset + 1 : offset + 1 + len(chunk)] = self._reduce(sums)
        self._shifts = self._reduce(
            batch_powers[starts // _BYTES_PER_BATCH] * powers[starts % _BYTES_PER_BATCH]
        )

    def leading_bytes(self) -> np.ndarray:
        """Return each suffix's first four bytes, zero-padded, as a big-endian integer."""
        leading = np.ndarray(len(self._data) - 3, ">u4", self._data, strides=1)[
            self._starts
        ].astype(np.int64)
        padding_bits = 8 * np.maximum(4 - self._lengths, 0)
        return leading >> padding_bits << padding_bits

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair. The result may be wrong if hashes collide."""
        lcp = np.minimum(self._lengths[left], self._lengths[right])
        # Equal suffixes are common in duplicated text, so probe the full length first.
        mismatches = np.flatnonzero(~self._prefix_test(left, right)(lcp))
        hashes_match = self._prefix_test(left[mismatches], right[mismatches])
        upper_bound = lcp[mismatches] - 1
        lower_bound = np.zeros_like(upper_bound)
        for bit in reversed(range(int(upper_bound.max(initial=0)).bit_length())):
            probes = np.minimum(lower_bound + (1 << bit), upper_bound)
            lower_bound += (probes - lower_bound) * hashes_match(probes)
        lcp[mismatches] = lower_bound
        return lcp

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix is less than or equal to the right one."""
        lcp = self.common_extension(left, right)
        return self._byte_at(left, lcp) <= self._byte_at(right, lcp)

    def confirm(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that all pairs are in order and have exactly the given LCP lengths."""
        next_left = self._byte_at(left, lcp)
        next_right = self._byte_at(right, lcp)
        if not np.all((next_left < next_right) | (next_left < 0)):
            return False
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        left = self._starts[left]
        right = self._starts[right]
        while len(unchecked := np.flatnonzero(lcp > 0)):
            left = left[unchecked]
            right = right[unchecked]
            lcp = lcp[unchecked]
            if np.any(
                (uint64_view[left] ^ uint64_view[right])
                << (8 * np.maximum(8 - lcp, 0)).astype(np.uint64)
            ):
                return False
            left, right, lcp = left + 8, right + 8, lcp - 8
        return True

    def _prefix_test(
        self, left: np.ndarray, right: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a predicate that checks whether each pair's prefixes of a given length have equal hashes."""
        left_starts = self._starts[left]
        right_starts = self._starts[right]
        left_start_sums = self._prefixes[left_starts]
        right_start_sums = self._prefixes[right_starts]
        left_shifts = self._shifts[left]
        right_shifts = self._shifts[right]

        def hashes_match(lengths: np.ndarray) -> np.ndarray:
            # Each range sum is scaled by base ** start, so cross-multiply to make the two sides comparable.
            left_hashes = (
                self._prefixes.take(left_starts + lengths) - left_start_sums
            ) * right_shifts
            right_hashes = (
                self._prefixes.take(right_starts + lengths) - right_start_sums
            ) * left_shifts
            return self._reduce(left_hashes - right_hashes) == 0

        return hashes_match

    def _byte_at(self, suffixes: np.ndarray, offsets: np.ndarray | int) -> np.ndarray:
        """Return the byte at the given offset of each suffix, or -1 past its end."""
        values = self._data[self._starts[suffixes] + offsets].astype(np.int16)
        return np.where(offsets < self._lengths[suffixes], values, -1)

    def _reduce(self, values: np.ndarray) -> np.ndarray:
        # In NumPy, floor division by a constant is several times faster than the modulo operator.
        return values - values // self._modulus * self._modulus


def _merge_sort(
    suffixes: _HashedSuffixes, order: np.ndarray, is_group_start: np.ndarray
) -> None:
    """Sort all groups at once, in place, by bottom-up mergesort. Runs that are already in order are skipped.

    To merge two runs, a binary search finds the insertion point in the left run of each suffix of the right run.
    The left run's suffixes then fill the remaining slots in order.
    """
    group_offsets = np.arange(len(order)) - run_start_indices(is_group_start)
    group_ends = np.append(np.flatnonzero(is_group_start)[1:], len(order))[
        np.cumsum(is_group_start) - 1
    ]
    boundaries, width = np.flatnonzero(group_offsets), 1
    while len(boundaries):
        is_midpoint = group_offsets[boundaries] & width > 0
        midpoints = boundaries[is_midpoint]
        boundaries = boundaries[~is_midpoint]
        midpoints = midpoints[
            ~suffixes.in_order(order[midpoints - 1], order[midpoints])
        ]
        right_sizes = np.minimum(group_ends[midpoints] - midpoints, width)
        merge_ids, right_slots = expand_ranges(midpoints, right_sizes)
        right_suffixes = order[right_slots]
        insertion_points = midpoints[merge_ids] - width
        # The left run always has ``width`` suffixes. Search it with halving steps; one extra step tests the last suffix.
        for step in [*(width >> shift for shift in range(1, width.bit_length())), 1]:
            insertion_points += step * suffixes.in_order(
                order[insertion_points + step - 1], right_suffixes
            )
        # A hash collision can make insertion points non-monotonic; the running maximum keeps target slots unique.
        target_slots = (
            np.maximum.accumulate(insertion_points) + right_slots - midpoints[merge_ids]
        )
        free_slots = np.setdiff1d(
            expand_ranges(midpoints - width, right_sizes + width)[1],
            target_slots,
            assume_unique=True,
        )
        order[free_slots] = order[
            expand_ranges(midpoints - width, np.full_like(midpoints, width))[1]
        ]
        order[target_slots] = right_suffixes
        width *= 2
