"""NumPy helpers for ragged arrays, stored as flat values with row offsets."""

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: int, end: int>>"

_HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_segment_ids(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and positions."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of the run containing each row."""
    return np.maximum.accumulate(
        np.where(is_run_start, np.arange(len(is_run_start)), 0)
    )


def first_occurrence_indices(values: pa.Array) -> np.ndarray:
    """For each element, return the index at which its value first occurs."""
    codes = values.dictionary_encode().indices.to_numpy()
    return np.unique(codes, return_index=True)[1][codes]


def merge_spans(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent half-open spans within each row. The result is sorted."""
    row_prefixes = row_ids.astype(np.int64) << 32
    starts = np.sort(row_prefixes + starts)
    ends = np.sort(row_prefixes + ends)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_run_start]
    ends = ends[np.roll(is_run_start, -1)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by the spans, which must be non-empty and non-overlapping."""
    deltas = np.zeros(size + 1, np.int8)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int8).view(bool)


def to_list_array(
    num_rows: int, row_ids: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group values into one list per row. The input must be sorted by ``row_ids``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(num_rows + 1)).astype(np.int32), values
    )


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten lists into row IDs and values (the inverse of ``to_list_array``). Null lists count as empty."""
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def to_span_lists(
    num_rows: int, row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return to_list_array(num_rows, row_ids, spans)


def flatten_span_lists(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    row_ids, spans = flatten_list_array(lists)
    return row_ids, spans.field("start").to_numpy(), spans.field("end").to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values using the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class RangeHasher:
    """Computes position-independent 64-bit polynomial hashes for arbitrary ranges of a sequence."""

    def __init__(self, symbols: np.ndarray):
        weights = np.cumprod(np.full(len(symbols), _HASH_BASE, np.uint64))
        weights *= symbols
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(weights, out=self._sums[1:])
        inverses = np.full(len(symbols) + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        inverses[0] = 1
        self._unshift = np.cumprod(inverses, out=inverses)

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._unshift[starts]

    def of_every(self, length: int) -> np.ndarray:
        """Return the rolling hash of every window of the given length, indexed by start position."""
        return self.between(slice(None, -length), slice(length, None))
