"""Split texts into passages with content-defined chunking, and find those that may share a window.

A window's *anchor* is its n-gram with the smallest hash (a minimizer). Identical windows have the same
anchor regardless of position, and adjacent windows usually share one. A *passage* is the text covered
by a maximal run of windows with the same anchor, so each window belongs to exactly one passage.
A passage with a unique anchor contains no duplicate windows, which rules out most text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorsieve.llm.arrays import (
    RangeHasher,
    to_list_array,
    run_start_mask,
    find_segment_ids,
    mix64,
)
from factorsieve.llm.packed_records import PackedRecords
from factorsieve.llm.text import ByteBatch, WordBatch, iter_block_slices

_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)

_ANCHOR_RECORDS = PackedRecords(
    tags="<u4", counts="<i4", fingerprints="<i8", starts="<i4"
)
_SHARED_PASSAGE_RECORDS = PackedRecords(fingerprints="<i8", starts="<i4")


class Passages(NamedTuple):
    """Half-open byte or word ranges in a block, each with its source text index and anchor hash."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Passages":
        return Passages(*(column[rows] for column in self))


@dataclass(frozen=True)
class WindowConfig:
    """Sliding window settings: the window size (``length``) and anchor size (``anchor``) in bytes or words.

    ``within_document`` controls whether repeats within the same document count as duplicates.
    """

    units: type[ByteBatch] | type[WordBatch]
    length: int
    anchor: int
    within_document: bool = True

    def __post_init__(self):
        if not 1 <= self.anchor <= self.length:
            raise ValueError(
                "an anchor needs at least one unit, and must fit in a window"
            )

    def most_passages(self, text_bytes: int) -> int:
        """Estimate the passage count for non-repetitive text of this size, assuming the shortest possible words."""
        num_units = text_bytes if self.units is ByteBatch else text_bytes // 2
        return 2 * num_units // (self.length - self.anchor + 2)

    def passages(self, symbols: np.ndarray, offsets: np.ndarray) -> Passages:
        """Split a block's texts into passages. A text's passage boundaries do not depend on its block."""
        num_windows = len(symbols) - self.length + 1
        if num_windows <= 0:
            return Passages(*np.zeros((3, 0), np.int64), np.zeros(0, np.uint64))
        batch_runs = [
            self._anchor_runs(symbols, batch_start)
            for batch_start in range(0, num_windows, _WINDOW_BATCH_SIZE)
        ]
        starts, positions, hashes = map(np.concatenate, zip(*batch_runs))
        is_run_start = run_start_mask(positions)
        starts = starts[is_run_start]
        text_ids = find_segment_ids(positions[is_run_start], offsets)
        hashes = hashes[is_run_start]
        ends = np.minimum(
            np.append(starts[1:], num_windows) + self.length - 1, offsets[text_ids + 1]
        )
        starts = np.maximum(starts, offsets[text_ids])
        return Passages(text_ids, starts, ends, mix64(hashes)).take(
            ends - starts >= self.length
        )

    def _anchor_runs(
        self, symbols: np.ndarray, batch_start: int
    ) -> tuple[np.ndarray, ...]:
        """Return the first window, anchor position and anchor hash of each run in a batch of windows."""
        hashes = RangeHasher(
            symbols[batch_start : batch_start + _WINDOW_BATCH_SIZE + self.length - 1]
        ).of_every(self.anchor)
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        num_compared = 1
        num_candidates = self.length - self.anchor + 1
        while num_compared < num_candidates:
            step = min(num_compared, num_candidates - num_compared)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            num_compared += step
        starts = np.flatnonzero(run_start_mask(minimizers))
        positions = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
        return starts + batch_start, positions + batch_start, hashes[positions]


def compute_anchor_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Compute anchor grouping keys, with the bucket ID in the high 32 bits and a hash tag in the low 32.

    Key collisions only cause extra passages to be checked.
    """
    return (
        (hashes >> 32) * np.uint64(num_buckets) >> 32 << 32 | hashes & 0xFFFFFFFF
    ).astype(np.int64)


def count_anchors(
    texts: DataFrame, config: WindowConfig, num_buckets: int, hot_key_threshold: int
) -> DataFrame:
    """Count the anchors in ``texts`` (``fingerprint``, ``text``), grouped by hash bucket.

    Returns each ``hot_key`` whose ``count`` exceeds ``hot_key_threshold``, plus packed rows for
    ``get_shared_passages``. Only anchors are shuffled, not the text.
    """
    packed = texts.mapInArrow(
        lambda batches: _pack_anchors(batches, config, num_buckets),
        _ANCHOR_RECORDS.schema,
    )
    return packed.groupBy("bucket").applyInArrow(
        lambda anchors: _count_bucket(anchors, num_buckets, hot_key_threshold),
        f"{_SHARED_PASSAGE_RECORDS.schema}, hot_key long, count long",
    )


def get_shared_passages(anchor_counts: DataFrame) -> DataFrame:
    """Return the ``starts`` of passages whose anchor also occurs elsewhere, grouped by text ``fingerprint``.

    Exact duplicates of a whole text count as a single occurrence.
    """

    def group_by_fingerprint(packed_passages: pa.Table) -> pa.Table:
        fingerprints, starts = _SHARED_PASSAGE_RECORDS.unpack(packed_passages)
        order = np.argsort(fingerprints)
        is_run_start = run_start_mask(fingerprints[order])
        start_lists = to_list_array(
            np.count_nonzero(is_run_start), np.cumsum(is_run_start) - 1, starts[order]
        )
        return pa.table(
            {"fingerprint": fingerprints[order[is_run_start]], "starts": start_lists}
        )

    shared_passages = anchor_counts.filter("bucket IS NOT NULL")
    return shared_passages.groupBy("bucket").applyInArrow(
        group_by_fingerprint, "fingerprint long, starts array<int>"
    )


def _pack_anchors(
    batches: Iterator[pa.RecordBatch], config: WindowConfig, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch[rows] for batch in batches for rows in iter_block_slices(batch["text"])
    ):
        fingerprints, unique_indices = np.unique(
            block["fingerprint"].to_numpy(), return_index=True
        )
        units = config.units(block["text"].take(unique_indices))
        passages = config.passages(units.symbols(), units.bounds)
        fingerprints = fingerprints[passages.owners]

        # Pre-aggregate anchors already shared within this block: one record takes the total count to the anchor's
        # bucket. The rest get a count of zero and a salted key, so a hot anchor cannot skew a single bucket.
        order = np.argsort(passages.hashes)
        is_run_start = run_start_mask(passages.hashes[order])
        anchor_ids = np.cumsum(is_run_start) - 1
        locations = passages.starts if config.within_document else passages.owners
        is_shared = (
            np.bincount(anchor_ids, run_start_mask(locations[order]) & ~is_run_start)
            > 0
        )
        counts = np.empty(len(order), np.int32)
        counts[order] = np.where(
            is_shared[anchor_ids], is_run_start * np.bincount(anchor_ids)[anchor_ids], 1
        )
        salted_hashes = fingerprints.view(np.uint64) + passages.hashes.sum()
        keys = compute_anchor_keys(
            np.where(counts > 0, passages.hashes, salted_hashes), num_buckets
        )
        yield _ANCHOR_RECORDS.pack(
            keys >> 32,
            keys,
            counts,
            fingerprints,
            passages.starts - units.bounds[passages.owners],
        )


def _count_bucket(
    anchors: pa.Table, num_buckets: int, hot_key_threshold: int
) -> pa.Table:
    tags, counts, fingerprints, starts = _ANCHOR_RECORDS.unpack(anchors)
    indices = np.flatnonzero(counts)
    indices = np.sort(tags[indices].astype(np.int64) << 31 | indices) & 0x7FFFFFFF
    is_run_start = run_start_mask(tags[indices])
    is_singleton = is_run_start & np.roll(is_run_start, -1) & (counts[indices] == 1)
    indices = indices[~is_singleton]
    is_run_start = is_run_start[~is_singleton]

    anchor_ids = np.cumsum(is_run_start) - 1
    is_shared = (counts[indices] > 1) | (
        run_start_mask(fingerprints[indices]) & ~is_run_start
    )
    shared_indices = np.append(
        indices[np.bincount(anchor_ids, is_shared)[anchor_ids] > 0],
        np.flatnonzero(counts == 0),
    )
    shared_indices.sort()
    packed_passages = _SHARED_PASSAGE_RECORDS.pack(
        fingerprints[shared_indices] % num_buckets,
        fingerprints[shared_indices],
        starts[shared_indices],
    )

    totals = np.bincount(anchor_ids, counts[indices]).astype(np.int64)
    keys = anchors["bucket"][0].as_py() << 32 | tags[indices[is_run_start]].astype(
        np.int64
    )
    hot_keys = {
        "hot_key": keys[totals > hot_key_threshold],
        "count": totals[totals > hot_key_threshold],
    }
    return pa.concat_tables(
        [pa.table(packed_passages), pa.table(hot_keys)], promote_options="default"
    )
