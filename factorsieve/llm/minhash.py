"""Shingling and MinHash LSH banding, using one-permutation hashing with optimal densification.

Each shingle is hashed once. The leading bits select a bin, and each bin keeps its minimum hash.
An empty bin probes other bins in its own pseudo-random order and copies the first non-empty one
(Shrivastava, 2017). Two signatures then match in a bin with probability equal to their Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from factorsieve.llm.arrays import (
    RangeHasher,
    lengths_to_offsets,
    expand_ranges,
    run_start_mask,
    mix64,
)
from factorsieve.llm.text import WordBatch

_BINS_PER_BATCH = 1 << 17
_PROBES_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class MinHasher:
    """Computes MinHash signatures and LSH band keys.

    Documents with Jaccard similarity ``s`` share no band with probability ``(1 - s ** rows) ** bands``.
    With the defaults, this false negative rate is 8 in a million at 0.8, and 1 in a billion at 0.85.
    """

    shingle_words: int = 5
    bands: int = 64
    rows: int = 8

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.rows) < 1:
            raise ValueError("shingle words, bands and rows must be at least 1")

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as document indices and 64-bit hashes, sorted by index, then hash."""
        words = WordBatch(texts, lower_case=True)
        lengths = np.diff(words.bounds)
        widths = np.minimum(lengths, self.shingle_words)
        counts = lengths - widths + (lengths > 0)
        doc_idx, starts = expand_ranges(words.bounds[:-1], counts)
        hashes = mix64(
            RangeHasher(words.symbols()).between(starts, starts + widths[doc_idx])
        )
        for doc_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
            doc_hashes.sort()
        is_distinct = run_start_mask(doc_idx, hashes)
        return doc_idx[is_distinct], hashes[is_distinct]

    def band_keys(self, sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return one row of band keys per set. ``hashes`` concatenates sets of the given ``sizes``, all non-empty."""
        keys = np.empty((len(sizes), self.bands), np.uint64)
        offsets = lengths_to_offsets(sizes)
        salts = np.arange(self.bands * self.rows, dtype=np.uint64)
        batch_size = _BINS_PER_BATCH // len(salts) + 1
        for start in range(0, len(sizes), batch_size):
            end = min(start + batch_size, len(sizes))
            signatures = self.signatures(
                sizes[start:end], hashes[offsets[start] : offsets[end]]
            )
            keys[start:end] = (
                mix64(signatures + salts).reshape(-1, self.bands, self.rows).sum(axis=2)
            )
        return keys.view(np.int64)

    def signatures(self, sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        n_bins = self.bands * self.rows
        bin_idx = np.repeat(np.arange(len(sizes)) * n_bins, sizes) + _hash_to_bin(
            hashes, n_bins
        )
        is_min = run_start_mask(bin_idx)
        values = np.zeros(len(sizes) * n_bins, np.uint64)
        is_filled = np.zeros(len(sizes) * n_bins, bool)
        values[bin_idx[is_min]], is_filled[bin_idx] = hashes[is_min], True

        rows, empty_bins = np.nonzero(~is_filled.reshape(-1, n_bins))
        rows, attempt = rows * n_bins, 1
        while len(empty_bins):
            # The last empty bins belong to very small sets and need many probes, so run several per iteration.
            n_probes = _PROBES_PER_BATCH // (len(empty_bins) + n_bins) + 1
            probe_bins = _hash_to_bin(
                mix64(
                    np.arange(
                        attempt * n_bins, (attempt + n_probes) * n_bins, dtype=np.uint64
                    )
                ),
                n_bins,
            )
            probe_idx = (
                rows[:, None]
                + probe_bins.reshape(n_probes, n_bins).T.take(empty_bins, axis=0)
            ).ravel()
            hits = np.flatnonzero(is_filled[probe_idx])
            hits = hits[run_start_mask(hits // n_probes)]
            resolved = hits // n_probes
            values[rows[resolved] + empty_bins[resolved]] = values[probe_idx[hits]]
            is_pending = np.ones(len(empty_bins), bool)
            is_pending[resolved] = False
            rows = rows.compress(is_pending)
            empty_bins = empty_bins.compress(is_pending)
            attempt = attempt + n_probes
        return values.reshape(-1, n_bins)


def _hash_to_bin(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return (hashes >> 32).view(np.int64) * n_bins >> 32
