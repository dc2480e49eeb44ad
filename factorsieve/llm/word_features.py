"""Sparse text features built from words and word prefixes.

Prefixes let a model recognise unseen inflections and compounds in any language.
A whole word and an identical prefix are separate features, since a harmless word may have offensive compounds.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorsieve.llm.arrays import RangeHasher, lengths_to_offsets, expand_ranges
from factorsieve.llm.text import NOT_ALPHANUMERIC, ByteBatch, WordBatch

_PREFIX_LENGTHS = np.arange(4, 9)


def count_features(
    texts: pa.Array, known_hashes: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the sorted feature hashes and a sparse count matrix as text indices, feature indices and counts.

    If ``known_hashes`` is given, it must be sorted, and only those features are counted.
    """
    words = WordBatch(texts, NOT_ALPHANUMERIC, lower_case=True)
    codes, vocabulary = words.encoded()
    word_indices, hashes = _hash_word_features(vocabulary)
    if known_hashes is None:
        known_hashes, feature_indices = np.unique(hashes, return_inverse=True)
    else:
        feature_indices = (
            pc.index_in(hashes, pa.array(known_hashes)).fill_null(-1).to_numpy()
        )
        word_indices = word_indices[feature_indices >= 0]
        feature_indices = feature_indices[feature_indices >= 0]
    features_per_word = np.bincount(word_indices, minlength=len(vocabulary))
    occurrences, positions = expand_ranges(
        lengths_to_offsets(features_per_word)[codes], features_per_word[codes]
    )
    packed_keys, counts = np.unique(
        words.owners()[occurrences] << 32 | feature_indices[positions],
        return_counts=True,
    )
    return known_hashes, packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def compute_feature_values(
    texts: pa.Array, known_hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return text indices, feature indices and sublinear term frequencies, ``1 + log(count)``."""
    _, text_indices, feature_indices, counts = count_features(texts, known_hashes)
    return text_indices, feature_indices, 1 + np.log(counts)


def _hash_word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's word index and hash, in ascending order of word index."""
    word_bytes = ByteBatch(vocabulary)
    starts = word_bytes.bounds[:-1]
    lengths = np.diff(word_bytes.bounds)
    widths = np.column_stack((lengths, np.tile(_PREFIX_LENGTHS, (len(lengths), 1))))
    word_indices, kinds = np.nonzero(
        np.column_stack((lengths > 0, lengths[:, None] > _PREFIX_LENGTHS))
    )
    hashes = RangeHasher(word_bytes.symbols()).between(
        starts[word_indices], starts[word_indices] + widths[word_indices, kinds]
    )
    return word_indices, hashes.view(np.int64) ^ (kinds == 0)
