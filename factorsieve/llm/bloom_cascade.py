"""A Bloom filter cascade for exact membership tests over a known universe of keys.

Level 0 contains the member keys, level 1 the non-members that are false positives at level 0, level 2
the members that are false positives at level 1, and so on until none remain (Larisch et al., 2017).
A key is a member if the first level that rejects it has an odd index.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, bit_or

from factorsieve.folders import materialise, staging_scope
from factorsieve.llm.arrays import run_start_mask, mix64

# A Bloom filter's bit array, packed into 64-bit words, and its number of hash functions.
BloomLevel = tuple[np.ndarray, int]


def build_cascade(
    member_keys: DataFrame, universe: DataFrame, error_rate: float = 1 / 256
) -> list[BloomLevel]:
    """Build a cascade for ``member_keys``. Both inputs must have a single non-null binary column, ``key``.

    The universe is scanned once and may contain duplicates. Only keys that pass level 0 are shuffled. That level
    is sized to produce half as many false positives as there are members, so the cascade grows linearly with
    the member count and only logarithmically with the size of the universe.
    """
    with staging_scope():
        level_keys = materialise(member_keys.distinct())
        num_keys = level_keys.count()
        if num_keys == 0:
            return []
        initial_error_rate = min(error_rate, num_keys / max(2 * universe.count(), 1))
        levels = [
            _build_bloom_filter(level_keys, num_keys, initial_error_rate, depth=0)
        ]
        false_positives = materialise(
            _filter_by_last_level(universe, levels)
            .distinct()
            .join(level_keys, "key", "left_anti")
        )
        while num_keys := false_positives.count():
            levels.append(
                _build_bloom_filter(
                    false_positives, num_keys, error_rate, depth=len(levels)
                )
            )
            level_keys, false_positives = false_positives, materialise(
                _filter_by_last_level(level_keys, levels)
            )
    return levels


def cascade_contains(keys: pa.Array, levels: Sequence[BloomLevel]) -> np.ndarray:
    """Test each key for membership. Exact for members and keys in the universe; others may be false positives."""
    encoded = keys.dictionary_encode()
    is_member = np.zeros(len(encoded.dictionary), bool)
    candidate_indices = np.arange(len(is_member))
    for depth, level in enumerate(levels):
        candidate_indices = candidate_indices[
            _might_contain(level, depth, encoded.dictionary.take(candidate_indices))
        ]
        is_member[candidate_indices] = depth % 2 == 0
    return is_member[encoded.indices.to_numpy()]


def _iter_bit_positions(
    keys: pa.Array, depth: int, num_words: int, num_hashes: int
) -> Iterator[np.ndarray]:
    """Yield the bit positions of all keys, one array per hash function of the level."""
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(key, depth) for key in keys.to_pylist()], np.uint64
    )
    return (
        mix64(hashes + np.uint64(hash_index)) % np.uint64(64 * num_words)
        for hash_index in range(num_hashes)
    )


def _might_contain(level: BloomLevel, depth: int, keys: pa.Array) -> np.ndarray:
    words, num_hashes = level
    is_match = np.ones(len(keys), bool)
    for positions in _iter_bit_positions(keys, depth, len(words), num_hashes):
        is_match &= (words[positions >> 6] >> (positions & 63) & 1).astype(bool)
    return is_match


def _filter_by_last_level(keys: DataFrame, levels: Sequence[BloomLevel]) -> DataFrame:
    """Return the keys that pass the last level's Bloom filter."""
    level = keys.sparkSession.sparkContext.broadcast(levels[-1])
    depth = len(levels) - 1
    return keys.filter(
        arrow_udf(
            lambda batch: pa.array(_might_contain(level.value, depth, batch)), "boolean"
        )("key")
    )


def _build_bloom_filter(
    keys: DataFrame, num_keys: int, error_rate: float, depth: int
) -> BloomLevel:
    """Build a Bloom filter by setting bits in each task and merging the 64-bit words with bitwise OR."""
    num_hashes = max(1, round(-math.log2(error_rate)))
    num_words = math.ceil(num_keys * num_hashes / math.log(2) / 64)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = np.sort(
                np.concatenate(
                    list(
                        _iter_bit_positions(batch["key"], depth, num_words, num_hashes)
                    )
                )
            ).astype(np.int64)
            run_starts = np.flatnonzero(run_start_mask(positions >> 6))
            yield pa.record_batch(
                {
                    "word": positions[run_starts] >> 6,
                    "bits": np.bitwise_or.reduceat(1 << (positions & 63), run_starts),
                }
            )

    merged = (
        keys.mapInArrow(set_bits, "word long, bits long")
        .groupBy("word")
        .agg(bit_or("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[merged[0].to_numpy()] = merged[1].to_numpy()
    return words.view(np.uint64), num_hashes
