"""Tests for the task-local data structures, checked against brute force."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from factorsieve.llm.anchors import WindowConfig
from factorsieve.llm.arrays import lengths_to_offsets, merge_spans
from factorsieve.llm.fm_index import LocatingIndex, append_terminators
from factorsieve.llm.substring_dedup import find_long_matches
from factorsieve.llm.suffix_sort import sort_suffixes
from factorsieve.llm.text import ByteBatch, WordBatch
from factorsieve.llm.wavelet import WaveletTree

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def texts_strategy(alphabet: str, max_length: int = 60) -> st.SearchStrategy:
    return st.lists(
        st.text(alphabet, max_size=max_length).map(str.encode), min_size=1, max_size=6
    )


@deterministic_settings
@given(texts_strategy("aé \t\n"))
def test_tokenisation_matches_python_split(texts):
    batch = WordBatch(pa.array(texts))
    tokens = batch.spellings().to_pylist()
    assert [
        tokens[start:end] for start, end in zip(batch.bounds, batch.bounds[1:])
    ] == [t.split() for t in texts]


def test_merges_adjacent_and_overlapping_spans_only_within_a_group():
    merged = merge_spans(
        np.array([1, 0, 0, 0, 0]), np.array([0, 9, 0, 1, 5]), np.array([3, 10, 5, 2, 8])
    )
    assert list(zip(*merged)) == [(0, 0, 8), (0, 9, 10), (1, 0, 3)]


@deterministic_settings
@given(st.lists(st.integers(0, 300), min_size=1, max_size=100))
def test_wavelet_tree_rank_access_and_range_minimum(values):
    symbols = np.array(values)
    positions = np.arange(len(values))
    tree = WaveletTree(symbols, max(values) + 1)
    ranks = [values[:pos].count(value) for pos, value in enumerate(values)]
    assert tree.rank(symbols, positions).tolist() == ranks
    assert [part.tolist() for part in tree.symbol_and_rank(positions)] == [
        values,
        ranks,
    ]
    ends = np.minimum(positions + 7, len(values))
    assert tree.smallest(np.stack((positions, ends))).tolist() == [
        min(values[pos : pos + 7]) for pos in positions
    ]


@deterministic_settings
@given(
    texts_strategy("ab"),
    st.text("abc", min_size=1, max_size=4).map(str.encode),
    st.integers(1, 9),
)
def test_fm_index_locates_every_occurrence(texts, pattern, sample_interval):
    batch = ByteBatch(pa.array(texts))
    index = LocatingIndex(
        append_terminators(batch.symbols(), batch.bounds)[0], 128, sample_interval
    )
    (low,), (high,) = index.search(
        np.array(list(pattern)), np.array([0]), np.array([len(pattern)])
    )
    joined = b"\0".join(texts)
    expected = [pos for pos in range(len(joined)) if joined.startswith(pattern, pos)]
    assert sorted(index.locate(np.arange(low, high))) == expected


@deterministic_settings
@given(texts_strategy("ab", 25), st.integers(1, 6))
def test_matching_statistics_cover_exactly_the_windows_seen_in_earlier_passages(
    texts, min_length
):
    spaced_texts = pa.array([" ".join(text.decode()).encode() for text in texts])
    intervals = zip(*find_long_matches(WordBatch(spaced_texts), min_length))
    actual = {
        (row, start)
        for row, match_start, end in intervals
        for start in range(match_start, end - min_length + 1)
    }
    assert actual == {
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - min_length + 1)
        if any(
            text[start : start + min_length] in earlier_text
            for earlier_text in texts[:row]
        )
    }


def assert_suffixes_sorted(
    text: bytes, depth: int, bucket_size: int, **options
) -> None:
    starts = np.arange(len(text))
    ends = np.minimum(starts + depth, len(text))
    buckets = starts // bucket_size
    order, lcp = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, ends, buckets, **options
    )
    suffixes = [text[start:end] for start, end in zip(starts, ends)]
    assert order.tolist() == sorted(
        starts, key=lambda start: (buckets[start], suffixes[start])
    )
    for pos, (previous, current) in enumerate(zip(np.roll(order, 1), order)):
        byte_matches = [
            *(a == b for a, b in zip(suffixes[previous], suffixes[current])),
            False,
        ]
        assert lcp[pos] == (byte_matches.index(False) if pos % bucket_size else -1)


@deterministic_settings
@given(
    st.text("\0aé", max_size=80).map(str.encode),
    st.integers(1, 30),
    st.integers(1, 200),
)
def test_hash_based_mergesort_sorts_suffixes_stably(text, depth, bucket_size):
    assert_suffixes_sorted(text, depth, bucket_size)


def test_verification_detects_hash_collisions():
    # With a modulus this small, most hash bases produce at least one collision.
    for seed in range(20):
        assert_suffixes_sorted(
            bytes(np.random.default_rng(seed).integers(97, 99, 40, np.uint8)),
            20,
            40,
            modulus=251,
        )


def test_every_window_is_in_one_passage_and_equal_windows_share_an_anchor():
    rng = np.random.default_rng(0)
    texts = [
        bytes(rng.integers(97, 99, size, np.uint8))
        for size in (5, 70_000, 0, 12, 11, 300)
    ]
    data = b"".join(texts)
    offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    passages = WindowConfig(ByteBatch, length=12, anchor=5).passages(
        np.frombuffer(data, np.uint8), offsets
    )
    anchor_by_window, starts = {}, []
    for _, passage_start, end, anchor in zip(*passages):
        for start in range(passage_start, end - 11):
            assert (
                anchor_by_window.setdefault(data[start : start + 12], anchor) == anchor
            )
            starts.append(start)
    assert starts == [
        start
        for text_start, end in zip(offsets, offsets[1:])
        for start in range(text_start, end - 11)
    ]
