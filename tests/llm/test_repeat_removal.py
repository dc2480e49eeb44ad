"""Tests for word- and byte-level substring deduplication against a brute-force sliding-window scan."""

import math
from collections import Counter
from itertools import groupby

import pytest

from factorsieve.llm.repeats import TaskSizes
from factorsieve.llm.substring_dedup import remove_repeated_words
from factorsieve.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    make_repetitive_corpus,
    with_colliding_columns,
)
from tests.support import make_large_scale_session

TASK_SIZE_CASES = {
    "usual": TaskSizes(),
    "tiny shards": TaskSizes(shard_bytes=3000, anchors_per_bucket=200),
    "hot anchors": TaskSizes(shard_bytes=20_000, hot_above=2),
    "more hot anchors than are broadcast": TaskSizes(hot_above=1, max_hot_anchors=15),
}


def brute_force_removal(
    rows: list[tuple], tokenize, window: int, within_document: bool
) -> Counter:
    """Return a multiset of (doc_id, token count, removed count, removed spans, kept tokens), one per row."""
    first_id_by_ngram, results = {}, {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: math.inf if row[0] is None else row[0]
    ):
        sort_key, tokens = math.inf if doc_id is None else doc_id, tokenize(
            (text or "").encode()
        )
        removed_mask = [False] * len(tokens)
        for start in range(len(tokens) - window + 1):
            ngram = tokens[start : start + window]
            if ngram in first_id_by_ngram and (
                within_document or first_id_by_ngram[ngram] < sort_key
            ):
                removed_mask[start : start + window] = [True] * window
            first_id_by_ngram.setdefault(ngram, sort_key)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_tokens = tuple(
            token for token, is_removed in zip(tokens, removed_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(tokens),
            sum(removed_mask),
            tuple((run[0], run[-1] + 1) for run in runs),
            kept_tokens,
        )
    return Counter(results[row] for row in rows)


def check_words(spark, rows, window=20, **options) -> None:
    actual = remove_repeated_words(
        make_documents_df(spark, rows), window, **options
    ).collect()
    assert all(
        row.kept_text.encode() == b" ".join(row.kept_text.encode().split())
        for row in actual
    )
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(row.removed_spans),
            tuple(row.kept_text.encode().split()),
        )
        for row in actual
    ) == brute_force_removal(
        rows, lambda text: tuple(text.split()), window, within_document=True
    )


def check_bytes(spark, rows, window=50, **options) -> None:
    actual = remove_repeated_bytes(
        make_documents_df(spark, rows), window, **options
    ).collect()
    assert Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            tuple(row.removed_spans),
            tuple(row.kept_bytes),
        )
        for row in actual
    ) == brute_force_removal(rows, bytes, window, within_document=False)


@pytest.mark.parametrize("sizes", TASK_SIZE_CASES)
@pytest.mark.parametrize("check", [check_words, check_bytes])
def test_result_is_independent_of_task_sizes(spark, check, sizes):
    check(
        make_large_scale_session(spark),
        make_repetitive_corpus(),
        sizes=TASK_SIZE_CASES[sizes],
    )


@pytest.mark.parametrize(
    ("check", "window"), [(check_words, 1), (check_words, 9), (check_bytes, 7)]
)
def test_supports_custom_window_lengths(spark, check, window):
    check(spark, make_repetitive_corpus(), window)


@pytest.mark.parametrize("check", [check_words, check_bytes])
def test_finds_duplicate_span_at_end_of_long_text(spark, check):
    long_text = generate_text(400_000, 1)
    check(
        spark,
        [
            (1, long_text[-900:]),
            (2, long_text),
            (3, long_text[:700]),
            (4, "ha " * 50_000),
            (5, "ha " * 30),
        ],
    )


def test_byte_dedup_ignores_overlap_between_texts_with_same_id(spark):
    check_bytes(
        spark,
        [
            (1, generate_text(40, 0)),
            (1, generate_text(50, 0)),
            (2, generate_text(45, 0)),
            (None, "x" * 60),
            (None, "x" * 70),
        ],
    )


def test_word_dedup_keeps_one_copy_of_overlap_between_texts_with_same_id(spark):
    result_df = remove_repeated_words(
        make_documents_df(spark, [(1, generate_text(40, 0)), (1, generate_text(50, 0))])
    )
    assert sorted(row.n_removed for row in result_df.collect()) == [0, 40]


@pytest.mark.parametrize(
    ("remove", "replaced"),
    [(remove_repeated_words, ["n_words"]), (remove_repeated_bytes, [])],
)
def test_handles_empty_input_and_column_name_collisions(spark, remove, replaced):
    assert remove(make_documents_df(spark, [])).collect() == []
    assert_columns_preserved(
        remove(with_colliding_columns(make_documents_df(spark, [(None, None)]))),
        *replaced,
    )
