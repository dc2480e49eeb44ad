"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import re
from collections import Counter, defaultdict

import pytest

from factorsieve.llm.decontamination import (
    find_contamination,
    remove_contaminated_spans,
)
from factorsieve.session import create_local_df
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    with_colliding_columns,
)
from tests.support import collect_by_key

# Synthetic benchmark items.
QUESTION = generate_text(30, 1)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, f"{generate_text(12, 1)} {generate_text(5, 2)}"),
    (3, "Größe? 42!"),
    (4, "ha " * 11),
    (4, "ha " * 11),
    (5, None),
    (6, " ... "),
    (None, "an item without a name"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_local_df(spark, items, "item_id long, text string")


def tokenise(text: str | None) -> tuple:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_overlap(text: str | None) -> tuple:
    ngram_index = defaultdict(set)
    for item_id, item in BENCHMARK_ITEMS:
        item = tokenise(item)
        for start in range(max(len(item) - 9, 1) if item else 0):
            ngram_index[item[start : start + 10]].add(item_id)
    words = tokenise(text)
    hit_positions = set()
    item_ids = set()
    for ngram_size in set(map(len, ngram_index)):
        for start in range(len(words) - ngram_size + 1):
            if words[start : start + ngram_size] in ngram_index:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.update(ngram_index[words[start : start + ngram_size]])
    return (
        len(words),
        len(hit_positions),
        frozenset(hit_positions),
        tuple(sorted(map(str, item_ids - {None}))),
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "broadcast_bytes": 120}])
def test_hits_match_brute_force(spark, sizes):
    question_words = QUESTION.split()
    texts = [
        QUESTION,
        f"{generate_text(20, 3)} {', '.join(question_words[5:17]).upper()}. {generate_text(9, 4)} {'_'.join(question_words[20:])}",
        " ".join(question_words[:9]),
        " ".join(question_words[9:18]),
        "GRößE 42 or GRÖßE 42 or größe 421",
        "ha " * 500,
        "Here is an item without a name.",
        f"{generate_text(400_000, 5)} {QUESTION}",
        "",
        None,
    ]
    rows = [*enumerate(texts), (0, QUESTION), (None, QUESTION)]
    actual = find_contamination(
        make_documents_df(spark, rows, partitions=2), make_benchmark_df(spark), **sizes
    ).collect()
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            frozenset(pos for span in row.hit_spans for pos in range(*span)),
            tuple(row.item_ids),
        )
        for row in actual
    ) == Counter((doc_id, *brute_force_overlap(text)) for doc_id, text in rows)


def test_removes_only_contaminated_spans(spark):
    rows = [
        (1, f"Before: {QUESTION.upper()}.\nAfter, größe-42!"),
        (2, "Clean,  text."),
        (3, None),
    ]
    cleaned_df = remove_contaminated_spans(
        find_contamination(make_documents_df(spark, rows), make_benchmark_df(spark))
    )
    assert collect_by_key(cleaned_df, "doc_id", "text") == {
        1: "Before: .\nAfter, !",
        2: "Clean,  text.",
        3: None,
    }


def test_handles_empty_inputs_and_colliding_columns(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    corpus_df = with_colliding_columns(make_documents_df(spark, [(1, QUESTION)]))
    result_df = find_contamination(
        corpus_df, with_colliding_columns(make_benchmark_df(spark, []))
    )
    assert collect_by_key(result_df, "doc_id", "n_words", "n_hit", "item_ids") == {
        1: (30, 0, [])
    }
    assert_columns_preserved(result_df, "n_words")
