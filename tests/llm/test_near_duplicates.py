"""Tests for MinHash near-duplicate clustering against brute-force pairwise Jaccard similarity."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from factorsieve.llm.minhash import MinHasher
from factorsieve.llm.near_duplicates import find_near_duplicates, remove_near_duplicates
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_colliding_columns,
)
from tests.support import make_large_scale_session, rows


def brute_force_components(documents: list[tuple], width: int) -> Counter:
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in documents]
    roots = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            None not in (left_id, right_id)
            and left
            and 5 * len(left & right) >= 4 * len(left | right)
        ):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return Counter(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def assert_matches_brute_force(spark, documents, hasher, **options) -> None:
    result_df = find_near_duplicates(
        make_documents_df(spark, documents), hasher, **options
    )
    expected = brute_force_components(documents, hasher.shingle_words)
    assert (
        Counter(rows(result_df, "doc_id", "n_shingles", "component_id", "kept"))
        == expected
    )


@pytest.mark.parametrize("size", [2, 30, 5000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    hasher, estimates = MinHasher(shingle_words=1), []
    for trial in range(30):
        words = [f"{trial}w{i}" for i in range(2 * size)]
        texts = [
            " ".join(part).encode()
            for part in (words[: 3 * size // 2], words[size // 2 :])
        ]
        doc_indices, hashes = hasher.shingle_sets(pa.array(texts))
        left, right = hasher.signatures(np.bincount(doc_indices), hashes)
        assert set(left) <= set(hashes[doc_indices == 0])
        estimates.append(np.mean(left == right))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.015)
    assert np.std(estimates) < 0.04


@pytest.mark.parametrize("width", [2, 5])
def test_components_match_brute_force(spark, width):
    chain = [generate_text(200, 0)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 3, step))
    near_duplicates = [
        replace_random_words(generate_text(100, 1), i % 9, i) for i in range(60)
    ]
    # Each pair has a Jaccard similarity of exactly 0.8 or just below it.
    borderline = [
        generate_text(39 + width, 2),
        generate_text(49 + width, 2),
        generate_text(39 + width, 3),
        generate_text(50 + width, 3),
    ]
    long_texts = [
        generate_text(400_000, 4),
        generate_text(390_000, 4),
        f"{generate_text(2000, 4)} {generate_text(2000, 5)}",
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "Solo",
        "solo ",
        "É",
        "é",
        "a a a a a a a",
        "A\ta a a a a",
        generate_text(100, 1).upper(),
    ]
    texts = chain + near_duplicates + borderline + long_texts + edge_cases
    documents = [(i * 37 % len(texts), text) for i, text in enumerate(texts)]
    documents += [
        documents[0],
        (None, near_duplicates[0]),
        (None, near_duplicates[0]),
        (500, "solo"),
        (500, "é"),
    ]
    assert_matches_brute_force(spark, documents, MinHasher(width))


@pytest.mark.parametrize("block_shingles", [250_000, 300])
def test_finds_all_duplicates_when_bucket_centre_is_dissimilar_to_members(
    spark, block_shingles
):
    # With a single hash function, all texts containing the minimum-hash word share one LSH bucket.
    hasher = MinHasher(shingle_words=1, bands=1, rows=1)
    words = [f"c{i}" for i in range(200_000)]
    min_hash_word = words[hasher.shingle_sets(pa.array(words, pa.binary()))[1].argmin()]
    texts = [
        f"{min_hash_word} {replace_random_words(generate_text(40, i % 7), i % 5, i)}"
        for i in range(50)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), hasher, block_shingles=block_shingles
    )


def test_salting_preserves_large_exact_and_near_duplicate_groups(spark):
    near_duplicates = [
        replace_random_words(generate_text(100, 1), i % 7, i) for i in range(40)
    ]
    texts = (
        near_duplicates
        + [generate_text(100, 2)] * 40
        + [generate_text(100, i) for i in range(3, 43)]
    )
    assert_matches_brute_force(
        make_large_scale_session(spark),
        list(enumerate(texts)),
        MinHasher(2),
        block_shingles=1000,
    )


def test_deduplication_keeps_one_row_per_component_and_shuffles_texts_once(spark):
    text = generate_text(200, 1)
    expected = [(1, text), (3, None), (4, ""), (None, text)]
    documents = expected * 30 + [(2, replace_random_words(text, 1, 0)), (5, text)]
    deduped_df = remove_near_duplicates(
        with_colliding_columns(
            make_documents_df(make_large_scale_session(spark), documents)
        )
    )
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "partial_min_by" in plan
    assert Counter(rows(deduped_df, "doc_id", "text")) == Counter(expected)
    assert_columns_preserved(deduped_df)


def test_handles_empty_input_and_column_name_collisions(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
    assert_columns_preserved(
        find_near_duplicates(
            with_colliding_columns(make_documents_df(spark, [(1, "one")]))
        ),
        "kept",
    )
