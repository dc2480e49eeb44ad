"""Tests for source mixing and the underlying Sainte-Lague apportionment."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from factorsieve.llm.mixing import MixConfig, mix_sources, apportion_sainte_lague
from factorsieve.session import create_local_df
from tests.llm.corpora import assert_columns_preserved, with_colliding_columns
from tests.support import make_large_scale_session, collect_by_key, rows

RECIPE = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2, shards=4)


def make_corpus_df(spark, docs):
    return create_local_df(spark, docs, "doc_id long, source string, text string")


def make_source_rows(words_by_source: dict) -> list[tuple]:
    """Build alternating 30- and 70-word documents that add up to each source's word count."""
    texts = [
        (source, "w " * num_words)
        for source, size in words_by_source.items()
        for num_words in (30, 70) * (size // 100)
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


def test_apportionment_matches_sequential_allocation(spark):
    rng, data, expected = random.Random(0), [], set()
    for election in range(60):
        votes = [
            rng.choice([0, 1, 3, 5, 15, rng.randrange(1000)])
            for _ in range(rng.randrange(9))
        ] + [9]
        total_seats, seats = rng.randrange(200), [0] * len(votes)
        for _ in range(total_seats):
            seats[
                max(
                    range(len(votes)),
                    key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
                )
            ] += 1
        data += [
            (election, party, float(count), total_seats, total_seats)
            for party, count in enumerate(votes)
        ]
        expected |= {
            (election, party, seat_count) for party, seat_count in enumerate(seats)
        }
    parties_df = create_local_df(
        spark, data, "election int, party int, votes double, house long, capacity long"
    )
    assert (
        set(rows(apportion_sainte_lague(parties_df, "election", "party"))) == expected
    )


def test_redistributes_capped_excess_and_meets_targets_in_every_shard(spark):
    # Weights 3, 1, 2 and 3 split 30,000 words. "Z" is capped at 2,000, pushing the null source over its 10,200 cap.
    docs = make_source_rows({"é": 7000, "Z": 1000, None: 5100, "a": 6900})
    mixed_rows = mix_sources(make_corpus_df(spark, docs), RECIPE).collect()
    targets = {"Z": 2000, "a": 17_800 / 3, "é": 2 * 17_800 / 3, None: 10_200}
    assert {row.source: row.target for row in mixed_rows} == pytest.approx(targets)

    block_size = 15
    words_by_shard = Counter()
    first_epoch_words = Counter()
    for row in mixed_rows:
        assert (
            row.taken
            == sum(piece.end - piece.start for piece in row.pieces)
            <= 2 * row.size
        )
        for piece in row.pieces:
            words_by_shard[row.source, piece.shard] += piece.end - piece.start
            first_epoch_words[row.doc_id] += (piece.end - piece.start) * (
                piece.epoch == 0
            )
    for source, target in targets.items():
        source_rows = [row for row in mixed_rows if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, abs=2 * block_size
        )
        assert [words_by_shard[source, shard] for shard in range(4)] == pytest.approx(
            [target / 4] * 4, abs=2 * block_size
        )
        assert sum(row.taken % row.size > 0 for row in source_rows) <= 2
        assert all(
            first_epoch_words[row.doc_id] == row.size for row in source_rows
        ) == (target > source_rows[0].source_size)


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark):
    docs = make_source_rows({"a": 5000, "b": 5000, "unweighted": 500})
    large_scale_spark = make_large_scale_session(spark)
    large_scale_spark.conf.set("spark.sql.shuffle.partitions", 3)

    def count_sampled_words(df, seed):
        return collect_by_key(
            mix_sources(
                df, MixConfig({"a": 3, "b": 1, "gone": 9}, budget=0.4, seed=seed)
            ),
            "doc_id",
            "taken",
        )

    baseline = count_sampled_words(make_corpus_df(spark, docs), 1)
    assert (
        baseline
        == count_sampled_words(
            make_corpus_df(large_scale_spark, docs[::-1]).repartition(5), 1
        )
        != count_sampled_words(make_corpus_df(spark, docs), 2)
    )
    totals = {
        source: sum(baseline[row[0]] for row in docs if row[1] == source)
        for source in ("a", "b", "unweighted")
    }
    assert totals == pytest.approx({"a": 3150, "b": 1050, "unweighted": 0}, abs=4)


def test_handles_edge_case_rows(spark):
    docs = [
        (1, "a", "x\ty\nz"),
        (1, "a", "x\ty\nz"),
        (2, "b", None),
        (3, "b", " "),
        (None, "c", "w " * 500_000),
    ]
    mixed_df = mix_sources(with_colliding_columns(make_corpus_df(spark, docs)), RECIPE)
    assert sorted(
        rows(mixed_df, "source", "size", "source_size", "target", "taken")
    ) == [
        *[("a", 3, 6, 12.0, 6)] * 2,
        *[("b", 0, 0, 0.0, 0)] * 2,
        ("c", 500_000, 500_000, 749_997.0, pytest.approx(749_997, abs=1000)),
    ]
    assert_columns_preserved(mixed_df, "source", "size", "target", "taken")


def test_handles_corpus_with_no_words(spark):
    assert mix_sources(make_corpus_df(spark, []), RECIPE).collect() == []
    assert rows(
        mix_sources(make_corpus_df(spark, [(1, None, None)]), RECIPE), "target", "taken"
    ) == [(0.0, 0)]
