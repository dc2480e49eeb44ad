"""Tests for URL filtering rules and the underlying Bloom filter cascade. All URLs are synthetic."""

import pyarrow as pa
import pytest

from factorsieve.llm.bloom_cascade import build_cascade, cascade_contains
from factorsieve.llm.queries import URL_RULES
from factorsieve.llm.url_filter import apply_url_rules
from factorsieve.session import create_local_df
from tests.llm.corpora import assert_columns_preserved, with_colliding_columns
from tests.support import rows


def judge(spark, urls, rules=URL_RULES, **options):
    pages_df = with_colliding_columns(
        create_local_df(spark, [(url,) for url in urls], "url string")
    )
    return apply_url_rules(
        pages_df,
        create_local_df(spark, rules, "host string, path string, verdict string"),
        **options,
    )


def test_cascade_with_high_false_positive_rate_adds_levels_and_stays_exact(spark):
    keys_df = spark.range(20_000).selectExpr(
        "id", "cast(cast(id AS string) AS binary) AS key"
    )
    levels = build_cascade(
        keys_df.filter("id % 10 = 0").drop("id"),
        keys_df.union(keys_df).drop("id"),
        error_rate=1 / 8,
    )
    assert len(levels) > 3
    assert sum(bitset.nbytes for bitset, _ in levels) < 2 * 2000
    is_member = cascade_contains(
        pa.array([str(i).encode() for i in range(20_000)]), levels
    )
    assert is_member.nonzero()[0].tolist() == list(range(0, 20_000, 10))


@pytest.mark.parametrize("options", [{}, {"rules_per_cascade": 2}])
def test_longest_matching_rule_takes_precedence(spark, options):
    long_host = "a." * 50_000 + "net"
    long_path = "/x" * 100_000
    expected = [
        (
            "https://WWW.Example.NET/en/a?x=/de/",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/en#/", "example.net", "/en", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        (
            "http://a.example.com/de/",
            "a.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        (
            "http://a.example.com/de/",
            "a.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("ftp://É.org/fr/x://y\n", "É.org", "/fr/x://y\n", "org/fr/", "allow"),
        ("http://example.net?/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://subnet/", "subnet", "/", None, "allow"),
        (f"://{long_host}{long_path}", long_host, long_path, "net/", "block"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result_df = judge(spark, [row[0] for row in expected], **options)
    assert sorted(
        rows(result_df, "url", "host", "path", "rule", "verdict"), key=str
    ) == sorted(expected, key=str)
    assert_columns_preserved(result_df, "host", "path", "rule", "verdict")


def test_tie_break_prefers_longer_host_then_block(spark):
    rules = [
        ("test", "/ab", "block"),
        ("A.test", "/", "allow"),
        ("b.test", None, "allow"),
        ("b.test", "", "block"),
    ]
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("c.test", "/", None)]
    result_df = judge(
        spark,
        ["x://a.test/ab", "x://b.test", "x://c.test/", None],
        rules + invalid_rules,
        default="review",
    )
    assert rows(result_df, "rule", "verdict") == [
        ("a.test/", "allow"),
        ("b.test", "block"),
        *[(None, "review")] * 2,
    ]


def test_handles_empty_pages_and_rules(spark):
    assert judge(spark, []).collect() == []
    assert rows(judge(spark, ["http://example.net/"], rules=[]), "rule", "verdict") == [
        (None, "allow")
    ]
