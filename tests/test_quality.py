"""Tests that data quality checks identify the exact rows that violate each rule."""

from collections import Counter

from factorsieve.maintenance.profile_history import security_profile_history
from factorsieve.maintenance.restatements import price_restatement_audit
from factorsieve.quality.constraints import check_store_constraints
from factorsieve.quality.feeds import check_feed_constraints
from factorsieve.quality.store import audit_store_quality
from factorsieve.sources.table import Table
from tests.support import INF, NAN, make_close_rows, make_listing_tables, rows, weekdays


def test_feed_violations_are_written_with_their_seq(spark, market, tmp_path):
    def make_bar(seq: int, symbol: str | None, time_of_day: str, close: float) -> dict:
        return {
            "seq": seq,
            "symbol": symbol,
            "ts": f"2025-08-01 {time_of_day}",
            "close": close,
        }

    nan_bar = make_bar(1, "A", "16:00", NAN)
    infinite_bar = make_bar(2, "A", "09:00", -INF)
    bars = [
        nan_bar,
        nan_bar,
        infinite_bar,
        infinite_bar,
        make_bar(3, None, "16:00", 1.0),
        make_bar(4, "ELEVENCHARS", "16:00", 1.0),
    ]
    check_feed_constraints(
        spark, market(**make_listing_tables(A="X"), feed_bars=bars), str(tmp_path)
    )
    violations = (
        Table(spark, f"{tmp_path}/feed_violations").read().filter("feed = 'feed_bars'")
    )
    assert sorted(rows(violations.groupBy("seq", "rule").sum("copies"))) == [
        (1, "repeated_key", 1),
        (2, "out_of_range", 2),
        (2, "repeated_key", 2),
        (3, "null_key", 1),
        (4, "too_long", 1),
        (4, "unknown_ticker", 1),
    ]


def test_audit_detects_key_violations_and_price_jumps_at_thresholds(
    spark, market, tmp_path
):
    data_dir = market(
        sectors=[(1, "X")],
        securities=[(1, "A", "First", 1, "mid"), (2, "A", "Second", 9, "Mid")],
        daily_prices=make_close_rows(
            1, weekdays("2025-01-06", 6), [2.2, None, 3.3, 0, 1.98, 2.9699]
        ),
        analyst_estimates=[(7, "2025-03-31", 1, 1)] * 2,
    )
    counts = audit_store_quality(spark, data_dir, str(tmp_path))
    violations = rows(
        Table(spark, f"{tmp_path}/store_violations").read(),
        "table_name",
        "rule",
        "security_id",
        "date",
    )
    assert sorted(violations) == [
        ("analyst_estimates", "orphan", 7, None),
        ("analyst_estimates", "orphan", 7, None),
        ("analyst_estimates", "repeated_key", 7, None),
        ("daily_prices", "jump", 1, "2025-01-08"),
        ("daily_prices", "jump", 1, "2025-01-10"),
        ("daily_prices", "missing_price", 1, "2025-01-07"),
        ("daily_prices", "non_positive_price", 1, "2025-01-09"),
        ("securities", "bad_tier", 2, None),
        ("securities", "no_prices", 2, None),
        ("securities", "orphan", 2, None),
        ("securities", "repeated_key", 2, None),
    ]
    assert {
        (table, rule): count for table, rule, count in rows(counts) if count
    } == Counter(row[:2] for row in violations)


def test_restatement_requires_difference_above_tolerance_on_majority_of_days(
    spark, market
):
    days = weekdays("2025-01-06", 4)
    feed_closes = [
        *zip(days, [20.0, 20.02, 20.0201, 1.0]),
        (days[3], 10.0),
        (days[3], NAN),
        (days[3], 0.00004),
    ]
    bars = [
        {"symbol": "A", "ts": str(day), "close": close, "seq": seq}
        for seq, (day, close) in enumerate(feed_closes)
    ]
    data_dir = market(
        **make_listing_tables(A="X"),
        daily_prices=make_close_rows(1, days, [20] * 4),
        feed_bars=bars,
    )
    audit = price_restatement_audit(spark, data_dir)
    assert rows(audit) == [
        ("A", 4, 2, "2025-01-08", "2025-01-09", (1 + 1.001) / 2, False)
    ]


def test_reverting_to_earlier_profile_creates_new_version(spark, market):
    market_cap_by_seq = {10: None, 20: NAN, 30: 5e9, 40: None}
    profiles = [
        ("A", "Acme", "X", market_cap, seq)
        for seq, market_cap in market_cap_by_seq.items()
    ]
    history = security_profile_history(
        spark, market(feed_profiles=profiles * 2)
    ).orderBy("version")
    assert rows(
        history, "market_cap_tier", "from_seq", "to_seq", "is_current", "deliveries"
    ) == [
        (None, 10, 30, False, 2),
        ("mid", 30, 40, False, 1),
        (None, 40, None, True, 1),
    ]


def test_all_constraint_violation_types_are_counted_and_written(
    spark, market, tmp_path
):
    data_dir = market(
        sectors=[
            (1, "X"),
            (1, "X"),
            (1, "x", "😀" * 101),
            (None, None),
            (None, "é" * 50),
        ],
        securities=[(1, "", "Same"), (1, "ELEVENCHARS", None, None, "gargantuan!")],
        daily_prices=[(None, None), (1, None)],
    )
    counts = check_store_constraints(spark, data_dir, str(tmp_path))
    assert counts.count() == 19
    assert sorted(rows(counts.filter("violations > 0"))) == [
        ("daily_prices", "date", "not_null", 2, 2, None),
        ("daily_prices", "security_id", "not_null", 2, 1, None),
        ("sectors", "industry", "max_length", 5, 1, 101),
        ("sectors", "sector_id", "not_null", 5, 2, None),
        ("sectors", "sector_id", "unique", 5, 2, None),
        ("sectors", "sector_name", "not_null", 5, 1, None),
        ("sectors", "sector_name", "unique", 5, 1, None),
        ("securities", "company_name", "not_null", 2, 1, None),
        ("securities", "market_cap_tier", "max_length", 2, 1, 11),
        ("securities", "security_id", "unique", 2, 1, None),
        ("securities", "ticker", "max_length", 2, 1, 11),
    ]
    violations = Table(spark, f"{tmp_path}/constraint_violations/sectors").read()
    duplicates = violations.filter("column_name = 'sector_id' AND rule = 'unique'")
    assert sorted(rows(duplicates, "sector_name", "copies")) == [("X", 1), ("x", 1)]
