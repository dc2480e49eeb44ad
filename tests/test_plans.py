"""Tests for the output written by the daily run, publish and report jobs."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from factorsieve.conventions import AS_OF
from factorsieve.plans.daily_run import feeds_to_composite_ranking
from factorsieve.plans.publish import get_published_table, publish_screens
from factorsieve.plans.report import analysis_report
from factorsieve.screens.composite import composite_score_history
from factorsieve.screens.sector_returns import sector_return_matrix
from factorsieve.sources.table import Table
from tests.support import (
    make_large_scale_session,
    assert_same_table,
    collect_by_key,
    make_close_rows,
    list_files,
    make_listing_tables,
    run_sql,
)


def test_daily_rerun_compares_against_pre_load_snapshot(spark, odd_market, tmp_path):
    first_result = feeds_to_composite_ranking(
        spark, odd_market, str(tmp_path)
    ).toArrow()
    assert any(first_result["rank_change"].to_pylist())
    assert first_result["composite_rank"].to_pylist() == sorted(
        first_result["composite_rank"].to_pylist()
    )
    assert_same_table(
        feeds_to_composite_ranking(spark, odd_market, str(tmp_path)).toArrow(),
        first_result,
    )


def test_republish_overwrites_only_changed_screens_for_given_date(
    spark, odd_market, empty_market, tmp_path
):
    output_dir = str(tmp_path)
    other_date = date(2025, 6, 12)
    screens = ["value_screen", "earnings_surprise"]
    publish_screens(spark, odd_market, other_date, screens, output_dir)
    row_counts = collect_by_key(
        publish_screens(spark, odd_market, AS_OF, screens, output_dir),
        "screen",
        "row_count",
    )
    files_before = list_files(tmp_path)
    publish_screens(spark, odd_market, AS_OF, screens, output_dir)
    assert list_files(tmp_path) == files_before

    manifest_df = publish_screens(
        spark, empty_market, AS_OF, ["value_screen"], output_dir
    )
    assert collect_by_key(manifest_df, "screen", "row_count") == {
        **row_counts,
        "value_screen": 0,
    }
    assert (
        get_published_table(spark, output_dir, "value_screen", AS_OF).read().isEmpty()
    )
    assert (
        get_published_table(spark, output_dir, "value_screen", other_date)
        .read()
        .count()
        == row_counts["value_screen"]
        > 0
    )


def test_published_files_preserve_screen_sort_order(spark, odd_market, tmp_path):
    publish_screens(
        make_large_scale_session(spark),
        odd_market,
        screens=["rolling_volatility"],
        output_dir=str(tmp_path),
    )
    files = sorted(tmp_path.glob("rolling_volatility/**/*.parquet"))
    sort_keys = [
        (row["ticker"], row["date"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1
    assert sort_keys == sorted(sort_keys)


def test_unknown_screen_raises_before_any_write(spark, odd_market, tmp_path):
    with pytest.raises(ValueError, match="growth_screen"):
        publish_screens(
            spark,
            odd_market,
            screens=["value_screen", "growth_screen"],
            output_dir=str(tmp_path),
        )
    assert not list_files(tmp_path)


def test_report_writes_full_dataset_for_each_chart(spark, odd_market, tmp_path):
    analysis_report(spark, odd_market, output_dir=str(tmp_path))
    charts = [chart_dir.name for chart_dir in tmp_path.iterdir()]
    assert len(charts) == 5
    for chart in charts:
        expected = run_sql(odd_market, "FROM {{screens/" + chart + "}}")
        assert_same_table(
            Table(spark, f"{tmp_path}/{chart}").read().toArrow(), expected, chart
        )


def test_ranking_history_is_partitioned_by_month(spark, odd_market, tmp_path):
    months = (
        composite_score_history(spark, odd_market, str(tmp_path))
        .select("month")
        .distinct()
        .collect()
    )
    assert {partition_dir.name for partition_dir in tmp_path.glob("*/*/*=*")} == {
        f"ranked_in={month}" for (month,) in months
    }


def test_sector_matrix_has_all_sector_columns_without_complete_month(
    spark, market, tmp_path
):
    prices = make_close_rows(1, ["2025-01-06", "2025-01-07"], [1, 2]) + make_close_rows(
        2, ["2025-02-06", "2025-02-07"], [1, 2]
    )
    data_dir = market(**make_listing_tables(A="X", B="Y"), daily_prices=prices)
    assert sector_return_matrix(spark, data_dir, output_dir=str(tmp_path)).isEmpty()
    assert Table(spark, f"{tmp_path}/sector_return_matrix").read().columns == [
        "month",
        "1 X",
        "2 Y",
    ]
