"""Tests for the command-line interface."""

from datetime import date

import pandas as pd
import pytest

from factorsieve.cli import build_parser, main
from factorsieve.jobs import JOBS_BY_NAME


def parse_command(line: str):
    return build_parser().parse_args(line.split())


def test_help_lists_every_job():
    assert all(f"  {name} " in build_parser().format_help() for name in JOBS_BY_NAME)


def test_options_are_parsed_as_job_parameter_types():
    args = parse_command(
        "publish_screens store --as-of 2025-01-31 --screens value_screen composite_score"
    )
    assert (args.as_of, args.screens) == (
        date(2025, 1, 31),
        ["value_screen", "composite_score"],
    )
    assert parse_command("post_earnings_drift store --horizons 1 2").horizons == [1, 2]
    assert parse_command("valuation_ratios store --positive-eps").positive_eps is True
    assert parse_command("run_sql_over_store store --parameters a=b=c").parameters == {
        "a": "b=c"
    }


def test_load_date_defaults_to_today():
    assert parse_command("load_market_feeds feeds").load_date == date.today()


@pytest.mark.parametrize(
    "line",
    [
        "no_such_job store",
        "export_to_database store",
        "peak_momentum store --as-of soon",
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(line):
    with pytest.raises(SystemExit):
        parse_command(line)


@pytest.fixture
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("factorsieve.cli.build_session", lambda master, settings: spark)


def test_runtime_errors_exit_with_one_line_message(
    shared_session, odd_market, tmp_path
):
    with pytest.raises(SystemExit, match="has no table daily_prices"):
        main(["daily_returns", str(tmp_path)])
    with pytest.raises(SystemExit, match="at least one row"):
        main(["rolling_volatility", odd_market, "--days", "0"])


def test_result_is_printed_or_saved(shared_session, odd_market, tmp_path, capsys):
    command = [
        "watchlist_volatility",
        odd_market,
        "--as-of",
        "2025-06-13",
        "--watchlist",
        "T3",
    ]
    main([*command, "--show", "1"])
    assert "|T3    |2024-06-13|NULL   |" in capsys.readouterr().out
    main([*command, "--save-to", f"{tmp_path}/result", "--save-as", "csv"])
    saved_pdf = pd.concat(map(pd.read_csv, tmp_path.glob("result/*.csv")))
    assert (len(saved_pdf), set(saved_pdf.ticker)) == (262, {"T3"})
