"""Factor analysis report: a dataset for each chart and a combined preview."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from factorsieve.conventions import AS_OF
from factorsieve.folders import new_scratch_path
from factorsieve.operators.reshape import union_all
from factorsieve.screens.earnings import latest_surprise
from factorsieve.screens.momentum import peak_momentum
from factorsieve.screens.sector_returns import sector_cumulative_returns
from factorsieve.screens.value import bounded_value_screen
from factorsieve.screens.volatility import watchlist_volatility
from factorsieve.session import map_concurrently
from factorsieve.sources.table import save

PREVIEW_ROWS = 10
PREVIEW_MONTHS = 5


def _build_section(
    name: str, rows: DataFrame, order: Sequence[Column | str], **shown: str
) -> DataFrame:
    """Build a preview section with row numbers from a small input, such as a top ten or a few rows per sector."""
    return rows.select(
        lit(name).alias("section"),
        row_number().over(Window.orderBy(*order)).alias("position"),
        *[col(column).alias(alias) for alias, column in shown.items()],
    )


def preview_charts(charts: dict[str, DataFrame]) -> DataFrame:
    """Return the first rows of four charts, the latest months of cumulative sector returns, and the sector legend."""

    def preview_chart(name: str, *order: Column | str, **shown: str) -> DataFrame:
        return _build_section(
            name,
            charts[name].orderBy(*order).limit(PREVIEW_ROWS),
            order,
            label="ticker",
            **shown,
        )

    sector_returns_df = charts["sector_cumulative_returns"]
    latest_months_df = (
        sector_returns_df.select("month")
        .distinct()
        .orderBy(desc("month"))
        .limit(PREVIEW_MONTHS)
    )
    sectors_df = charts["peak_momentum"].select("sector_name").distinct()
    return union_all(
        [
            preview_chart(
                "watchlist_volatility", "ticker", "date", day="date", measure="vol_pct"
            ),
            preview_chart(
                "peak_momentum", desc("momentum_pct"), "ticker", measure="momentum_pct"
            ),
            preview_chart(
                "bounded_value_screen", "pe_ratio", "ticker", measure="pe_ratio"
            ),
            preview_chart(
                "latest_surprise",
                "surprise_pct",
                "ticker",
                day="fiscal_quarter",
                measure="surprise_pct",
            ),
            _build_section(
                "sector_cumulative_returns",
                sector_returns_df.join(latest_months_df, "month"),
                ["month", "sector_name"],
                label="sector_name",
                day="month",
                measure="cumulative_return_pct",
            ),
            _build_section("legend", sectors_df, ["sector_name"], label="sector_name"),
        ]
    )


def analysis_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    watchlist: Sequence[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full factor analysis, write each chart's dataset, and return a combined preview."""
    output_dir = output_dir or new_scratch_path(spark, "report")
    jobs = {
        "watchlist_volatility": lambda: watchlist_volatility(
            spark, data_dir, as_of, watchlist
        ),
        "peak_momentum": lambda: peak_momentum(spark, data_dir, as_of),
        "bounded_value_screen": lambda: bounded_value_screen(spark, data_dir),
        "latest_surprise": lambda: latest_surprise(spark, data_dir),
        "sector_cumulative_returns": lambda: sector_cumulative_returns(
            spark, data_dir, as_of
        ),
    }
    chart_dfs = map_concurrently(
        spark, lambda name: save(jobs[name](), f"{output_dir}/{name}"), jobs
    )
    return preview_charts(dict(zip(jobs, chart_dfs)))
