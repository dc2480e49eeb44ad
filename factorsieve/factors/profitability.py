"""Trailing twelve-month (TTM) profitability metrics, which smooth out one-off quarters."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, last, unix_date, when

from factorsieve.factors.windows import trailing_window
from factorsieve.sources.market import MarketData

# Four consecutive quarter ends span about 275 days; a longer span indicates a missing quarter.
_MAX_TTM_SPAN_DAYS = 300
# Minimum and maximum lag, in days, when matching the same quarter of the previous year.
_YOY_LAG_RANGE_DAYS = (350, 380)


def compute_ttm_metrics(fundamentals: DataFrame) -> DataFrame:
    """Compute TTM sums, net margin, return on equity and year-over-year revenue growth for each quarter.

    A sum is null unless four consecutive quarters are non-null. A ratio is null unless its denominator is positive.
    """
    ttm_window = trailing_window(4, "fiscal_quarter")
    is_consecutive = (
        datediff("fiscal_quarter", F.min("fiscal_quarter").over(ttm_window))
        <= _MAX_TTM_SPAN_DAYS
    )

    def ttm_sum(column: str, data_type: str) -> Column:
        return when(
            is_consecutive & (count(column).over(ttm_window) == 4),
            F.sum(column).over(ttm_window).cast(data_type),
        )

    min_lag_days, max_lag_days = _YOY_LAG_RANGE_DAYS
    date_window = Window.partitionBy("security_id").orderBy(unix_date("fiscal_quarter"))
    prior_year_window = date_window.rangeBetween(-max_lag_days, -min_lag_days)
    return fundamentals.withColumns(
        {
            "year_revenue": ttm_sum("revenue", "decimal(20,2)"),
            "year_net_income": ttm_sum("net_income", "decimal(20,2)"),
            "year_eps": ttm_sum("eps", "decimal(12,4)"),
            "earlier_revenue": last("revenue").over(prior_year_window),
        }
    ).select(
        "security_id",
        "fiscal_quarter",
        "year_revenue",
        "year_net_income",
        "year_eps",
        _divide_if_positive("year_net_income", "year_revenue").alias("net_margin"),
        _divide_if_positive("year_net_income", "total_equity").alias(
            "return_on_equity"
        ),
        (_divide_if_positive("revenue", "earlier_revenue") - 1).alias("revenue_growth"),
    )


def _divide_if_positive(numerator: str, denominator: str) -> Column:
    divisor = col(denominator).cast("double")
    return when(divisor > 0, col(numerator) / divisor)


def trailing_year_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TTM revenue, net income and EPS, with net margin, return on equity and revenue growth."""
    return compute_ttm_metrics(MarketData(spark, data_dir).fundamentals)
