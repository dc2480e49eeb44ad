"""Detect volatility spikes and measure their market and sector breadth."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, median, rint, struct, try_divide

from factorsieve.factors.volatility import with_price_volatility
from factorsieve.factors.windows import expanding_window
from factorsieve.folders import materialise
from factorsieve.sources.market import MarketData


def flag_spikes(prices: DataFrame, securities: DataFrame) -> DataFrame:
    """Return days with positive volatility, setting ``spikes`` where it exceeds twice the security's median.

    ``calm_days`` is a running count of non-spike days, so it is constant across consecutive spikes.
    """
    # Convert to whole basis points so that the comparison is exact.
    vol_bps = rint(col("vol_pct") * 100)
    return (
        with_price_volatility(prices)
        .filter("vol_pct > 0")
        .withColumn("normal", median(vol_bps).over(Window.partitionBy("security_id")))
        .withColumn("spikes", vol_bps > 2 * col("normal"))
        .withColumn("calm_days", count_if(~col("spikes")).over(expanding_window()))
        .join(securities, "security_id")
        .selectExpr(
            "ticker",
            "sector_id",
            "date",
            "vol_pct",
            "normal / 100 AS normal_vol_pct",
            "spikes",
            "calm_days",
        )
    )


def find_spike_episodes(flagged_days: DataFrame) -> DataFrame:
    """Group consecutive spikes into episodes, with the share of other tickers spiking on each peak date."""
    episodes = (
        flagged_days.filter("spikes")
        .groupBy("ticker", "sector_id", "normal_vol_pct", "calm_days")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("days"),
            F.min(struct(-col("vol_pct"), "date"))["date"].alias("peak_date"),
            F.max("vol_pct").alias("peak_vol_pct"),
        )
    )
    grouped = flagged_days.groupBy(col("date").alias("peak_date"), "sector_id")
    sector_counts = materialise(
        grouped.agg(count_if("spikes").alias("spiking"), count("*").alias("present"))
    )

    def compute_peer_share(spike_count: Column, total_count: Column) -> Column:
        return try_divide(spike_count - 1, total_count - 1)

    market_breadth = sector_counts.groupBy("peak_date").agg(
        compute_peer_share(F.sum("spiking"), F.sum("present")).alias("market_share")
    )
    return (
        episodes.join(market_breadth, "peak_date")
        .join(sector_counts, ["peak_date", "sector_id"], "left")
        .select(
            *(
                "ticker",
                "start_date",
                "end_date",
                "days",
                "peak_date",
                "peak_vol_pct",
                "normal_vol_pct",
            ),
            "market_share",
            compute_peer_share(col("spiking"), col("present")).alias("sector_share"),
        )
    )


def volatility_spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each security's volatility spike episodes, with their breadth across the market and its sector."""
    data = MarketData(spark, data_dir)
    return find_spike_episodes(materialise(flag_spikes(data.prices, data.securities)))
