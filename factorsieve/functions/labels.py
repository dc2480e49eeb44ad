"""Labels for market cap tiers and earnings surprises."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import when

from factorsieve.functions.conversion import nan_to_null

# Market cap tiers, and the inclusive lower bounds of the large and mid tiers.
MARKET_CAP_TIERS = ("large", "mid", "small")
LARGE_CAP_THRESHOLD = 10_000_000_000
MID_CAP_THRESHOLD = 2_000_000_000

# Threshold for a large beat or miss, as a percentage of the estimate.
LARGE_SURPRISE_PCT = 5


def market_cap_tier(market_cap: Column | str) -> Column:
    """Return a company's market cap tier, or null if its market cap is missing."""
    cap = nan_to_null(market_cap)
    return (
        when(cap >= LARGE_CAP_THRESHOLD, "large")
        .when(cap >= MID_CAP_THRESHOLD, "mid")
        .when(cap.isNotNull(), "small")
    )


def classify_surprise(
    surprise_pct: Column,
    threshold_pct: float = LARGE_SURPRISE_PCT,
    exact_hit: str = "miss",
) -> Column:
    """Classify an earnings surprise. Upper bounds are inclusive: +5 is a beat, but -5 is a large miss.

    ``exact_hit`` is the label for a surprise of zero. A null surprise falls through to 'large miss'.
    """
    threshold = Decimal(str(threshold_pct))
    return (
        when(surprise_pct == 0, exact_hit)
        .when(surprise_pct > threshold, "large beat")
        .when(surprise_pct > 0, "beat")
        .when(surprise_pct > -threshold, "miss")
        .otherwise("large miss")
    )
