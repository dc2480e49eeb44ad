"""Default dates and market conventions shared across jobs."""

from datetime import date

# Jobs never read the system clock, so runs are reproducible. These defaults apply when no date is passed.
AS_OF = date(2025, 6, 13)
LOAD_DATE = date(2025, 8, 15)

TRADING_DAYS_PER_YEAR = 252

# Publication dates of quarterly results are not stored, so research jobs assume this lag.
PUBLICATION_LAG_DAYS = 45
