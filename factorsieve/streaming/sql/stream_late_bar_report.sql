-- Rows, distinct arrivals and distinct days per symbol, and how far first bars lag the latest day.
WITH counted AS (
    SELECT symbol, count(*) AS received, count(DISTINCT seq) AS arrivals
    FROM feed_bars WHERE ts IS NOT NULL GROUP BY symbol
), delays AS (
    SELECT symbol, max(date) OVER (PARTITION BY symbol ORDER BY seq) - date AS delay FROM {{streaming/daily_winners}}
)
SELECT symbol, received, received - arrivals AS replayed, count(*) AS first_bars, arrivals - count(*) AS redelivered,
       count(*) FILTER (delay > 0) AS late_bars, max(delay)::INT AS max_lateness_days
FROM counted JOIN delays USING (symbol)
GROUP BY symbol, received, arrivals
