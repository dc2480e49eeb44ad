-- Volatility over each symbol's latest twenty days.
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(close) AS price_count,
       round(100 * sqrt(252) * stddev(close) / nullif(avg(close), 0), 2) + 0 AS annualised_vol_pct
FROM (FROM {{streaming/daily_winners}} QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 20)
GROUP BY symbol
