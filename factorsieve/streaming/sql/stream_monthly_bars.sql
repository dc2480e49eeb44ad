-- Monthly bars from the days' first bars.
SELECT symbol, date_trunc('month', date)::DATE AS month, count(*) AS bar_count,
       first(close ORDER BY date) AS first_close, last(close ORDER BY date) AS last_close,
       max(high) AS high, min(low) AS low, sum(volume) AS volume,
       last_close / nullif(first_close, 0) - 1 AS monthly_return
FROM {{streaming/daily_winners}}
GROUP BY symbol, month
