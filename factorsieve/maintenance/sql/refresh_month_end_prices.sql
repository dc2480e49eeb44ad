-- A full rebuild from stored prices and new bars together.
WITH days AS (
    SELECT security_id, date, adj_close, false AS is_new FROM daily_prices
    UNION ALL
    SELECT security_id, date, adj_close, true
    FROM {{ingest/first_bars}} JOIN securities ON ticker = symbol ANTI JOIN daily_prices USING (security_id, date)
)
SELECT security_id, date_trunc('month', date)::DATE AS month,
       count(*) AS bar_count, count(*) FILTER (is_new) AS new_bars,
       max(date) AS last_date, last(adj_close ORDER BY date) AS month_end_price
FROM days
GROUP BY ALL
