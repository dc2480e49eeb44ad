-- Each price against the security's preceding row.
SELECT security_id, date, lag(date) OVER own AS previous_date,
       (adj_close * 10000) / nullif(lag(adj_close) OVER own * 10000, 0) - 1 AS daily_return
FROM daily_prices
WINDOW own AS (PARTITION BY security_id ORDER BY date)
