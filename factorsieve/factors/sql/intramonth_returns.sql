-- First and last price of each security's month, nulls included.
SELECT security_id, date_trunc('month', date)::DATE AS month, count(*) AS bar_count,
       min(date) AS first_date, max(date) AS last_date,
       first(adj_close ORDER BY date) AS first_price, last(adj_close ORDER BY date) AS last_price,
       (last_price * 10000) / nullif(first_price * 10000, 0) - 1 AS monthly_return
FROM daily_prices
GROUP BY security_id, month
