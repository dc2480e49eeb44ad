-- Momentum and return per security and month. Prices are made whole numbers so that equal ratios tie.
WITH months AS (SELECT security_id, month, last_price, last_price * 10000 AS whole FROM {{factors/intramonth_returns}})
SELECT security_id, month, last_price AS month_end_price, lag(last_price) OVER own AS previous_price,
       lag(whole) OVER own / nullif(lag(whole, 12) OVER own, 0) - 1 AS momentum,
       whole / nullif(lag(whole) OVER own, 0) - 1 AS monthly_return,
       month = max(month) OVER () AS is_latest
FROM months
WINDOW own AS (PARTITION BY security_id ORDER BY month)
