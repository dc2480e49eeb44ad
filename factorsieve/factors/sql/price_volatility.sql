-- The annualised coefficient of variation of each security's last twenty prices.
WITH framed AS (
    SELECT security_id, date,
           list(adj_close) OVER (PARTITION BY security_id ORDER BY date ROWS 19 PRECEDING) AS frame
    FROM daily_prices
)
SELECT security_id, date,
       round(100 * sqrt(252) * list_stddev_samp(frame) / nullif(list_avg(frame), 0), 2) + 0 AS vol_pct
FROM framed
