-- The variance recursion, run from the start for every row.
WITH histories AS (
    SELECT security_id, date, list(daily_return ** 2) OVER (PARTITION BY security_id ORDER BY date) AS squares
    FROM {{factors/traded_returns}}
)
SELECT security_id, date,
       100 * sqrt(252 * list_reduce(squares, lambda variance, square: 0.94 * variance + 0.06 * square)) AS ewma_vol_pct
FROM histories
