-- Daily growth factors, floored at 0.01, multiplied within each month.
SELECT security_id, date_trunc('month', date)::DATE AS month, count(*) AS return_count,
       product(greatest(daily_return + 1, 0.01)) - 1 AS monthly_return
FROM {{factors/daily_returns}}
WHERE daily_return IS NOT NULL
GROUP BY ALL
