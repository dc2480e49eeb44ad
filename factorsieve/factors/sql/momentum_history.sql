-- Monthly momentum, ranked among the month's known values.
SELECT security_id, month, month_end_price, momentum,
       if(momentum IS NULL, NULL, rank() OVER (PARTITION BY month ORDER BY momentum DESC NULLS LAST)) AS momentum_rank
FROM {{factors/monthly_momentum}}
