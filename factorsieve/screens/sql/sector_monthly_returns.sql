-- Sector means of monthly returns compounded from fourteen months of prices.
WITH recent AS (FROM daily_prices WHERE date >= DATE '2024-04-13')
SELECT sector_name, month, 100 * avg(monthly_return) AS monthly_return_pct
FROM (WITH daily_prices AS (FROM recent) FROM {{factors/compound_returns}})
JOIN {{sources/classified}} USING (security_id)
WHERE month >= DATE '2024-05-13'
GROUP BY ALL
