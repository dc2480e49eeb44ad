-- Mean and compounded returns of the momentum quintiles.
WITH members AS (
    SELECT *, (ntile(5) OVER (PARTITION BY month ORDER BY -momentum, security_id))::INT AS quintile
    FROM {{factors/monthly_momentum}} WHERE momentum + monthly_return IS NOT NULL
)
SELECT month, quintile, count(*) AS members, avg(monthly_return) AS mean_return,
       product(1 + mean_return) OVER (PARTITION BY quintile ORDER BY month) - 1 AS cumulative_return
FROM members
GROUP BY month, quintile
