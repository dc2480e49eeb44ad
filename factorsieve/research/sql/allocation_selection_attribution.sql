-- Allocation and selection effects of holding the top fifth by momentum.
WITH benchmark AS (
    SELECT month, sector_name, monthly_return, count(*) OVER all_month AS size, ceil(size / 5) AS holdings,
           avg(monthly_return) OVER all_month AS whole_return,
           row_number() OVER (all_month ORDER BY -momentum, security_id) <= holdings AS held
    FROM {{factors/monthly_momentum}} JOIN {{sources/classified}} USING (security_id)
    WHERE momentum + monthly_return IS NOT NULL
    WINDOW all_month AS (PARTITION BY month)
)
SELECT month, sector_name, count(*) FILTER (held) / max(holdings) AS portfolio_weight,
       count(*) / max(size) AS benchmark_weight,
       (portfolio_weight - benchmark_weight) * (avg(monthly_return) - max(whole_return)) AS allocation,
       coalesce(portfolio_weight * (avg(monthly_return) FILTER (held) - avg(monthly_return)), 0) AS selection
FROM benchmark
GROUP BY month, sector_name
