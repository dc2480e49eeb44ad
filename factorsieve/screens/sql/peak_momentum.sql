-- The highest price of the last month over the highest of the same month's start a year before.
WITH peaks AS (
    SELECT security_id,
           10000 * max(adj_close) FILTER (date BETWEEN '2024-06-13' AND '2024-07-13') AS base,
           10000 * max(adj_close) FILTER (date BETWEEN '2025-05-13' AND '2025-06-13') AS recent,
           recent / nullif(base, 0) AS growth
    FROM daily_prices GROUP BY security_id HAVING base + recent IS NOT NULL
)
SELECT ticker, sector_name, round((100 * growth - 100)::DECIMAL(38, 9), 2)::DOUBLE AS momentum_pct,
       rank() OVER (ORDER BY growth DESC NULLS FIRST) AS universe_rank,
       rank() OVER (PARTITION BY sector_name ORDER BY growth DESC NULLS FIRST) AS sector_rank
FROM peaks JOIN {{sources/classified}} USING (security_id)
QUALIFY growth IS NOT NULL
