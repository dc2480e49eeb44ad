-- Sectors against the mean of the sectors, from June 2024 on.
WITH measured AS (
    SELECT *, avg(pct) OVER (PARTITION BY month) AS universe_pct,
           list(1 + pct / 100) OVER (PARTITION BY sector_name ORDER BY month ROWS 11 PRECEDING) AS growth,
           if(list_min(growth) >= 0, 100 * list_product(growth) - 100, NULL) AS year_pct
    FROM {{screens/intramonth_sector_returns}}
)
SELECT sector_name, month,
       round(pct::DECIMAL(38, 10), 3)::DOUBLE AS sector_return_pct,
       round(universe_pct::DECIMAL(38, 10), 3)::DOUBLE AS universe_return_pct,
       round((pct - universe_pct)::DECIMAL(38, 10), 3)::DOUBLE AS active_return_pct,
       coalesce(round(try_cast(year_pct AS DECIMAL(38, 10)), 2)::DOUBLE, year_pct) AS trailing_12m_cum_return_pct
FROM measured
WHERE month >= DATE '2024-06-01'
