-- The latest month's momentum, nulls first. The decimal cast lets exact halves go away from zero.
SELECT ticker, company_name, sector_name, round((100 * momentum)::DECIMAL(38, 9), 2)::DOUBLE AS momentum_pct,
       rank() OVER (PARTITION BY sector_name ORDER BY momentum DESC NULLS FIRST) AS sector_rank,
       rank() OVER (ORDER BY momentum DESC NULLS FIRST) AS universe_rank
FROM {{factors/monthly_momentum}} JOIN {{sources/classified}} USING (security_id)
WHERE is_latest
