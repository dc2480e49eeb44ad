-- Reports of each season, cubed by sector and tier.
WITH reports AS (
    SELECT date_trunc('quarter', fiscal_quarter)::DATE AS season, sector_name AS sector,
           coalesce(market_cap_tier, '(none)') AS tier, surprise, relative_surprise
    FROM {{factors/surprise_factor}} JOIN {{sources/classified}} USING (security_id)
)
SELECT season, ['sector_tier', 'sector', 'tier', 'total'][1 + grouping(sector, tier)] AS level,
       coalesce(sector, '(all)') AS sector_name, coalesce(tier, '(all)') AS market_cap_tier,
       count(*) AS reports, count(*) FILTER (surprise > 0) AS beats, count(*) FILTER (surprise < 0) AS misses,
       beats / count(*) AS beat_rate, median(100 * relative_surprise) AS median_surprise_pct
FROM reports
GROUP BY season, CUBE (sector, tier)
