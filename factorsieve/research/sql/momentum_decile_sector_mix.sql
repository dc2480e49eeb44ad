-- Sector shares of the momentum deciles.
WITH placed AS (
    SELECT month, sector_name, (ntile(10) OVER (PARTITION BY month ORDER BY -momentum, ticker))::INT AS decile,
           count(*) OVER (PARTITION BY month, sector_name) / count(*) OVER (PARTITION BY month) AS sector_share
    FROM {{factors/monthly_momentum}} JOIN {{sources/classified}} USING (security_id)
    WHERE momentum IS NOT NULL
)
SELECT month, decile, sector_name, count(*) AS members,
       members / sum(members) OVER (PARTITION BY month, decile) AS decile_share, decile_share - sector_share AS tilt
FROM placed
GROUP BY month, decile, sector_name, sector_share
