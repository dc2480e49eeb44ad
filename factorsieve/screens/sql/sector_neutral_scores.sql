-- Three factors as z-scores within the sector.
WITH factors AS (
    SELECT ticker, sector_name,
           momentum AS m, (eps * 10000) / nullif(month_end_price * 10000, 0) AS v, mean_surprise AS s
    FROM {{factors/monthly_momentum}}
    JOIN {{factors/latest_earnings}} USING (security_id)
    JOIN {{screens/labelled_reports}} USING (security_id)
    JOIN {{sources/classified}} USING (security_id)
    WHERE is_latest AND is_last_report
)
SELECT ticker, sector_name,
       if(count(DISTINCT m) OVER peers > 1, (m - avg(m) OVER peers) / stddev(m) OVER peers, 0) AS momentum_z,
       if(count(DISTINCT v) OVER peers > 1, (v - avg(v) OVER peers) / stddev(v) OVER peers, 0) AS value_z,
       if(count(DISTINCT s) OVER peers > 1, (s - avg(s) OVER peers) / stddev(s) OVER peers, 0) AS surprise_z,
       (momentum_z + value_z + surprise_z) / 3 AS score
FROM factors
WHERE m + v IS NOT NULL
WINDOW peers AS (PARTITION BY sector_name)
