-- The spread of sector returns, and the months since another sector last led.
WITH months AS (
    SELECT month, count(*) AS sector_count, stddev(pct) AS dispersion_pct, max(pct) - min(pct) AS spread_pct,
           first(sector_name ORDER BY -pct, sector_name) AS best_sector,
           first(sector_name ORDER BY pct, sector_name) AS worst_sector,
           row_number() OVER (ORDER BY month) AS number
    FROM {{screens/intramonth_sector_returns}}
    WHERE pct IS NOT NULL GROUP BY month
)
SELECT * EXCLUDE (number), number - (
    SELECT coalesce(max(other.number), 0) FROM months other
    WHERE other.month < months.month AND other.best_sector != months.best_sector
) AS lead_months
FROM months
