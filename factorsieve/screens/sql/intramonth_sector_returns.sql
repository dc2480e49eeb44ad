-- The mean first-to-last return of each sector and month, in percent.
SELECT sector_name, month, 100 * avg(monthly_return) AS pct
FROM {{factors/intramonth_returns}} JOIN {{sources/classified}} USING (security_id)
GROUP BY ALL
