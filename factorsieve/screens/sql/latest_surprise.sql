-- Each security's last report, unless its estimate is zero.
SELECT ticker, sector_name, fiscal_quarter,
       round((100 * relative_surprise)::DECIMAL(38, 9), 1)::DOUBLE AS surprise_pct, outcome
FROM {{screens/labelled_reports}} JOIN {{sources/classified}} USING (security_id)
WHERE is_last_report AND relative_surprise IS NOT NULL
