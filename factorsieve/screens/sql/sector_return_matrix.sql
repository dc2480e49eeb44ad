-- The cells of the months in which every sector has a return.
SELECT month, sector_name, (dense_rank() OVER (ORDER BY sector_name))::INT AS column_position, monthly_return_pct
FROM {{screens/sector_monthly_returns}}
QUALIFY count(*) OVER (PARTITION BY month) = count(DISTINCT sector_name) OVER ()
