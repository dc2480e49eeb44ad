-- The complete months, compounded.
SELECT month, sector_name,
       100 * product(1 + monthly_return_pct / 100) OVER (PARTITION BY sector_name ORDER BY month) - 100
           AS cumulative_return_pct
FROM {{screens/sector_return_matrix}}
