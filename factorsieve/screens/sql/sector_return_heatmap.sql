-- The complete months as columns, rounded half to even.
WITH cells AS (
    SELECT sector_name, strftime(month, 'm_%Y_%m') AS heading,
           round_even(round(10 * complete.monthly_return_pct, 9), 0) / 10 + 0 AS shown
    FROM {{screens/sector_monthly_returns}}
    LEFT JOIN {{screens/sector_return_matrix}} complete USING (sector_name, month)
)
FROM cells PIVOT (max(shown) FOR heading IN (
    'm_2024_06', 'm_2024_07', 'm_2024_08', 'm_2024_09', 'm_2024_10', 'm_2024_11', 'm_2024_12',
    'm_2025_01', 'm_2025_02', 'm_2025_03', 'm_2025_04', 'm_2025_05', 'm_2025_06'
))
