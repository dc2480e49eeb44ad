-- The size and headline range of each screen.
WITH published (screen, subject, headline) AS (
    SELECT 'rolling_volatility', ticker, annualised_vol_pct FROM {{screens/rolling_volatility}}
    UNION ALL SELECT 'momentum_screen', ticker, momentum_pct FROM {{screens/momentum_screen}}
    UNION ALL SELECT 'value_screen', ticker, pe_ratio FROM {{screens/value_screen}}
    UNION ALL SELECT 'earnings_surprise', ticker, surprise_pct FROM {{screens/earnings_surprise}}
    UNION ALL SELECT 'sector_attribution', sector_name, active_return_pct FROM {{screens/sector_attribution}}
    UNION ALL SELECT 'composite_score', ticker, composite_score FROM {{screens/composite_score}}
), screens (screen) AS (
    VALUES ('rolling_volatility'), ('momentum_screen'), ('value_screen'),
           ('earnings_surprise'), ('sector_attribution'), ('composite_score')
)
SELECT screen, DATE '2025-06-13' AS as_of, count(subject) AS row_count, count(DISTINCT subject) AS subject_count,
       row_count - count(headline) AS null_count, min(headline) AS min_value, max(headline) AS max_value
FROM screens LEFT JOIN published USING (screen)
GROUP BY screen
