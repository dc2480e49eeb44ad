-- The last surprise crossed with momentum's top half and P/E's cheapest fifth.
WITH factors AS (
    SELECT ticker, momentum, round(v.pe_ratio::DECIMAL(38, 9), 2)::DOUBLE AS pe_ratio,
           round((100 * relative_surprise)::DECIMAL(38, 9), 2)::DOUBLE AS surprise_pct
    FROM {{factors/monthly_momentum}}
    JOIN {{factors/valuation_ratios}} v USING (security_id)
    JOIN {{screens/labelled_reports}} USING (security_id)
    JOIN securities USING (security_id)
    WHERE is_latest AND is_last_report
)
SELECT *, (rank() OVER (ORDER BY -momentum) - 1) * 2 < count(*) OVER () AS strong,
       (rank() OVER (ORDER BY pe_ratio) - 1) * 5 < count(*) OVER () AS cheap,
       CASE WHEN surprise_pct > 0 THEN if(strong, 'confirmed', 'unpriced beat')
            WHEN surprise_pct <= -5 AND cheap AND NOT strong THEN 'value trap'
            ELSE 'none' END AS signal
FROM factors
WHERE momentum IS NOT NULL AND pe_ratio > 0 AND surprise_pct IS NOT NULL
