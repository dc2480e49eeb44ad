-- The sum of three ranks, ranked again among the securities with a sector.
WITH profitable AS (
    SELECT security_id, arg_max(eps, fiscal_quarter) AS eps FROM fundamentals WHERE eps > 0 GROUP BY security_id
), factors AS (
    SELECT security_id, momentum, round((100 * momentum)::DECIMAL(38, 9), 2)::DOUBLE AS momentum_pct,
           round((month_end_price / eps)::DECIMAL(38, 9), 2)::DOUBLE AS pe_ratio,
           round(mean_surprise::DECIMAL(38, 9), 4)::DOUBLE AS trailing_4q_surprise
    FROM {{factors/monthly_momentum}}
    JOIN profitable USING (security_id)
    JOIN {{screens/labelled_reports}} USING (security_id)
    WHERE is_latest AND is_last_report AND momentum IS NOT NULL
), scored AS (
    SELECT *, rank() OVER (ORDER BY -momentum) AS momentum_rank,
           rank() OVER (ORDER BY pe_ratio NULLS LAST) AS value_rank,
           rank() OVER (ORDER BY -trailing_4q_surprise) AS earnings_rank,
           momentum_rank + value_rank + earnings_rank AS composite_score
    FROM factors
)
SELECT ticker, company_name, sector_name, scored.* EXCLUDE (security_id, momentum),
       rank() OVER (ORDER BY composite_score) AS composite_rank
FROM scored JOIN {{sources/classified}} USING (security_id)
