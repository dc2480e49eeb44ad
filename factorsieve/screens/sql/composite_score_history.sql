-- The same ranking in every month, from the quarters that were public on its last day.
WITH factors AS (
    SELECT month, m.security_id, momentum,
           round((month_end_price / eps)::DECIMAL(38, 9), 2)::DOUBLE AS pe_ratio,
           round(mean_surprise::DECIMAL(38, 9), 4)::DOUBLE AS trailing_4q_surprise
    FROM {{factors/monthly_momentum}} m
    ASOF JOIN (FROM fundamentals WHERE eps > 0) f
        ON m.security_id = f.security_id AND last_day(month) >= f.fiscal_quarter + 45
    ASOF JOIN {{factors/surprise_factor}} s
        ON m.security_id = s.security_id AND last_day(month) >= s.fiscal_quarter + 45
    WHERE momentum IS NOT NULL
), scored AS (
    SELECT *, rank() OVER (PARTITION BY month ORDER BY -momentum) AS momentum_rank,
           rank() OVER (PARTITION BY month ORDER BY pe_ratio NULLS LAST) AS value_rank,
           rank() OVER (PARTITION BY month ORDER BY -trailing_4q_surprise) AS earnings_rank,
           momentum_rank + value_rank + earnings_rank AS composite_score
    FROM factors
)
SELECT *, rank() OVER (PARTITION BY month ORDER BY composite_score) AS composite_rank FROM scored
