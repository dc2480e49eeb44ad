-- Pearson's correlation of mid-ranks.
WITH pairs AS (
    SELECT factor, month, round(exposure, 10) AS x, round(monthly_return, 10) AS y
    FROM {{research/factor_exposures}} UNPIVOT (exposure FOR factor IN (momentum, value, surprise))
    WHERE monthly_return IS NOT NULL
), ranked AS (
    SELECT factor, month, (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM pairs
    WINDOW by_x AS (PARTITION BY factor, month ORDER BY x), by_y AS (PARTITION BY factor, month ORDER BY y)
)
SELECT factor, month, count(*) AS security_count, nullif(corr(x_rank, y_rank), 'NaN'::DOUBLE) AS rank_correlation
FROM ranked
GROUP BY factor, month
HAVING security_count >= 3
