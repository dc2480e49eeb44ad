-- Covariance with the equal-weighted market over its variance, in frames of sixty returns.
WITH paired AS (SELECT *, avg(daily_return) OVER (PARTITION BY date) AS market FROM {{factors/traded_returns}})
SELECT security_id, date, count(*) OVER frame AS observations,
       CASE WHEN observations >= 20 AND min(market) OVER frame < max(market) OVER frame
            THEN covar_samp(daily_return, market) OVER frame / var_samp(market) OVER frame END AS beta
FROM paired
WINDOW frame AS (PARTITION BY security_id ORDER BY date ROWS 59 PRECEDING)
