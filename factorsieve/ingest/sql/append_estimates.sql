-- Stored estimates, and the absent quarters of the symbols whose values all fit.
WITH sound AS (
    SELECT security_id, fiscal_quarter, eps_estimate, eps_actual
    FROM {{ingest/delivered_estimates}} JOIN securities ON ticker = symbol
    WHERE symbol IN (FROM universe)
    QUALIFY NOT bool_or(unfit) OVER (PARTITION BY symbol)
)
SELECT *, false AS is_new FROM analyst_estimates
UNION ALL
SELECT *, true FROM sound ANTI JOIN analyst_estimates USING (security_id, fiscal_quarter)
