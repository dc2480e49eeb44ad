-- Stored fundamentals, and the absent quarters of the symbols whose values all fit.
WITH sound AS (
    SELECT security_id, delivered.* EXCLUDE (symbol, unfit)
    FROM {{ingest/delivered_fundamentals}} delivered JOIN securities ON ticker = symbol
    WHERE symbol IN (FROM universe)
    QUALIFY NOT bool_or(unfit) OVER (PARTITION BY symbol)
)
SELECT *, false AS is_new FROM fundamentals
UNION ALL
SELECT *, true FROM sound ANTI JOIN fundamentals USING (security_id, fiscal_quarter)
