-- Stored estimates with null actuals filled from the feed's last readable one.
WITH late AS (
    SELECT security_id, fiscal_quarter, arg_max(eps_actual, seq) AS reported
    FROM {{ingest/parsed_earnings}} JOIN securities ON ticker = symbol
    WHERE eps_actual IS NOT NULL GROUP BY ALL
)
SELECT security_id, fiscal_quarter, eps_estimate, coalesce(e.eps_actual, reported) AS eps_actual,
       e.eps_actual IS NULL AND reported IS NOT NULL AS was_filled
FROM analyst_estimates e LEFT JOIN late USING (security_id, fiscal_quarter)
