-- The securities after a load, each with its sector's name and whether the load touched it.
WITH accepted AS (
    SELECT symbol AS ticker, company_name, sector_name, market_cap_tier
    FROM {{ingest/latest_profiles}} ANTI JOIN {{ingest/quarantine_tickers}} USING (symbol)
)
SELECT accepted.*, security_id AS stored_id, true AS loaded FROM accepted LEFT JOIN securities USING (ticker)
UNION ALL
SELECT ticker, company_name, sector_name, market_cap_tier, security_id, false
FROM securities LEFT JOIN sectors USING (sector_id) ANTI JOIN accepted USING (ticker)
