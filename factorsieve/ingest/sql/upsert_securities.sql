-- Stored securities overlaid with their newest profile, and new ones numbered after them by ticker.
WITH stored AS (
    SELECT ticker, security_id AS stored_id, struct_pack(company_name, sector_name, market_cap_tier) AS old
    FROM securities LEFT JOIN sectors USING (sector_id)
), delivered AS (
    SELECT symbol AS ticker, struct_pack(company_name, sector_name, market_cap_tier) AS new
    FROM {{ingest/latest_profiles}} WHERE fits
)
SELECT ticker,
       coalesce(stored_id, coalesce(max(stored_id) OVER (), 0)
           + row_number() OVER (PARTITION BY stored_id ORDER BY ticker)) AS security_id,
       unnest(coalesce(new, old)),
       CASE WHEN stored_id IS NULL THEN 'inserted'
            WHEN coalesce(new, old) IS DISTINCT FROM old THEN 'updated'
            ELSE 'unchanged' END AS action
FROM stored FULL JOIN delivered USING (ticker)
