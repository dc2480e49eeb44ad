-- Securities after each universe symbol's last acceptable profile. New ids are open, so none is stated.
WITH applied AS (
    SELECT symbol AS ticker, company_name, sector_name, market_cap_tier, seq AS last_seq
    FROM {{ingest/normalised_profiles}}
    WHERE fits AND symbol IN (FROM universe)
    QUALIFY seq = max(seq) OVER (PARTITION BY symbol)
)
FROM applied
UNION ALL
SELECT ticker, company_name, sector_name, market_cap_tier, NULL
FROM securities LEFT JOIN sectors USING (sector_id) ANTI JOIN applied USING (ticker)
