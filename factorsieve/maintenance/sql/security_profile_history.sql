-- Runs of equal profiles in order of arrival.
WITH compared AS (
    SELECT *, [company_name, sector_name, market_cap_tier] AS profile,
           profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY symbol ORDER BY seq) AS differs
    FROM {{ingest/normalised_profiles}}
), numbered AS (
    SELECT *, (count(*) FILTER (differs) OVER (PARTITION BY symbol ORDER BY seq))::INT AS version FROM compared
)
SELECT symbol, version, company_name, sector_name, market_cap_tier, min(seq) AS from_seq,
       lead(min(seq)) OVER (PARTITION BY symbol ORDER BY version) AS to_seq, to_seq IS NULL AS is_current,
       count(*) AS deliveries
FROM numbered
GROUP BY symbol, version, company_name, sector_name, market_cap_tier
