-- The newest profile of each universe symbol.
FROM {{ingest/normalised_profiles}}
WHERE symbol IN (FROM universe)
QUALIFY seq = max(seq) OVER (PARTITION BY symbol)
