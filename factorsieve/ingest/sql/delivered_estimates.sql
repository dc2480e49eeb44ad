-- The first readable row of each symbol and quarter.
FROM {{ingest/parsed_earnings}}
WHERE readable
QUALIFY row_number() OVER (PARTITION BY symbol, fiscal_quarter ORDER BY seq) = 1
