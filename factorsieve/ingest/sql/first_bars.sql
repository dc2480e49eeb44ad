-- The first bar of each symbol and day in the two years before the load.
FROM {{ingest/converted_bars}}
WHERE date >= DATE '2023-08-15'
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY seq) = 1
