-- The first storable bar of each day that the store lacks.
SELECT security_id, date, open, high, low, close, volume, adj_close
FROM {{ingest/converted_bars}} JOIN securities ON ticker = symbol ANTI JOIN daily_prices USING (security_id, date)
WHERE NOT unfit AND date >= DATE '2023-08-15' AND symbol IN (FROM universe)
QUALIFY row_number() OVER (PARTITION BY security_id, date ORDER BY seq) = 1
